"""Fraud scoring: a gradient-boosted tree model and a single-threshold flag rule.

Training and scoring run in Spark ML (JVM side, distributed); features are
built with column expressions from the staged row only: type, amounts,
balances, hour and the live flag, never the fraud label or account ids.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.columns import type_code
from txnflow.operators.prefix import running_totals

FEATURES = [
    "is_transfer", "amount", "orig_before", "orig_after", "dest_before", "dest_after",
    "orig_gap", "dest_gap", "orig_drained", "amount_is_balance", "hour", "flagged",
]


def transfer_rows(stg: DataFrame) -> DataFrame:
    """Transfers and cash-outs with a known fraud label."""
    code = type_code("transaction_type")
    return stg.where(code.isin("TRANSFER", "CASH_OUT") & F.col("is_fraud").isNotNull())


def _num(c: str):
    """A numeric column as double, NULL as 0."""
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def features(rows: DataFrame) -> DataFrame:
    d = _num
    amount = d("transaction_amount")
    return rows.select(
        "transaction_id", "time_step", "is_fraud",
        F.col("is_fraud").cast("double").alias("label"),
        (type_code("transaction_type") == "TRANSFER").cast("double").alias("is_transfer"),
        amount.alias("amount"),
        d("orig_balance_before").alias("orig_before"),
        d("orig_balance_after").alias("orig_after"),
        d("dest_balance_before").alias("dest_before"),
        d("dest_balance_after").alias("dest_after"),
        (d("orig_balance_before") - amount - d("orig_balance_after")).alias("orig_gap"),
        (d("dest_balance_before") + amount - d("dest_balance_after")).alias("dest_gap"),
        (d("orig_balance_after") == 0).cast("double").alias("orig_drained"),
        (F.abs(d("orig_balance_before") - amount) < 0.005).cast("double").alias("amount_is_balance"),
        F.pmod(F.coalesce(F.col("time_step"), F.lit(1)) - 1, F.lit(24)).cast("double").alias("hour"),
        F.coalesce(F.col("is_flagged_fraud").cast("double"), F.lit(0.0)).alias("flagged"),
    )


def train_classifier(train: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the feature assembler and boosted trees on labelled rows."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=60, maxDepth=5, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """fraud_score in [0, 1]: the model's probability of fraud."""
    scored = model.transform(rows)
    return scored.select("transaction_id", vector_to_array("probability")[1].alias("fraud_score"), "is_fraud")


def roc_auc(scored: DataFrame) -> float:
    """Area under the ROC curve (ties count half), computed with one ranking aggregation."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored.select("fraud_score", F.col("is_fraud").cast("double").alias("label")))


def best_threshold(train: DataFrame) -> DataFrame:
    """Amount threshold t (a distinct training amount) maximizing F1 of `amount >= t`, smallest t on ties.

    Counts per distinct amount, then exact running totals from the largest
    amount down give tp and fp at every candidate in one pass.
    """
    per_amount = train.groupBy(F.col("transaction_amount").alias("t")).agg(
        F.count_if("is_fraud").alias("pos"), F.count_if(~F.col("is_fraud")).alias("neg"))
    total_pos = train.agg(F.count_if("is_fraud")).first()[0]
    cum = running_totals(per_amount, "t", ["pos", "neg"], descending=True)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    fn = F.lit(total_pos) - tp
    f1 = F.try_divide((2 * tp).cast("double"), (2 * tp + fp + fn).cast("double"))
    return (cum.select("t", F.coalesce(f1, F.lit(0.0)).alias("train_f1"))
            .orderBy(F.desc("train_f1"), F.asc("t")).limit(1))


def rule_quality(test: DataFrame, threshold) -> DataFrame:
    """Precision and recall of `amount >= threshold` on labelled rows."""
    flagged = F.col("transaction_amount") >= F.lit(threshold)
    c = test.agg(F.count_if(flagged & F.col("is_fraud")).alias("tp"),
                 F.count_if(flagged & ~F.col("is_fraud")).alias("fp"),
                 F.count_if(~flagged & F.col("is_fraud")).alias("fn"))
    return c.select(
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("test_precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("test_recall"),
    )
