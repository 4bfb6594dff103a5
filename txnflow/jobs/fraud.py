"""Fraud network and model jobs over all staged transactions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.columns import type_code
from txnflow.jobs.common import TRAIN_LAST_STEP, run_store, stored_staging
from txnflow.plans import fraud_graph, fraud_model


def fraud_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_store(spark, "fraud-rings")
    return fraud_graph.fraud_rings(stored_staging(spark, data_dir, store), store)


def fraud_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_store(spark, "money-trail")
    return fraud_graph.fraud_money_trail(stored_staging(spark, data_dir, store), store, max_hops=3)


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on early transfers and cash-outs, save the model, reload it and score later ones."""
    store = run_store(spark, "fraud-model")
    rows = store.write(fraud_model.features(fraud_model.transfer_rows(stored_staging(spark, data_dir, store))),
                       "model_rows")
    train = rows.where(F.col("time_step") <= TRAIN_LAST_STEP)
    later = rows.where(F.col("time_step") > TRAIN_LAST_STEP)
    model_path = f"{store.root}/model"
    fraud_model.train_classifier(train).write().save(model_path)
    return fraud_model.score(PipelineModel.load(model_path), later)


def flag_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_store(spark, "flag-threshold")
    stg = stored_staging(spark, data_dir, store)
    rows = stg.where((type_code("transaction_type") == "TRANSFER") & F.col("is_fraud").isNotNull()
                     & F.col("transaction_amount").isNotNull())
    best = fraud_model.best_threshold(rows.where(F.col("time_step") <= TRAIN_LAST_STEP)).first()
    if best is None:
        return spark.createDataFrame([], "threshold decimal(18,2), train_f1 double, test_precision double, test_recall double")
    quality = fraud_model.rule_quality(rows.where(F.col("time_step") > TRAIN_LAST_STEP), best["t"])
    return quality.select(F.lit(best["t"]).cast("decimal(18,2)").alias("threshold"),
                          F.lit(best["train_f1"]).cast("double").alias("train_f1"), "test_precision", "test_recall")


def fraud_ring_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fraud ring and event day: accounts joined and fraud value accumulated so far."""
    store = run_store(spark, "ring-growth")
    return fraud_graph.fraud_ring_growth(stored_staging(spark, data_dir, store), store)
