"""Analysis jobs over staging, the fraud fact and the raw table (read-only, lazy plans)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.jobs.common import RUN_NOW, raw_table, run_store, staged
from txnflow.plans import analytics
from txnflow.plans.facts import fct_fraud_events


def flag_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.flag_precision_recall(staged(spark, data_dir))


def fraud_rate_daily_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fraud_by_window(staged(spark, data_dir), "1 day")


def fraud_rate_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fraud_by_window(staged(spark, data_dir), "6 hours", "1 hour")


def account_fraud_exposure_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    events = fct_fraud_events(staged(spark, data_dir), RUN_NOW)
    return analytics.account_fraud_exposure(events, k=20)


def fraud_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fraud_summary_rollup(staged(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_activity_profile(staged(spark, data_dir))


def top_merchants_by_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_merchants_by_receipts(staged(spark, data_dir), k=10)


def daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_active_accounts(staged(spark, data_dir))


def approx_distinct_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_accounts_daily(staged(spark, data_dir))


def approx_amount_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_amount_quantiles_by_type(staged(spark, data_dir))


def approx_heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging is computed once: per-destination counts are written, and the
    denominator is the sum of that (much smaller) table."""
    store = run_store(spark, "heavy-destinations")
    counts = store.write(analytics.destination_counts(staged(spark, data_dir)), "destination_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return analytics.heavy_destinations(counts, total, min_share=0.01)


def stratified_fraud_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stratified_fraud_sample(staged(spark, data_dir), rate=0.01)


def account_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.account_pair_flows(staged(spark, data_dir))


def mule_cashout_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.mule_cashout_chains(staged(spark, data_dir))


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.balance_continuity_breaks(staged(spark, data_dir))


def row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.row_count_drift(raw_table(spark, data_dir))


def event_lateness_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.event_lateness_by_load(raw_table(spark, data_dir))


def preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any hundred raw rows for a quick look; the limit is the feature."""
    return raw_table(spark, data_dir).limit(100)


def collapsed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.collapsed_transactions(raw_table(spark, data_dir))


def redelivered_transaction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.redelivered_transaction_changes(raw_table(spark, data_dir))


def mule_account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts receiving transfers, with how much they cash out again within an hour."""
    return analytics.mule_account_profile(staged(spark, data_dir))
