"""Jobs that build the staging table and the star schema over all raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.jobs.common import RUN_NOW, run_store, staged, stored_staging
from txnflow.plans import analytics
from txnflow.plans.balances import agg_account_balances
from txnflow.plans.dimensions import dim_accounts, dim_transaction_types
from txnflow.plans.facts import fct_balance_movements, fct_fraud_events


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table built from every raw row and return it."""
    return stored_staging(spark, data_dir, run_store(spark, "staging"))


# Each builder below reads staging once, so staging stays part of one lazy
# plan (Catalyst prunes what the table does not need) and only the built
# table is written.

def build_dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_store(spark, "dim-accounts")
    return store.write(dim_accounts(staged(spark, data_dir), RUN_NOW), "dim_accounts")


def build_dim_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_store(spark, "dim-types")
    return store.write(dim_transaction_types(staged(spark, data_dir), RUN_NOW), "dim_transaction_types")


def build_fct_fraud_events(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_store(spark, "fraud-events")
    return store.write(fct_fraud_events(staged(spark, data_dir), RUN_NOW), "fct_fraud_events")


def build_fct_balance_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_store(spark, "movements")
    return store.write(fct_balance_movements(staged(spark, data_dir), RUN_NOW), "fct_balance_movements")


def build_agg_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_store(spark, "balances")
    movements = fct_balance_movements(staged(spark, data_dir), RUN_NOW)
    return store.write(agg_account_balances(movements, RUN_NOW), "agg_account_balances")


def fraud_loss_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed fraud count and value per type: raw → staging → fraud fact → totals, as one plan."""
    return analytics.fraud_loss_by_type(fct_fraud_events(staged(spark, data_dir), RUN_NOW))
