"""Facts of the star schema: fraud events and clean balance movements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.columns import calendar_key, classify_outcome, is_true, surrogate_key, type_code
from txnflow.schemas import FRAUD_EVENT_COLUMNS, MOVEMENT_COLUMNS
from txnflow.sources.changes import STORED


def event_key():
    """Key shared by both facts: origin, destination, type, step, amount."""
    return surrogate_key("account_origin", "account_destination", "transaction_type", "time_step",
                         "transaction_amount")


def is_suspicious() -> Column:
    """Confirmed as fraud or flagged by the live rule; a NULL flag is not true."""
    return is_true("is_fraud") | is_true("is_flagged_fraud")


def is_clean() -> Column:
    """Both flags false; NULL, and so not true, when a flag is NULL and the other one is not true."""
    return ~F.col("is_fraud") & ~F.col("is_flagged_fraud")


def suspicious_rows(stg: DataFrame) -> DataFrame:
    return stg.where(is_suspicious())


def clean_rows(stg: DataFrame) -> DataFrame:
    return stg.where(is_clean())


def fct_fraud_events(stg: DataFrame, now: dt.datetime) -> DataFrame:
    """Fraud-event fact: one row per confirmed or flagged staged transaction.

    Account ids are the staged ids: the account dimension holds every non-NULL
    staged id, so a lookup against it returns the same value and is skipped.
    The date key is the calendar lookup computed in place, without a join.
    """
    return fraud_event_rows(suspicious_rows(stg), now)


def fraud_event_rows(stg: DataFrame, now: dt.datetime) -> DataFrame:
    """Staged rows in the columns of the fraud-event fact, whether they qualify or not."""
    return stg.select(
        event_key().alias("fraud_event_id"),
        calendar_key("_ingestion_date").alias("date_key"),
        F.col("account_origin").alias("origin_account_id"),
        F.col("account_destination").alias("destination_account_id"),
        type_code("transaction_type").alias("transaction_type_code"),
        "transaction_id",
        "time_step",
        "transaction_amount",
        "orig_balance_before",
        "orig_balance_after",
        "dest_balance_before",
        "dest_balance_after",
        "is_fraud",
        "is_flagged_fraud",
        classify_outcome("is_fraud", "is_flagged_fraud").alias("fraud_event_type"),
        F.lit(now).cast("timestamp").alias("_created_timestamp"),
    ).select(*FRAUD_EVENT_COLUMNS)


def fct_balance_movements(stg: DataFrame, now: dt.datetime) -> DataFrame:
    """Balance-movement fact: one row per clean staged transaction."""
    return movement_rows(clean_rows(stg), now)


def movement_rows(stg: DataFrame, now: dt.datetime) -> DataFrame:
    """Staged rows in the columns of the movement fact, whether they qualify or not, and `_stored` if they have it."""
    stored = [c for c in stg.columns if c == STORED]
    return stg.select(
        event_key().alias("movement_id"),
        calendar_key("_ingestion_date").alias("date_key"),
        F.col("account_origin").alias("origin_account_id"),
        F.col("account_destination").alias("destination_account_id"),
        "transaction_id",
        "transaction_type",
        "time_step",
        "transaction_amount",
        F.col("orig_balance_before").alias("origin_balance_before"),
        F.col("orig_balance_after").alias("origin_balance_after"),
        F.col("orig_balance_delta").alias("origin_balance_change"),
        F.col("dest_balance_before").alias("destination_balance_before"),
        F.col("dest_balance_after").alias("destination_balance_after"),
        F.col("dest_balance_delta").alias("destination_balance_change"),
        F.lit(now).cast("timestamp").alias("_created_timestamp"),
        "_kitchen_ingestion_timestamp",
        *stored,
    ).select(*MOVEMENT_COLUMNS, *stored)
