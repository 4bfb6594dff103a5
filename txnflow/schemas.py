"""Declared schemas and column orders of the tables the package reads and builds."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Business columns of a delivered transaction, in file order.
RAW_BUSINESS_COLUMNS = [
    "step", "type", "amount", "nameorig", "oldbalanceorg", "newbalanceorig",
    "namedest", "oldbalancedest", "newbalancedest", "isfraud", "isflaggedfraud",
]
INT_FIELDS = {"step", "isfraud", "isflaggedfraud"}
DOUBLE_FIELDS = {"amount", "oldbalanceorg", "newbalanceorig", "oldbalancedest", "newbalancedest"}

# The exact header line every batch file must start with.
EXPECTED_HEADER = ",".join(RAW_BUSINESS_COLUMNS)


def _business_fields() -> list[StructField]:
    fields = []
    for name in RAW_BUSINESS_COLUMNS:
        if name in INT_FIELDS:
            fields.append(StructField(name, IntegerType()))
        elif name in DOUBLE_FIELDS:
            fields.append(StructField(name, DoubleType()))
        else:
            fields.append(StructField(name, StringType()))
    return fields


# Schema of one CSV batch file.
CSV_SCHEMA = StructType(_business_fields())

# Schema of the raw table: file columns plus the two load stamps.
RAW_SCHEMA = StructType(
    _business_fields()
    + [StructField("_ingestion_date", DateType()), StructField("_raw_ingestion_timestamp", TimestampType())]
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

STG_COLUMNS = [
    "transaction_id", "account_origin", "account_destination", "time_step", "transaction_type",
    "transaction_amount", "orig_balance_before", "orig_balance_after", "orig_balance_delta",
    "dest_balance_before", "dest_balance_after", "dest_balance_delta", "is_fraud",
    "is_flagged_fraud", "_ingestion_date", "_raw_ingestion_timestamp", "_kitchen_ingestion_timestamp",
]

DIM_ACCOUNT_COLUMNS = [
    "account_id", "account_role", "first_seen_date_key", "last_seen_date_key", "is_active",
    "_inserted_date", "_created_timestamp", "_updated_timestamp",
]

DIM_TYPE_COLUMNS = [
    "transaction_type_id", "transaction_type_code", "transaction_type_description",
    "is_cash_related", "is_active", "_inserted_date", "_created_timestamp", "_updated_timestamp",
]

DIM_DATE_COLUMNS = [
    "date_key", "date_day", "year", "quarter", "month", "month_name", "day_of_month",
    "day_of_week", "day_name", "week_of_year", "is_weekend",
]

FRAUD_EVENT_COLUMNS = [
    "fraud_event_id", "date_key", "origin_account_id", "destination_account_id",
    "transaction_type_code", "transaction_id", "time_step", "transaction_amount",
    "orig_balance_before", "orig_balance_after", "dest_balance_before", "dest_balance_after",
    "is_fraud", "is_flagged_fraud", "fraud_event_type", "_created_timestamp",
]

MOVEMENT_COLUMNS = [
    "movement_id", "date_key", "origin_account_id", "destination_account_id", "transaction_id",
    "transaction_type", "time_step", "transaction_amount", "origin_balance_before",
    "origin_balance_after", "origin_balance_change", "destination_balance_before",
    "destination_balance_after", "destination_balance_change", "_created_timestamp",
    "_kitchen_ingestion_timestamp",
]

BALANCE_COLUMNS = [
    "account_id", "current_balance", "total_debited", "total_credited", "net_flow",
    "debit_transaction_count", "credit_transaction_count", "total_transaction_count",
    "last_movement_date_key", "_updated_timestamp",
]

SCD_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]

TYPE_HISTORY_COLUMNS = [
    "transaction_type_id", "transaction_type_description", "is_cash_related", "is_active",
]
