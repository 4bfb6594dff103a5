"""History of the account and transaction-type dimensions from successive full extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.operators.dedup import latest_per_key
from txnflow.operators.history import snapshot
from txnflow.plans.dimensions import is_active
from txnflow.schemas import DIM_ACCOUNT_COLUMNS, TYPE_HISTORY_COLUMNS
from txnflow.sources.tables import TableStore


def account_extract_rows(extract: DataFrame) -> DataFrame:
    """One row per account of one extract.

    Exact repeats count once; of differing rows the greater last-seen key wins.
    Rows without an update stamp open or close nothing, but their account
    still counts as present (it is kept with a NULL stamp).
    """
    stamped = latest_per_key(
        extract.where(F.col("_updated_timestamp").isNotNull()).select(*DIM_ACCOUNT_COLUMNS),
        ["account_id"],
        ["last_seen_date_key", "_updated_timestamp"],
    )
    present = extract.select("account_id").distinct()
    return present.join(stamped, "account_id", "left").select(*DIM_ACCOUNT_COLUMNS)


def type_extract_rows(extract: DataFrame) -> DataFrame:
    """One row per type id of one extract (repeats count once)."""
    return latest_per_key(extract.select(*TYPE_HISTORY_COLUMNS), ["transaction_type_id"],
                          ["transaction_type_description", "is_cash_related", "is_active"])


def snapshot_accounts(history: DataFrame | None, extract: DataFrame, now: dt.datetime) -> DataFrame:
    """One run of the account snapshot: versions on `_updated_timestamp`, hard deletes closed."""
    return snapshot(history, account_extract_rows(extract), ["account_id"], DIM_ACCOUNT_COLUMNS, now,
                    strategy="timestamp", updated_at="_updated_timestamp")


def snapshot_transaction_types(history: DataFrame | None, extract: DataFrame, now: dt.datetime) -> DataFrame:
    """One run of the type snapshot: a new version only when a tracked column changes."""
    return snapshot(history, type_extract_rows(extract), ["transaction_type_id"], TYPE_HISTORY_COLUMNS, now,
                    strategy="check", check_cols=["transaction_type_description", "is_cash_related", "is_active"])


def replay_extracts(extracts: DataFrame, store: TableStore, name: str, run) -> DataFrame:
    """Run `run(history, extract, now)` once per extract time in ascending order.

    Only the distinct extract times (one per snapshot run) reach the driver;
    each run's history is written before the next run reads it.
    """
    # Times travel as microseconds since 1970 UTC, so the driver's time zone plays no part.
    times = [r[0] for r in extracts.select(F.unix_micros("extract_ts").alias("us")).distinct().orderBy("us").collect() if r[0] is not None]
    history = None
    for us in times:
        now = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)
        extract = extracts.where(F.col("extract_ts") == F.timestamp_micros(F.lit(us)))
        history = store.write(run(history, extract, now), name)
    return history


def account_activity_status(extracts: DataFrame, now: dt.datetime) -> DataFrame:
    """Accounts of the latest extract with activity re-evaluated at `now`, and whether it flipped."""
    latest = extracts.agg(F.unix_micros(F.max("extract_ts"))).first()[0]
    rows = extracts.where(F.col("extract_ts") == F.timestamp_micros(F.lit(latest)))
    one = latest_per_key(rows.select("account_id", "last_seen_date_key", "is_active"), ["account_id"],
                         ["last_seen_date_key", "is_active"])
    now_active = is_active("last_seen_date_key", now)
    return one.select(
        "account_id", "last_seen_date_key", F.col("is_active").alias("stored_is_active"),
        now_active.alias("is_active_now"),
        (now_active != F.col("is_active")).alias("flipped"),
    )
