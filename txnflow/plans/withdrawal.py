"""Takes a faulty load back out of the raw table, staging, both facts and the balances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.plans.chain import TrustedChain
from txnflow.plans.staging import dedup_latest_delivery, standardize
from txnflow.sources.changes import REMOVED, STORED


def withdraw_load(chain: TrustedChain, raw: DataFrame, load_date: dt.date, now: dt.datetime) -> bool:
    """Withdraw every raw row of `load_date`; returns whether this changed any transaction.

    The date is noted first, so that later runs leave its rows out. Each of its
    transactions falls back to the latest delivery that remains, or disappears
    if there is none. Transactions that look the same without the load are left
    alone, and so are accounts without a changed movement. The work is one step
    of the chain: after a crash, calling again does it anew. Dimensions and
    their history keep what they learned from the load.
    """
    chain.withdraw(load_date)
    prev = chain.last_committed()
    fold, staging = chain.folded(prev), chain.tables["stg_transactions"]
    loaded = standardize(raw.where(F.col("_ingestion_date") == F.lit(load_date)), now).select("transaction_id")
    stored = staging.read(prev, fold, within=loaded)
    if stored is None:
        return False
    rest = standardize(chain.not_withdrawn(raw), now).join(loaded, "transaction_id", "left_semi")
    left = dedup_latest_delivery(rest)

    # A row keeps the time at which its transaction was staged, which orders an account's movements.
    columns = [c for c in stored.columns if c not in ("transaction_id", "_kitchen_ingestion_timestamp")]
    both = stored.select("transaction_id", "_kitchen_ingestion_timestamp", F.struct(*columns).alias("old")).join(
        left.select("transaction_id", F.struct(*[c if c in left.columns else F.lit(None).alias(c) for c in columns]).alias("new")),
        "transaction_id", "left")
    changed = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "transaction_id", "_kitchen_ingestion_timestamp", *[F.when(F.col("new").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in columns],
        F.col("new").isNull().alias(REMOVED), F.lit(True).alias(STORED)).select(*stored.columns, REMOVED, STORED)
    step = 0 if prev is None else prev + 1
    written = staging.write(step, changed)
    if written.isEmpty():
        return False
    chain.update_facts(step, prev, fold, written, now)
    chain.commit(step, now)
    return True
