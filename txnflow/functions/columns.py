"""Column expressions shared by the table builders.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part inside a surrogate key, so that
# (NULL, 'a') and ('a', NULL) hash differently.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"

# Hour 1 of the event clock: a transaction's step counts hours from here.
EVENT_EPOCH = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

# Calendar covered by the date dimension: 3,650 days from 2020-01-01,
# so its last day is 2029-12-28.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_DAYS = 3650

# Descriptions of the known transaction codes, and the text for any other code.
TYPE_DESCRIPTIONS = {
    "CASH_IN": "Cash deposited into account",
    "CASH_OUT": "Cash withdrawn from account",
    "TRANSFER": "Transfer between accounts",
    "PAYMENT": "Merchant payment",
    "DEBIT": "Direct debit",
}
UNKNOWN_TYPE_DESCRIPTION = "Unknown transaction type"
CASH_CODES = ["CASH_IN", "CASH_OUT"]
ACCEPTED_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]
ACCOUNT_ROLES = ["customer", "merchant", "unknown"]
OUTCOME_LABELS = ["true_positive", "false_negative", "false_positive", "other"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A double amount as decimal(18,2), rounded half up; values out of range become NULL."""
    return _col(c).try_cast("decimal(18,2)")


def flag(c: Column | str) -> Column:
    """An integer 0/1 flag as boolean: 0 is false, any other integer true, NULL stays NULL."""
    return _col(c).cast("boolean")


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts' text joined by '-', a NULL part written as a token."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def type_code(c: Column | str) -> Column:
    """Normalized transaction code: upper case, leading and trailing spaces (only) removed."""
    return F.upper(F.trim(_col(c)))


def date_key(c: Column | str) -> Column:
    """yyyyMMdd integer key of a date or of a timestamp's UTC date."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def calendar_key(d: Column | str, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> Column:
    """Key of the date in the calendar dimension, NULL when the date is outside it.

    Equal to a left join with the date dimension on the day, without the join.
    """
    end = start + dt.timedelta(days=days - 1)
    d = _col(d)
    return F.when(d.between(F.lit(start), F.lit(end)), date_key(d))


def event_ts(step: Column | str, epoch: dt.datetime = EVENT_EPOCH) -> Column:
    """Event time of a step: the epoch plus (step - 1) hours; NULL step gives NULL."""
    return F.timestamp_seconds(F.lit(int(epoch.timestamp())) + (_col(step).cast("long") - 1) * 3600)


def event_date(step: Column | str, epoch: dt.datetime = EVENT_EPOCH) -> Column:
    """UTC date of a step's event time."""
    return F.to_date(event_ts(step, epoch))


def account_role(account_id: Column | str) -> Column:
    """'customer' for ids starting with C, 'merchant' for M, else 'unknown'; case-sensitive."""
    first = F.substring(_col(account_id), 1, 1)
    return F.when(first == "C", "customer").when(first == "M", "merchant").otherwise("unknown")


def describe_type(code: Column | str) -> Column:
    """Description of a normalized transaction code."""
    code = _col(code)
    expr = None
    for key, text in TYPE_DESCRIPTIONS.items():
        expr = F.when(code == key, text) if expr is None else expr.when(code == key, text)
    return expr.otherwise(UNKNOWN_TYPE_DESCRIPTION)


def is_cash_related(code: Column | str) -> Column:
    return F.coalesce(_col(code).isin(CASH_CODES), F.lit(False))


def classify_outcome(is_fraud: Column | str, is_flagged: Column | str) -> Column:
    """Detection outcome of the live flag against confirmed fraud; NULL flags give 'other'."""
    fraud, flagged = _col(is_fraud), _col(is_flagged)
    return (
        F.when(fraud & flagged, "true_positive")
        .when(fraud & ~flagged, "false_negative")
        .when(~fraud & flagged, "false_positive")
        .otherwise("other")
    )


def is_true(c: Column | str) -> Column:
    """NULL-safe truth: NULL counts as not true."""
    return F.coalesce(_col(c), F.lit(False))
