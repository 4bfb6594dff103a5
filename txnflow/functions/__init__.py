"""Column-level building blocks: keys, money, flags, labels and event time."""

from txnflow.functions.columns import (
    NULL_KEY_TOKEN,
    account_role,
    calendar_key,
    classify_outcome,
    date_key,
    describe_type,
    event_date,
    event_ts,
    flag,
    is_cash_related,
    money,
    surrogate_key,
    type_code,
)

__all__ = [
    "NULL_KEY_TOKEN", "account_role", "calendar_key", "classify_outcome", "date_key",
    "describe_type", "event_date", "event_ts", "flag", "is_cash_related", "money",
    "surrogate_key", "type_code",
]
