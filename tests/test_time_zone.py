"""History replayed from extracts must not depend on the driver's time zone."""

from __future__ import annotations

import os
import time

from txnflow.jobs import history


def _versions(spark, data_dir):
    h = history.snapshot_transaction_types_scd2(spark, data_dir)
    return sorted(map(str, h.selectExpr("transaction_type_id", "unix_micros(valid_from)", "unix_micros(valid_to)").collect()))


def test_type_history_is_the_same_in_new_york(spark, sf_small):
    expected = _versions(spark, sf_small)
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        assert _versions(spark, sf_small) == expected
        assert expected
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
