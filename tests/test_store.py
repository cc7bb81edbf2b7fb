"""The table store: range replacement, missing tables, and timestamps under other time zones."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from tempora.functions.columns import ts_lit
from tempora.sources.store import TableStore


def _days(spark, *days):
    return spark.createDataFrame([(dt.date.fromisoformat(d), i) for i, d in enumerate(days)], "day date, n int")


def _dates(df):
    return sorted(str(r["day"]) for r in df.collect())


def test_a_year_without_new_rows_becomes_empty(spark):
    store = TableStore(spark)
    store.replace_range(_days(spark, "2022-05-01", "2023-02-01", "2023-08-01", "2024-01-05"), "t", "day", "2022-01-01", "2024-12-31")
    table = store.replace_range(_days(spark, "2024-03-03"), "t", "day", "2023-01-01", "2024-12-31")
    assert _dates(table) == ["2022-05-01", "2024-03-03"]


def test_rows_outside_the_range_stay_and_repeating_changes_nothing(spark):
    store = TableStore(spark)
    store.replace_range(_days(spark, "2023-02-01", "2023-08-01"), "t", "day", "2023-01-01", "2023-12-31")
    batch = _days(spark, "2023-09-09", "2025-01-01")
    for _ in range(2):
        table = store.replace_range(batch, "t", "day", "2023-06-01", "2023-12-31")
    assert _dates(table) == ["2023-02-01", "2023-09-09"]


def test_a_stop_before_the_switch_keeps_the_old_table(spark):
    store = TableStore(spark)
    store.replace_range(_days(spark, "2023-02-01"), "t", "day", "2023-01-01", "2023-12-31")
    broken = _days(spark, "2023-03-03").selectExpr("day", "CAST(raise_error('stop') AS INT) AS n")
    with pytest.raises(Exception, match="stop"):
        store.replace_range(broken, "t", "day", "2023-01-01", "2023-12-31")
    assert store._live_folders("t")[0] == 1
    assert _dates(store.replace_range(_days(spark, "2024-01-01"), "t", "day", "2023-06-01", "2023-12-31")) == ["2023-02-01"]


def test_timestamps_do_not_shift_with_the_zone_of_the_host(spark):
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "Asia/Kolkata"
        time.tzset()
        shown = spark.range(1).select(ts_lit("2020-06-30 00:00:00").cast("string")).first()[0]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert shown == "2020-06-30 00:00:00"
