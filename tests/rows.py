"""Builders for small feed tables in the declared schemas; unspecified columns are NULL."""

from __future__ import annotations

import datetime as dt

from tempora.sources.tables import SCHEMAS, ddl


def feed(spark, name: str, rows: list[dict]):
    cols = [c for c, _ in SCHEMAS[name]]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ddl(name))


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
