"""Staging loads: incremental filter, lineage, load gates, append, high-water mark.

A load reads its feed with the declared schema, keeps only rows after the
stored high-water mark, adds lineage columns, and evaluates its gate with one
aggregate before anything is written; a failed gate writes nothing and leaves
the mark alone.  Rows at or before the mark are not dropped silently: they
are returned as late rows for a separate path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.columns import change_hash, ts_lit
from tempora.sources.store import TableStore
from tempora.sources.tables import TRACKED_FINANCIALS


class LoadGateFailed(Exception):
    """Raised before any write when a batch fails its load gate."""


def with_lineage(df: DataFrame, job_name: str, load_ts: dt.datetime, source_file: Column | None = None) -> DataFrame:
    out = df.withColumn("load_timestamp", ts_lit(load_ts))
    if source_file is not None:
        out = out.withColumn("source_file", source_file)
    return out.withColumn("job_name", F.lit(job_name))


def after_mark(df: DataFrame, date_col: str, mark: dt.date | None) -> DataFrame:
    """Rows strictly after the mark (all dated rows when there is none); NULL dates drop."""
    rows = df.filter(F.col(date_col).isNotNull())
    return rows if mark is None else rows.filter(F.col(date_col) > F.lit(mark))


def late_rows(df: DataFrame, date_col: str, mark: dt.date, arrived_col: str, last_run: dt.datetime) -> DataFrame:
    """Rows delivered since ``last_run`` dated at or before the mark -- corrections an incremental load skips."""
    return df.filter((F.col(arrived_col) >= ts_lit(last_run)) & (F.col(date_col) <= F.lit(mark)))


def price_gate(batch: DataFrame) -> dict:
    row = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("security_id").isNull() | F.col("close").isNull()).alias("null_key_rows"),
        F.count_if((F.col("open") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0) | (F.col("close") <= 0))
        .alias("bad_value_rows"),
        F.max("price_date").alias("max_date")).first()
    return row.asDict()


def stage_prices(spark: SparkSession, feed: DataFrame, store: TableStore, load_ts: dt.datetime,
                 table: str = "staging/stg_daily_prices", job_name: str = "daily_prices_etl") -> DataFrame:
    """Incremental price load after the stored mark; returns the batch whether or not it loads."""
    started = dt.datetime.now()
    mark = store.high_water_mark(table)
    batch = with_lineage(after_mark(feed, "price_date", mark), job_name, load_ts).select(
        "security_id", "price_date", "open", "high", "low", "close", "volume", "turnover", "source",
        "source_file", "load_timestamp", "job_name")
    gate = price_gate(batch)
    if gate["rows"] == 0:
        store.log_run(job_name, "NO_DATA", 0, started)
        return batch
    if gate["null_key_rows"] or gate["bad_value_rows"]:
        store.log_run(job_name, "GATE_FAILED", gate["rows"], started,
                      f"null keys {gate['null_key_rows']}, bad values {gate['bad_value_rows']}")
        return batch
    store.append(batch, table)
    store.set_high_water_mark(table, gate["max_date"])
    store.log_run(job_name, "SUCCESS", gate["rows"], started)
    return batch


def stage_financials(spark: SparkSession, feed: DataFrame, store: TableStore, load_ts: dt.datetime,
                     table: str = "staging/stg_quarterly_financials",
                     job_name: str = "quarterly_financials_etl") -> DataFrame:
    """Financial load with change hash and current flag; the gate blocks bad keys and early publications.

    Balance-sheet mismatches over one percent of assets are counted as warnings only.
    """
    started = dt.datetime.now()
    rows = (feed.withColumn("hash_diff", change_hash(TRACKED_FINANCIALS))
            .withColumn("is_current", F.lit(True)))
    rows = with_lineage(rows, job_name, load_ts)
    gate = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("security_id").isNull() | F.col("reporting_period_end").isNull()
                   | F.col("publication_date").isNull()).alias("null_key_rows"),
        F.count_if(F.col("publication_date") < F.col("reporting_period_end")).alias("early_rows"),
        F.count_if(F.abs(F.col("total_assets") - F.col("total_liabilities") - F.col("total_equity")) * 100
                   > F.abs(F.col("total_assets"))).alias("balance_warnings")).first()
    detail = f"balance warnings {gate['balance_warnings']}"
    if gate["null_key_rows"] or gate["early_rows"]:
        store.log_run(job_name, "GATE_FAILED", gate["rows"], started, detail)
    elif gate["rows"]:
        store.append(rows, table)
        store.log_run(job_name, "SUCCESS", gate["rows"], started, detail)
    return rows


def net_flows(df: DataFrame) -> DataFrame:
    return (df.withColumn("net_fii_flow", F.col("fii_buy_value") - F.col("fii_sell_value"))
            .withColumn("net_dii_flow", F.col("dii_buy_value") - F.col("dii_sell_value")))


def retention_cutoffs(as_of: dt.date) -> dict[str, dt.date]:
    """Oldest date kept per zone: staging 7 days, integration 2 years, presentation 5, audit 7."""
    def years_back(n: int) -> dt.date:
        try:
            return as_of.replace(year=as_of.year - n)
        except ValueError:
            return as_of.replace(year=as_of.year - n, day=28)
    return {"staging": as_of - dt.timedelta(days=7), "integration": years_back(2),
            "presentation": years_back(5), "audit": years_back(7)}


def apply_retention(store: TableStore, name: str, time_col: str, cutoff: dt.date) -> tuple[int, int]:
    """Drop rows older than ``cutoff`` from versioned table ``name``; NULL times are kept.

    The kept rows are written as a new table version and readers switch to it
    in one step, so a partition whose rows all expired disappears too (a
    partition overwrite could not empty it) and no file is deleted.
    Returns (kept, dropped).
    """
    table = store.current_version(name)
    old = F.col(time_col).isNotNull() & (F.col(time_col).cast("date") < F.lit(cutoff))
    counts = table.agg(F.count_if(old).alias("dropped"), F.count_if(~old | F.col(time_col).isNull())
                       .alias("kept")).first()
    if counts["dropped"]:
        store.write_version(table.filter(~old | F.col(time_col).isNull()), name)
    return counts["kept"], counts["dropped"]
