"""Staging and table-maintenance jobs over the raw feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.columns import date_lit, ts_lit
from tempora.plans import staging
from tempora.plans.prices import known_prices
from tempora.sources.store import TableStore
from tempora.sources.tables import Feeds

LOAD_TS = dt.datetime(2025, 1, 2)
PRICE_COLUMNS = ["security_id", "price_date", "open", "high", "low", "close", "volume", "turnover", "source",
                 "source_file", "arrived_at"]


def stage_daily_prices(spark: SparkSession, data_dir: str, mark: str = "2024-06-30") -> DataFrame:
    """Incremental price load after the stored high-water mark ``mark``."""
    store = TableStore(spark)
    store.set_high_water_mark("staging/stg_daily_prices", dt.date.fromisoformat(mark))
    return staging.stage_prices(spark, Feeds(spark, data_dir).price_feed, store, LOAD_TS)


def stage_quarterly_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = staging.stage_financials(spark, Feeds(spark, data_dir).financial_feed, TableStore(spark), LOAD_TS)
    return rows.select("security_id", "reporting_period_end", "publication_date", "revenue", "ebitda", "net_income",
                       "total_assets", "total_liabilities", "total_equity", "hash_diff", "is_current",
                       "load_timestamp", "source_file", "job_name")


def stage_institutional_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows with net foreign and domestic flows (NULL when a side is NULL) and lineage; no gate."""
    rows = staging.with_lineage(staging.net_flows(Feeds(spark, data_dir).flow_feed), "daily_flows_etl", LOAD_TS)
    out = rows.select("security_id", "flow_date", "fii_buy_value", "fii_sell_value", "dii_buy_value",
                      "dii_sell_value", "net_fii_flow", "net_dii_flow", "load_timestamp", "source_file", "job_name")
    TableStore(spark).append(out, "staging/stg_institutional_flows")
    return out


def stage_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions as delivered with lineage; the vendor factor is kept, never recomputed."""
    feed = Feeds(spark, data_dir).corporate_action_feed
    out = staging.with_lineage(feed, "corporate_actions_etl", LOAD_TS).select("security_id", "action_type", "ex_date", "record_date", "payment_date", "split_ratio_from",
                     "split_ratio_to", "bonus_ratio_from", "bonus_ratio_to", "rights_ratio_from", "rights_ratio_to",
                     "dividend_amount", "rights_price", "adjustment_factor", "details", "load_timestamp",
                     "source_file", "job_name")
    TableStore(spark).append(out, "staging/stg_corporate_actions")
    return out


def stage_index_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    out = staging.with_lineage(Feeds(spark, data_dir).index_membership, "index_constituents_etl", LOAD_TS)
    TableStore(spark).append(out, "staging/stg_index_constituents")
    return out


def late_price_rows(spark: SparkSession, data_dir: str, mark: str = "2024-06-30",
                    last_run: str = "2024-07-01 00:00:00") -> DataFrame:
    """Delivered rows at or before the mark, kept in a late-arrivals table instead of being lost."""
    rows = staging.late_rows(Feeds(spark, data_dir).price_feed, "price_date", dt.date.fromisoformat(mark),
                             "arrived_at", dt.datetime.fromisoformat(last_run)).select(*PRICE_COLUMNS)
    return TableStore(spark).append(rows, "staging/late_price_rows").select(*PRICE_COLUMNS)


def replace_fact_range(spark: SparkSession, data_dir: str, start: str = "2023-01-01", end: str = "2023-12-31",
                       cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Replace one date range of a price table with a rebuilt batch, twice, leaving other rows untouched."""
    feed = Feeds(spark, data_dir).price_feed
    cols = ["security_id", "price_date", "close", "volume"]
    target = known_prices(feed.filter(F.col("arrived_at") < ts_lit(dt.datetime.fromisoformat(cutoff)))).select(*cols)
    batch = known_prices(feed).select(*cols)
    store = TableStore(spark)
    name = "integration/known_prices"
    store.replace_range(target, name, "price_date", "1900-01-01", "2100-12-31")
    store.replace_range(batch, name, "price_date", start, end)
    return store.replace_range(batch, name, "price_date", start, end).select(*cols)


def insert_missing_prices(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01 00:00:00") -> DataFrame:
    """Append only batch rows whose (security_id, price_date) the target lacks."""
    feed = Feeds(spark, data_dir).price_feed.filter(F.col("security_id").isNotNull()
                                                    & F.col("price_date").isNotNull())
    cut = ts_lit(dt.datetime.fromisoformat(cutoff))
    cols = ["security_id", "price_date", "open", "high", "low", "close", "volume", "source_file", "arrived_at"]
    target = feed.filter(F.col("arrived_at") < cut).select(*cols)
    batch = feed.filter(F.col("arrived_at") >= cut).select(*cols)
    store = TableStore(spark)
    store.overwrite(target, "integration/price_rows")
    inserted = batch.join(store.read("integration/price_rows").select("security_id", "price_date"),
                          ["security_id", "price_date"], "left_anti").select(*cols).checkpoint(eager=True)
    store.append(inserted, "integration/price_rows")
    return inserted


def compact_price_table(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Rewrite the price table range-partitioned and sorted by security and date, with fresh statistics.

    Sorted files give tight per-row-group min/max statistics, so a filter on
    a security or date range skips most row groups; a per-column statistics
    table (rows, NULLs, minimum, maximum) is written beside the data.
    """
    feed = Feeds(spark, data_dir).price_feed.select(*PRICE_COLUMNS)
    store = TableStore(spark)
    key = ["security_id", "price_date"]
    # Without a number, the sizes of the shuffled rows decide how many files there are.
    ranged = feed.repartitionByRange(files, *key) if files else feed.repartitionByRange(*key)
    laid_out = ranged.sortWithinPartitions(*key)
    table = store.overwrite(laid_out, "staging/stg_daily_prices_compacted")
    stats = table.agg(F.count(F.lit(1)).alias("row_count"),
                      *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in PRICE_COLUMNS],
                      *[F.min(c).cast("string").alias(f"{c}_min") for c in PRICE_COLUMNS],
                      *[F.max(c).cast("string").alias(f"{c}_max") for c in PRICE_COLUMNS])
    store.overwrite(stats, "staging/stg_daily_prices_compacted_stats")
    return table


def apply_retention(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31", enabled: bool = False) -> DataFrame:
    """Apply each zone's retention limit to its table and report kept and dropped rows.

    Retention is opt-in: library callers pass ``enabled``; without it the
    counts are reported and nothing is rewritten.
    """
    feeds = Feeds(spark, data_dir)
    cutoffs = staging.retention_cutoffs(dt.date.fromisoformat(as_of))
    zones = [("staging", "price_feed", "price_date"), ("integration", "price_feed", "price_date"),
             ("presentation", "price_feed", "price_date"), ("audit", "query_log", "query_timestamp")]
    store = TableStore(spark)
    rows = []
    for zone, table, col in zones:
        name = f"{zone}/{table}"
        if enabled:
            store.write_version(feeds.table(table), name)
            kept, dropped = staging.apply_retention(store, name, col, cutoffs[zone])
        else:
            old = F.col(col).isNotNull() & (F.col(col).cast("date") < date_lit(cutoffs[zone]))
            r = feeds.table(table).agg(F.count_if(~old).alias("k"), F.count_if(old).alias("d")).first()
            kept, dropped = r["k"], r["d"]
        rows.append((zone, int(kept), int(dropped)))
    return spark.createDataFrame(rows, "zone string, kept_rows bigint, dropped_rows bigint")
