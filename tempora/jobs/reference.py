"""Reference data jobs: the security dimension, index membership, the trading
calendar, institutional flows and the macro series aligned to trading days."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.columns import date_lit
from tempora.jobs.context import FLOW_FACT_RANGE, Warehouse
from tempora.operators.asof import asof_steps, bucket_steps, join_steps
from tempora.operators.versioning import version_history
from tempora.plans import calendar as cal
from tempora.plans.marts import with_current_attrs
from tempora.plans.securities import current_members, listed_universe, members_as_of, merge_security_changes
from tempora.plans.staging import net_flows
from tempora.sources.store import TableStore
from tempora.sources.tables import Feeds

FLOW_VALUES = ["fii_buy_value", "fii_sell_value", "dii_buy_value", "dii_sell_value"]
PRICE_VALUES = ["open", "high", "low", "close", "volume"]


def index_constituents_as_of(spark: SparkSession, data_dir: str, as_of: str = "2020-06-30") -> DataFrame:
    f = Feeds(spark, data_dir)
    return members_as_of(f.index_membership, f.security_master, as_of)


def current_index_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return current_members(f.index_membership, f.security_master)


def listed_universe_as_of(spark: SparkSession, data_dir: str, as_of: str = "2020-06-30") -> DataFrame:
    return listed_universe(Feeds(spark, data_dir).security_master, as_of)


def scd2_security_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge received attribute changes into the type-2 security dimension and publish the new version."""
    f = Feeds(spark, data_dir)
    merged = merge_security_changes(f.security_master, f.security_changes)
    return TableStore(spark).write_version(merged, "integration/dim_security")


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.trading_calendar(spark, Feeds(spark, data_dir).price_feed)


def build_trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension, written as a table."""
    return TableStore(spark).overwrite(_calendar(spark, data_dir), "presentation/dim_date")


def calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.calendar_summary(spark, _calendar(spark, data_dir))


def month_end_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.month_end_trading_days(spark, _calendar(spark, data_dir))


def align_macro_to_trading_days(spark: SparkSession, data_dir: str, start: str = "2008-01-01",
                                end: str = "2024-12-31") -> DataFrame:
    """Each indicator's latest print known on every trading day, revisions taking over once published.

    The prints of each indicator fold into a step function over publication
    dates; trading days join the steps on a year bucket with an exact range
    check, so no day-by-indicator grid is ever formed.
    """
    calendar = _calendar(spark, data_dir)
    days = calendar.filter(F.col("is_trading_day") & F.col("calendar_date").between(date_lit(start), date_lit(end)))
    prints = Feeds(spark, data_dir).macro_feed.filter(F.col("indicator_value").isNotNull()).distinct()
    steps = asof_steps(prints, ["indicator_name"], "publication_date",
                       rank=["indicator_date", "publication_date"],
                       payload=["indicator_date", "publication_date", "indicator_value"])
    joined = join_steps(days.select(F.col("calendar_date").alias("trading_date")), bucket_steps(steps, ["indicator_name"]),
                        [], "trading_date", how="inner")
    return joined.select(F.col("_r_indicator_name").alias("indicator_name"), "trading_date",
                         F.col("_b.indicator_date").alias("value_date"),
                         F.col("_b.publication_date").alias("publication_date"),
                         F.col("_b.indicator_value").alias("indicator_value"))


# Flows ----------------------------------------------------------------------------------

def vault_flows(flow_feed: DataFrame) -> DataFrame:
    rows = flow_feed.filter(F.col("security_id").isNotNull() & F.col("flow_date").isNotNull())
    versions = version_history(rows, ["security_id", "flow_date"],
                               [F.col("arrived_at"), F.col("source_file"),
                                *[F.col(c).asc_nulls_last() for c in FLOW_VALUES]], FLOW_VALUES)
    return with_net_flows(versions)


def with_net_flows(versions: DataFrame) -> DataFrame:
    return net_flows(versions).select("security_id", "flow_date", *FLOW_VALUES, "net_fii_flow", "net_dii_flow",
                                      "valid_from", "valid_to", "is_current")


def vault_prices(price_feed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Versions of each price; ``carry`` names further columns of the row that opened a version."""
    rows = price_feed.filter(F.col("security_id").isNotNull() & F.col("price_date").isNotNull())
    return version_history(rows, ["security_id", "price_date"],
                           [F.col("arrived_at"), F.col("source_file"),
                            *[F.col(c).asc_nulls_last() for c in ["close", "volume", "open", "high", "low"]]],
                           PRICE_VALUES, carry=carry)


def upsert_vault_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    vault = vault_flows(Feeds(spark, data_dir).flow_feed)
    return TableStore(spark).write_version(vault, "integration/vault_flows")


def upsert_vault_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    vault = vault_prices(Feeds(spark, data_dir).price_feed)
    return TableStore(spark).write_version(vault, "integration/vault_prices")


def fact_institutional_flows(flow_feed: DataFrame, security_master: DataFrame, start: str, end: str) -> DataFrame:
    return flow_fact_of(vault_flows(flow_feed), security_master, start, end)


def flow_fact_of(vault: DataFrame, security_master: DataFrame, start: str, end: str) -> DataFrame:
    """The flow fact of the current versions in a vault."""
    current = vault.filter(F.col("is_current") & F.col("flow_date").between(
        date_lit(start), date_lit(end)))
    rows = with_current_attrs(current, security_master, ["security_key"])
    return rows.select("security_id", "flow_date", "security_key", "net_fii_flow", "net_dii_flow",
                       (F.col("net_fii_flow") + F.col("net_dii_flow")).alias("total_institutional_flow"))


def load_fact_institutional_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow fact from current flow versions of known securities; replaces the range and logs the load."""
    started = dt.datetime.now()
    f = Feeds(spark, data_dir)
    fact = fact_institutional_flows(f.flow_feed, f.security_master, *FLOW_FACT_RANGE)
    store = TableStore(spark)
    table = store.replace_range(fact, "presentation/fact_institutional_flows", "flow_date", *FLOW_FACT_RANGE)
    rows = table.filter(F.col("flow_date").between(date_lit(FLOW_FACT_RANGE[0]), date_lit(FLOW_FACT_RANGE[1])))
    store.log_run("load_fact_institutional_flows", "SUCCESS", rows.count(), started)
    return rows.drop("year")


def sector_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    fact = fact_institutional_flows(f.flow_feed, f.security_master, *FLOW_FACT_RANGE)
    rows = with_current_attrs(fact, f.security_master, ["sector"])
    return rows.groupBy("sector", F.trunc("flow_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("flow_rows"), F.sum("net_fii_flow").alias("net_fii_flow"),
        F.sum("net_dii_flow").alias("net_dii_flow"),
        F.sum("total_institutional_flow").alias("total_institutional_flow"))


class FlowWarehouse(Warehouse):
    """A warehouse that also exposes the flow fact."""

    @cached_property
    def flow_fact(self) -> DataFrame:
        return fact_institutional_flows(self.feeds.flow_feed, self.feeds.security_master, *FLOW_FACT_RANGE)
