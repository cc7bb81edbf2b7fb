"""Marts over the facts: rolling returns and risk, sector aggregates, market-cap ranks.

All per-security windows share one partitioning (``security_id`` ordered by
``price_date``), so the return and risk columns plan as one exchange and one
sort; cross-sectional ranks run only after the data is one row per security.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.columns import pct_change_if_positive
from tempora.operators.keys import as_dimension, first_per_key
from tempora.plans.prices import current_securities

# Trailing horizons in rows: 1 day, 1 week, 1, 3 and 6 months, 1 and 3 years.
RETURN_HORIZONS = [("1d", 1), ("1w", 5), ("1m", 21), ("3m", 63), ("6m", 126), ("1y", 252), ("3y", 756)]


def by_security() -> Window:
    return Window.partitionBy("security_id").orderBy("price_date")


def _return_columns() -> list[Column]:
    w = by_security()
    return [pct_change_if_positive("close_price", F.lag("close_price", n).over(w)).alias(f"return_{name}")
            for name, n in RETURN_HORIZONS]


def _risk_columns() -> list[Column]:
    w = by_security().rowsBetween(-19, 0)
    return [F.stddev_samp("price_change_pct").over(w).alias("volatility_20d"),
            F.avg("volume").over(w).alias("avg_volume_20d")]


def rolling_returns(fact: DataFrame) -> DataFrame:
    """Percent return over each trailing horizon, NULL unless the base close is positive."""
    return fact.filter(F.col("close_price").isNotNull()).select("security_id", "price_date", "close_price", *_return_columns())


def rolling_risk(fact: DataFrame) -> DataFrame:
    """Twenty-row sample deviation of daily change (a fraction) and mean volume."""
    return fact.select("security_id", "price_date", *_risk_columns())


def returns_and_risk(fact: DataFrame) -> DataFrame:
    """Trailing returns and risk of every fact row, from one shuffle of the fact (whose closes are never NULL)."""
    return fact.select("security_id", "price_date", "close_price", *_return_columns(), *_risk_columns())


def with_current_attrs(df: DataFrame, security_master: DataFrame, cols: list[str]) -> DataFrame:
    cur = as_dimension(current_securities(security_master).select("security_id", *cols))
    return df.join(cur, on="security_id", how="inner")


def sector_daily_aggregates(fact: DataFrame, security_master: DataFrame) -> DataFrame:
    rows = with_current_attrs(fact, security_master, ["sector"])
    return rows.groupBy("price_date", "sector").agg(
        F.count("security_id").alias("num_securities"),
        F.avg("close_price").alias("avg_close"),
        F.sum("volume").alias("total_volume"),
        F.avg("price_change_pct").alias("avg_change_pct"),
        F.stddev_samp("price_change_pct").alias("stddev_change_pct"))


def market_cap_rankings(price_fact: DataFrame, fin_fact: DataFrame, security_master: DataFrame) -> DataFrame:
    """Proxy market cap (latest close times latest equity) and its ascending 100-tile.

    The tile is a global rank, computed after reducing to one row per
    security, so the single-partition window holds one row per listed name.
    """
    universe = (current_securities(security_master).filter(F.col("delisting_date").isNull())
                .select("security_id", "sector", "market_cap_category"))
    latest_close = price_fact.groupBy("security_id").agg(
        F.max(F.struct("price_date", "close_price")).alias("_p")).select(
        "security_id", F.col("_p.close_price").alias("latest_close"))
    latest_equity = fin_fact.groupBy("security_id").agg(
        F.max(F.struct("reporting_period_end", "publication_date", "total_equity")).alias("_f")).select(
        "security_id", F.col("_f.total_equity").alias("_eq"))
    rows = (latest_close.join(universe, on="security_id", how="inner")
            .join(latest_equity, on="security_id", how="left")
            .withColumn("latest_equity", F.coalesce("_eq", F.lit(0).cast("decimal(18,2)")))
            .withColumn("market_cap", F.col("latest_close") * F.col("latest_equity").cast("double")))
    tile = F.ntile(100).over(Window.orderBy(F.asc("market_cap"), F.asc("security_id")))
    return rows.select("security_id", "sector", "market_cap_category", "latest_close", "latest_equity",
                       "market_cap", tile.alias("percentile_rank"))


def latest_row_per_security(df: DataFrame, time_col: str) -> DataFrame:
    return first_per_key(df, ["security_id"], [F.desc(time_col)])
