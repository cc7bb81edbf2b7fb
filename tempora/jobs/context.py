"""Derived datasets shared by the jobs of one run.

A ``Warehouse`` wraps the input feeds of a folder and builds each derived
frame (known prices, factors, facts, vaults, marts) once per run, lazily, so a
job that needs the fact and a mart plans one lineage rather than two copies.
Frames read by several consumers are persisted (memory, spilling to disk); a
lost executor's blocks are rebuilt from lineage, so persistence never changes
a result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tempora.plans import financials as fin
from tempora.plans import marts
from tempora.plans import prices
from tempora.sources.tables import Feeds

PRICE_FACT_RANGE = ("2008-01-01", "2024-12-31")
FINANCIAL_FACT_RANGE = ("2007-01-01", "2024-12-31")
FLOW_FACT_RANGE = ("2012-01-01", "2024-12-31")


# Frames persisted by the most recent warehouse; a new warehouse (the next job) releases them, so a
# long-lived session holds the cached inputs of one job at a time.
_LAST_PERSISTED: list[DataFrame] = []


class Warehouse:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.feeds = Feeds(spark, data_dir)
        for df in _LAST_PERSISTED:
            df.unpersist()
        _LAST_PERSISTED.clear()
        self._persisted = _LAST_PERSISTED

    # Prices -----------------------------------------------------------------------
    def shared(self, df: DataFrame) -> DataFrame:
        """Persist a frame that several consumers of this run read."""
        self._persisted.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @cached_property
    def known_prices(self) -> DataFrame:
        # Only the traded values travel on; ordering columns are dropped after the pick.
        known = prices.known_prices(self.feeds.price_feed).select(
            "security_id", "price_date", "open", "high", "low", "close", "volume")
        return self.shared(known)

    @cached_property
    def factors(self) -> DataFrame:
        return self.shared(prices.action_factors(self.feeds.corporate_action_feed, self.known_prices))

    @cached_property
    def adjusted(self) -> DataFrame:
        return prices.adjust_prices(self.known_prices, self.factors)

    @cached_property
    def price_fact(self) -> DataFrame:
        return self.shared(prices.fact_daily_prices(self.adjusted, self.feeds.security_master, *PRICE_FACT_RANGE))

    @cached_property
    def returns(self) -> DataFrame:
        return marts.rolling_returns(self.price_fact)

    # Statements -------------------------------------------------------------------
    @cached_property
    def vault_financials(self) -> DataFrame:
        return fin.vault_financials(self.feeds.financial_feed)

    @cached_property
    def financial_fact(self) -> DataFrame:
        return self.shared(fin.fact_quarterly_financials(self.vault_financials, self.feeds.security_master,
                                                         *FINANCIAL_FACT_RANGE))

    @cached_property
    def ratios(self) -> DataFrame:
        return fin.ratios(self.financial_fact)

    @cached_property
    def growth(self) -> DataFrame:
        return fin.revenue_growth(self.financial_fact)
