"""Declared schemas of the input feeds and a reader for a folder of them.

Each feed is read by name from ``<data_dir>/<name>.parquet`` and projected onto
its declared schema, so a job sees the same column types whatever the writer
inferred.  Reads are lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PRICE = "decimal(18,4)"
MONEY = "decimal(18,2)"
FACTOR = "decimal(18,10)"

FINANCIAL_MEASURES = [
    "revenue", "cost_of_revenue", "gross_profit", "operating_expenses", "ebitda", "ebit",
    "interest_expense", "tax_expense", "net_income", "total_assets", "current_assets",
    "non_current_assets", "total_liabilities", "current_liabilities", "non_current_liabilities",
    "total_equity", "operating_cash_flow", "investing_cash_flow", "financing_cash_flow",
    "free_cash_flow",
]

# The six measures whose change opens a new statement version.
TRACKED_FINANCIALS = ["revenue", "ebitda", "net_income", "total_assets", "total_liabilities", "total_equity"]

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "security_master": [
        ("security_key", "bigint"), ("security_id", "string"), ("security_name", "string"),
        ("isin", "string"), ("nse_symbol", "string"), ("bse_code", "string"), ("sector", "string"),
        ("industry", "string"), ("market_cap_category", "string"), ("listing_date", "date"),
        ("delisting_date", "date"), ("delisting_reason", "string"), ("is_current", "boolean"),
        ("valid_from", "date"), ("valid_to", "date"),
    ],
    "security_changes": [
        ("security_id", "string"), ("change_date", "date"), ("security_name", "string"),
        ("sector", "string"), ("industry", "string"), ("market_cap_category", "string"),
        ("source_file", "string"), ("received_at", "timestamp_ntz"),
    ],
    "price_feed": [
        ("security_id", "string"), ("price_date", "date"), ("open", PRICE), ("high", PRICE),
        ("low", PRICE), ("close", PRICE), ("volume", "bigint"), ("turnover", MONEY),
        ("source", "string"), ("source_file", "string"), ("arrived_at", "timestamp_ntz"),
    ],
    "corporate_action_feed": [
        ("security_id", "string"), ("action_type", "string"), ("ex_date", "date"),
        ("record_date", "date"), ("payment_date", "date"), ("split_ratio_from", "int"),
        ("split_ratio_to", "int"), ("bonus_ratio_from", "int"), ("bonus_ratio_to", "int"),
        ("rights_ratio_from", "int"), ("rights_ratio_to", "int"), ("dividend_amount", PRICE),
        ("rights_price", PRICE), ("adjustment_factor", FACTOR), ("details", "string"),
        ("source_file", "string"), ("arrived_at", "timestamp_ntz"),
    ],
    "financial_feed": [
        ("security_id", "string"), ("reporting_period_end", "date"), ("publication_date", "date"),
        *[(m, MONEY) for m in FINANCIAL_MEASURES],
        ("shares_outstanding", "bigint"), ("source_file", "string"), ("arrived_at", "timestamp_ntz"),
    ],
    "financial_metrics_long": [
        ("security_id", "string"), ("reporting_period_end", "date"), ("publication_date", "date"),
        ("metric_name", "string"), ("metric_value", MONEY), ("source_file", "string"),
    ],
    "flow_feed": [
        ("security_id", "string"), ("flow_date", "date"), ("fii_buy_value", MONEY),
        ("fii_sell_value", MONEY), ("dii_buy_value", MONEY), ("dii_sell_value", MONEY),
        ("source_file", "string"), ("arrived_at", "timestamp_ntz"),
    ],
    "index_membership": [
        ("index_name", "string"), ("security_id", "string"), ("effective_date", "date"),
        ("exit_date", "date"), ("is_current", "boolean"), ("weight", "decimal(10,6)"),
    ],
    "macro_feed": [
        ("indicator_name", "string"), ("indicator_date", "date"), ("indicator_value", PRICE),
        ("unit", "string"), ("frequency", "string"), ("source", "string"),
        ("publication_date", "date"),
    ],
    "query_log": [
        ("query_id", "bigint"), ("user_name", "string"), ("query_text", "string"),
        ("query_timestamp", "timestamp_ntz"), ("execution_time_ms", "int"),
        ("rows_returned", "bigint"), ("query_status", "string"), ("error_message", "string"),
        ("source_application", "string"), ("queue_name", "string"), ("queue_wait_ms", "int"),
    ],
    "etl_runs": [
        ("job_log_id", "bigint"), ("job_name", "string"), ("job_run_id", "string"),
        ("data_source", "string"), ("stage_name", "string"), ("start_time", "timestamp_ntz"),
        ("end_time", "timestamp_ntz"), ("status", "string"), ("records_processed", "bigint"),
        ("records_inserted", "bigint"), ("records_updated", "bigint"), ("records_failed", "bigint"),
        ("source_file", "string"), ("error_message", "string"),
        ("execution_time_seconds", "int"),
    ],
    "rule_results": [
        ("data_source", "string"), ("file_name", "string"),
        ("validation_timestamp", "timestamp_ntz"), ("rule_name", "string"),
        ("rule_status", "string"), ("message", "string"), ("failed_count", "bigint"),
        ("total_count", "bigint"),
    ],
}

FEED_NAMES = list(SCHEMAS)


def ddl(name: str) -> str:
    """The declared schema of a feed as a DDL string."""
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared columns of feed ``name``.

    Columns already of the declared type pass through untouched (no cast in
    the plan); others are converted with ``try_cast`` so a malformed value
    becomes NULL for the quality rules to report instead of failing the read.
    """
    present = dict(df.dtypes)
    cols: list[Column] = []
    for col, typ in SCHEMAS[name]:
        if col not in present:
            cols.append(F.lit(None).cast(typ).alias(col))
        elif present[col] == typ:
            cols.append(F.col(col))
        else:
            cols.append(F.col(col).try_cast(typ).alias(col))
    return df.select(*cols)


class Feeds:
    """Lazy access to the input tables stored as ``<data_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return conform(self.spark.read.parquet(self.path(name)), name)

    def raw(self, name: str) -> DataFrame:
        """The stored table with its own columns and types, unprojected."""
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def security_master(self) -> DataFrame:
        return self.table("security_master")

    @cached_property
    def security_changes(self) -> DataFrame:
        return self.table("security_changes")

    @cached_property
    def price_feed(self) -> DataFrame:
        return self.table("price_feed")

    @cached_property
    def corporate_action_feed(self) -> DataFrame:
        return self.table("corporate_action_feed")

    @cached_property
    def financial_feed(self) -> DataFrame:
        return self.table("financial_feed")

    @cached_property
    def financial_metrics_long(self) -> DataFrame:
        return self.table("financial_metrics_long")

    @cached_property
    def flow_feed(self) -> DataFrame:
        return self.table("flow_feed")

    @cached_property
    def index_membership(self) -> DataFrame:
        return self.table("index_membership")

    @cached_property
    def macro_feed(self) -> DataFrame:
        return self.table("macro_feed")

    @cached_property
    def query_log(self) -> DataFrame:
        return self.table("query_log")

    @cached_property
    def etl_runs(self) -> DataFrame:
        return self.table("etl_runs")

    @cached_property
    def rule_results(self) -> DataFrame:
        return self.table("rule_results")
