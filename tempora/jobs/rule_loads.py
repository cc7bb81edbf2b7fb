"""Loading delivered files by the verdict of a caller's rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.jobs.reference import FLOW_VALUES
from tempora.plans.rules import InRange, KnownIn, Nulls, RatioOfSums, Rule, Unique, checked_rows, file_verdicts
from tempora.sources.store import TableStore
from tempora.sources.tables import Feeds

MIN_PASS_RATE = 95.0


def flow_rules(security_master: DataFrame) -> list[Rule]:
    """The usual rules for institutional flow files."""
    return [
        Nulls("null_keys", ["security_id", "flow_date"]),
        Nulls("null_values", FLOW_VALUES, most_percent=5.0),
        InRange("not_negative", FLOW_VALUES, low=0),
        KnownIn("known_security", "security_id", security_master.select("security_id")),
        Unique("duplicate_check", ["security_id", "flow_date"]),
        RatioOfSums("fii_balance", "fii_buy_value", "fii_sell_value", 0.2, 5.0),
    ]


def load_files_by_rules(rows: DataFrame, rules: Sequence[Rule], store: TableStore, feed: str, file_col: str = "source_file",
                        min_pass_rate: float = MIN_PASS_RATE) -> DataFrame:
    """Check each file in ``rows`` and load it only if enough rules pass; returns one row per file and rule.

    Rows of loaded files go to ``staging``, the failed rows of the others to
    ``quarantine`` with the rules they fail.  ``control`` gets the results of
    this call, a summary per file, and an alert per file that is not loaded.
    """
    checked, usable = checked_rows(rows, rules, file_col)
    # Written before anything rests on them, so the rules run once.
    results = store.overwrite(file_verdicts(checked, rules, usable, file_col, min_pass_rate), f"control/{feed}_rule_results")
    summary = results.groupBy(file_col, "pass_rate", "is_loaded").agg(
        F.count("*").alias("rules"), F.count_if(F.col("status") == "PASS").alias("passed"),
        F.array_sort(F.collect_list(F.when(F.col("status") != "PASS", F.col("rule_name")))).alias("not_passed"))
    files = store.overwrite(summary.withColumn("checked_at", F.current_timestamp()), f"control/{feed}_file_summaries")
    store.append(files.filter("NOT is_loaded"), f"control/{feed}_alerts")
    routed = checked.select(*rows.columns, "failed_rules").join(files.select(file_col, "is_loaded"), file_col)
    store.append(routed.filter("is_loaded").select(*rows.columns), f"staging/{feed}")
    store.append(routed.filter("NOT is_loaded AND size(failed_rules) > 0").drop("is_loaded"), f"quarantine/{feed}")
    return results


def load_flow_files_by_rules(spark: SparkSession, data_dir: str, rules: Sequence[Rule] | None = None, store: TableStore | None = None) -> DataFrame:
    """Check each institutional flow file and load it at a pass rate of 95 or more."""
    feeds = Feeds(spark, data_dir)
    return load_files_by_rules(feeds.flow_feed, rules or flow_rules(feeds.security_master), store or TableStore(spark), "flows")
