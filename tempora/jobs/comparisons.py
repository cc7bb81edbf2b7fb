"""Comparisons that tell how far a figure can be trusted: one vendor against the other, restated growth
against the original, today's index members against those of the day, and files against their findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.columns import active_at
from tempora.jobs.context import Warehouse
from tempora.jobs.statements import glossary_cases
from tempora.plans import financials as fin
from tempora.sources.tables import TRACKED_FINANCIALS, Feeds


def reconcile_vendor_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both vendors' values of each statement measure, and whether they match within one percent.

    The second vendor's metric names are mapped by the glossary.  Both sides
    meet in one aggregate per statement, so neither is joined.
    """
    feeds = Feeds(spark, data_dir)
    exact, synonym = glossary_cases()
    keys = ", ".join(fin.STATEMENT_KEY)
    first = ", ".join(f"{m} AS first_{m}, CAST(NULL AS DECIMAL(18,2)) AS second_{m}" for m in TRACKED_FINANCIALS)
    second = ", ".join(f"NULL, CASE WHEN measure = '{m}' THEN metric_value END" for m in TRACKED_FINANCIALS)
    greatest = ", ".join(f"max(first_{m}) AS first_{m}, max(second_{m}) AS second_{m}" for m in TRACKED_FINANCIALS)
    pairs = ", ".join(f"struct('{m}' AS measure, first_{m} AS first_value, second_{m} AS second_value)"
                      for m in TRACKED_FINANCIALS)
    return spark.sql(f"""
        WITH named AS (
            SELECT {keys}, metric_value, replace(lower(trim(metric_name)), '_', ' ') AS n FROM {{metrics}}
            WHERE security_id IS NOT NULL AND reporting_period_end IS NOT NULL AND publication_date IS NOT NULL),
        mapped AS (SELECT {keys}, metric_value, coalesce({exact}, {synonym}) AS measure FROM named),
        delivered AS (SELECT {keys}, {first} FROM {{statements}}
                      UNION ALL SELECT {keys}, {second} FROM mapped WHERE measure IS NOT NULL),
        merged AS (SELECT {keys}, {greatest} FROM delivered GROUP BY {keys})
        SELECT {keys}, measure, first_value, second_value,
               CASE WHEN second_value IS NULL THEN 'first_only' WHEN first_value IS NULL THEN 'second_only'
                    WHEN abs(second_value - first_value) * 100 <= abs(first_value) THEN 'match' ELSE 'differs' END AS status
        FROM (SELECT {keys}, inline(array({pairs})) FROM merged)
        WHERE first_value IS NOT NULL OR second_value IS NOT NULL""",
                     metrics=feeds.financial_metrics_long,
                     statements=fin.current_statements(fin.vault_financials(feeds.financial_feed)))


def restated_growth_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year growth between original statements and between restated ones, and how far they differ.

    The base is four of the security's periods back.  Only periods where the
    period or its base was published more than once are listed.
    """
    statements = fin.current_statements(fin.vault_financials(Feeds(spark, data_dir).financial_feed))

    def growth(now: str, base: str) -> str:
        return (f"CASE WHEN {base} > 0 THEN (CAST({now} AS DOUBLE) - CAST({base} AS DOUBLE))"
                f" / CAST({base} AS DOUBLE) * 100 END")

    return spark.sql(f"""
        WITH quarters AS (
            SELECT security_id, reporting_period_end, count(*) AS publications,
                   min(publication_date) AS original_publication_date, max(publication_date) AS restated_publication_date,
                   min_by(struct(revenue, net_income), publication_date) AS original,
                   max_by(struct(revenue, net_income), publication_date) AS restated
            FROM {{statements}} GROUP BY security_id, reporting_period_end),
        based AS (
            SELECT *, lag(publications, 4) OVER w AS base_publications, lag(original, 4) OVER w AS original_base,
                   lag(restated, 4) OVER w AS restated_base
            FROM quarters WINDOW w AS (PARTITION BY security_id ORDER BY reporting_period_end)),
        grown AS (
            SELECT *, {growth("original.revenue", "original_base.revenue")} AS original_revenue_growth_pct,
                   {growth("restated.revenue", "restated_base.revenue")} AS restated_revenue_growth_pct,
                   {growth("original.net_income", "original_base.net_income")} AS original_net_income_growth_pct,
                   {growth("restated.net_income", "restated_base.net_income")} AS restated_net_income_growth_pct
            FROM based WHERE base_publications IS NOT NULL AND (publications > 1 OR base_publications > 1))
        SELECT security_id, reporting_period_end, original_publication_date, restated_publication_date,
               original_revenue_growth_pct, restated_revenue_growth_pct,
               restated_revenue_growth_pct - original_revenue_growth_pct AS revenue_growth_drift,
               original_net_income_growth_pct, restated_net_income_growth_pct,
               restated_net_income_growth_pct - original_net_income_growth_pct AS net_income_growth_drift
        FROM grown""", statements=statements)


def survivorship_bias_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index and year, what a study of today's members gets wrong about the members of each day.

    Each index and security is one row with its few membership intervals, so a
    price row meets it once, however many intervals cover the day.
    """
    wh = Warehouse(spark, data_dir)
    stints = wh.feeds.index_membership.groupBy("index_name", "security_id").agg(
        F.coalesce(F.bool_or("is_current"), F.lit(False)).alias("today"),
        F.collect_set(F.struct("effective_date", "exit_date")).alias("stints"))
    on_day = F.exists("stints", lambda s: F.coalesce(active_at(s["effective_date"], s["exit_date"], F.col("price_date")), F.lit(False)))
    rows = (wh.price_fact.select("security_id", "price_date", "price_change_pct").join(stints, "security_id")
            .withColumn("on_day", on_day).filter("today OR on_day"))
    return rows.groupBy("index_name", F.year("price_date").alias("year")).agg(
        F.count_if("today").alias("naive_rows"),
        F.count_if(F.col("today") & ~F.col("on_day")).alias("lookahead_rows"),
        F.count_if(~F.col("today")).alias("missed_rows"),
        F.avg(F.when(F.col("today"), F.col("price_change_pct"))).alias("naive_change_pct"),
        F.avg(F.when(F.col("on_day"), F.col("price_change_pct"))).alias("true_change_pct"))


def file_finding_examples(spark: SparkSession, data_dir: str, price_examples: int = 10,
                          balance_examples: int = 5) -> DataFrame:
    """The first rows behind each file's price-move and balance-sheet warnings, for its sender to mend.

    Examples are ranked apart from the counts, so only the first few rows of
    a file with very many findings are sent to be ranked.
    """
    feeds = Feeds(spark, data_dir)
    found = spark.sql("""
        SELECT source_file, 'price_change' AS finding, security_id, price_date AS record_date, close AS tie_1,
               CAST(NULL AS DATE) AS tie_2, try_divide(CAST(close - previous AS DOUBLE), CAST(previous AS DOUBLE)) * 100 AS amount
        FROM (SELECT source_file, security_id, price_date, close,
                     lag(close) OVER (PARTITION BY source_file, security_id
                                      ORDER BY price_date NULLS LAST, close NULLS LAST) AS previous
              FROM {prices} WHERE security_id <> '')
        WHERE abs(close - previous) > 0.5 * previous
        UNION ALL
        SELECT source_file, 'balance_sheet', security_id, reporting_period_end, NULL, publication_date,
               CAST(total_assets - total_liabilities - total_equity AS DOUBLE)
        FROM {statements}
        WHERE abs(total_assets - total_liabilities - total_equity) > 0.01 * abs(total_assets)""",
                      prices=feeds.price_feed, statements=feeds.financial_feed)
    return spark.sql(f"""
        WITH ranked AS (
            SELECT *, row_number() OVER (PARTITION BY source_file, finding
                                         ORDER BY security_id NULLS LAST, record_date NULLS LAST, tie_1 NULLS LAST,
                                                  tie_2 NULLS LAST, amount NULLS LAST) AS example_no
            FROM {{found}}),
        first_rows AS (SELECT * FROM ranked WHERE example_no <= {max(price_examples, balance_examples)}),
        counts AS (SELECT source_file, finding, count(*) AS finding_rows FROM {{found}} GROUP BY source_file, finding)
        SELECT r.source_file, r.finding, r.example_no, c.finding_rows, r.security_id, r.record_date, r.amount
        FROM first_rows r JOIN counts c ON r.source_file <=> c.source_file AND r.finding = c.finding
        WHERE r.example_no <= CASE r.finding WHEN 'price_change' THEN {price_examples} ELSE {balance_examples} END""",
                     found=found)
