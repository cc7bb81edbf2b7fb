"""Operational analytics over the query log, the ETL run log and the validation log.

Log tables are the largest inputs, so every job here is a single pass with
partial (map-side) aggregation: a user or queue holding a large share of rows
never lands in one task unaggregated.  Rows shipped twice (same id) are
dropped with ``dropDuplicates`` on the id, itself a partial aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.sources.tables import FEED_NAMES, Feeds

# Costing constants: warehouse compute per charged hour, the expensive-query
# estimate per hour, and object storage per GiB-month.
CHARGED_HOUR_COST = 5.0
EXPENSIVE_QUERY_HOUR_COST = 1.086
STORAGE_GIB_COST = 0.023
# ETL compute: two workers at 0.44 per worker-hour.
ETL_WORKER_HOUR_COST = 0.44
ETL_WORKERS = 2

# Tables whose rows are time-sensitive, with the columns that filter them in time.
TEMPORAL_TABLES = {
    "fact_quarterly_financials": ["publication_date", "as_of_date"],
    "vault_financials": ["publication_date", "valid_from", "valid_to"],
    "dim_security": ["valid_from", "valid_to"],
    "dim_index_constituents": ["effective_date", "exit_date"],
}
# Tables an analyst may query.
REGISTERED_TABLES = [
    "fact_daily_prices", "fact_quarterly_financials", "fact_institutional_flows", "dim_security", "dim_date",
    "dim_index_constituents", "vault_financials", "mv_precomputed_ratios", "mv_rolling_returns",
    "mv_current_index_constituents", "mv_sector_aggregates", "mv_market_cap_rankings",
]


def unique_queries(feeds: Feeds) -> DataFrame:
    return feeds.query_log.dropDuplicates(["query_id"])


def usage_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily charged compute hours and their cost."""
    q = unique_queries(Feeds(spark, data_dir))
    return spark.sql(f"""
        SELECT to_date(query_timestamp) AS day, count(*) AS queries,
               CAST(sum(execution_time_ms) AS DOUBLE) / 3600000 AS charged_hours,
               CAST(sum(execution_time_ms) AS DOUBLE) / 3600000 * {CHARGED_HOUR_COST} AS estimated_cost
        FROM {{q}} GROUP BY to_date(query_timestamp)""", q=q)


def hourly_load_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean load score per hour: 80 over 60 s, 50 over 30 s, else 20."""
    q = unique_queries(Feeds(spark, data_dir))
    return spark.sql("""
        SELECT date_trunc('HOUR', query_timestamp) AS hour,
               avg(CASE WHEN execution_time_ms > 60000 THEN 80 WHEN execution_time_ms > 30000 THEN 50
                        ELSE 20 END) AS avg_load_score,
               count(*) AS query_count
        FROM {q} GROUP BY date_trunc('HOUR', query_timestamp)""", q=q)


def query_performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly volume, aborts, duration mean, maximum and exact percentiles, rows returned."""
    q = unique_queries(Feeds(spark, data_dir))
    return spark.sql("""
        SELECT date_trunc('HOUR', query_timestamp) AS hour, count(*) AS query_count,
               count_if(query_status IS DISTINCT FROM 'SUCCESS') AS aborted,
               avg(execution_time_ms) AS avg_ms, max(execution_time_ms) AS max_ms,
               percentile(execution_time_ms, 0.5) AS p50_ms, percentile(execution_time_ms, 0.95) AS p95_ms,
               sum(rows_returned) AS total_rows
        FROM {q} GROUP BY date_trunc('HOUR', query_timestamp)""", q=q)


def query_latency_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per-user latency percentiles from mergeable sketches.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so a service account with a large share of all
    queries costs no more memory than any other user; the rank error is at
    most ``1 / accuracy``.
    """
    q = unique_queries(Feeds(spark, data_dir))
    return spark.sql(f"""
        SELECT user_name, count(*) AS query_count,
               percentile_approx(execution_time_ms, 0.5, {accuracy}) AS p50_ms,
               percentile_approx(execution_time_ms, 0.95, {accuracy}) AS p95_ms,
               percentile_approx(execution_time_ms, 0.99, {accuracy}) AS p99_ms
        FROM {{q}} GROUP BY user_name""", q=q)


def expensive_queries(spark: SparkSession, data_dir: str, min_ms: int = 60000, n: int = 20) -> DataFrame:
    # Rows of one id are copies, so the slow ones are picked before copies are dropped: few rows are shuffled.
    slow = Feeds(spark, data_dir).query_log.filter(F.col("execution_time_ms") >= min_ms)
    q = slow.dropDuplicates(["query_id"])
    return spark.sql(f"""
        SELECT query_id, user_name, query_timestamp, execution_time_ms, query_status,
               CAST(execution_time_ms AS DOUBLE) / 3600000 * {EXPENSIVE_QUERY_HOUR_COST} AS est_cost,
               trim(query_text) AS query_text
        FROM {{q}} WHERE execution_time_ms >= {int(min_ms)}
        ORDER BY execution_time_ms DESC, query_id ASC LIMIT {int(n)}""", q=q)


def queue_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    q = unique_queries(Feeds(spark, data_dir))
    return spark.sql("""
        SELECT queue_name, count(*) AS query_count, avg(queue_wait_ms) AS avg_wait_ms,
               max(queue_wait_ms) AS max_wait_ms, count_if(queue_wait_ms > 0) AS waited_queries,
               avg(execution_time_ms) AS avg_exec_ms
        FROM {q} GROUP BY queue_name""", q=q)


def key_skew(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Rows per bucket of the stored query log, by id bucket and by user, with a skew level."""
    q = Feeds(spark, data_dir).query_log
    return spark.sql(f"""
        WITH counted AS (
            SELECT 'query_id_mod_{buckets}' AS analysis, CAST(pmod(query_id, {buckets}) AS STRING) AS bucket,
                   count(*) AS n
            FROM {{q}} GROUP BY pmod(query_id, {buckets})
            UNION ALL
            SELECT 'user_name' AS analysis, user_name AS bucket, count(*) AS n FROM {{q}} GROUP BY user_name)
        SELECT analysis, count(*) AS buckets, max(n) AS max_rows, min(n) AS min_rows,
               CAST(max(n) AS DOUBLE) / min(n) AS skew_ratio,
               CASE WHEN CAST(max(n) AS DOUBLE) / min(n) > 2.0 THEN 'HIGH'
                    WHEN CAST(max(n) AS DOUBLE) / min(n) > 1.5 THEN 'MEDIUM' END AS level,
               min_by(bucket, struct(-n, bucket IS NULL, bucket)) AS top_bucket
        FROM counted GROUP BY analysis""", q=q)


def etl_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = Feeds(spark, data_dir).etl_runs.dropDuplicates(["job_log_id"])
    return spark.sql("""
        SELECT date_trunc('HOUR', start_time) AS hour, job_name, data_source, count(*) AS runs,
               avg(execution_time_seconds) AS avg_seconds, max(execution_time_seconds) AS max_seconds,
               sum(records_processed) AS records_processed, sum(records_failed) AS records_failed,
               round(count_if(status = 'SUCCESS') * 100.0 / count(*), 2) AS success_rate
        FROM {r} GROUP BY date_trunc('HOUR', start_time), job_name, data_source""", r=runs).withColumn(
        "success_rate", F.col("success_rate").cast("double"))


def quality_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and source: files validated, distinct rules, mean file pass rate, failures, errors.

    A file is counted, with all its rule rows, on the day of its first validation.
    """
    rr = Feeds(spark, data_dir).rule_results.distinct()
    return spark.sql("""
        WITH files AS (
            SELECT data_source, file_name, to_date(min(validation_timestamp)) AS day,
                   CAST(count_if(rule_status = 'PASS') AS DOUBLE) * 100 / count(*) AS pass_rate,
                   count_if(rule_status = 'FAIL') AS failures, count_if(rule_status = 'ERROR') AS errors
            FROM {rr} GROUP BY data_source, file_name),
        per_day AS (
            SELECT day, data_source, count(*) AS files, round(avg(pass_rate), 2) AS avg_pass_rate,
                   sum(failures) AS failures, sum(errors) AS errors
            FROM files GROUP BY day, data_source),
        rules AS (
            SELECT f.day, f.data_source, count(DISTINCT r.rule_name) AS distinct_rules
            FROM files f JOIN {rr} r ON r.data_source = f.data_source AND r.file_name = f.file_name
            GROUP BY f.day, f.data_source)
        SELECT p.day, p.data_source, p.files, r.distinct_rules, p.avg_pass_rate, p.failures, p.errors
        FROM per_day p JOIN rules r ON p.day = r.day AND p.data_source = r.data_source""", rr=rr)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of every registered input table, in one job."""
    feeds = Feeds(spark, data_dir)
    frames = {name: feeds.raw(name) for name in FEED_NAMES}
    parts = [f"SELECT '{name}' AS table_name, count(*) AS row_count, {len(df.columns)} AS column_count FROM {{{name}}}"
             for name, df in frames.items()]
    return spark.sql(" UNION ALL ".join(parts), **frames)


# Feeds that carry a security id, each checked against the security master.
SECURITY_CHILDREN = ["security_changes", "price_feed", "corporate_action_feed", "financial_feed",
                     "financial_metrics_long", "flow_feed", "index_membership"]


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    frames = {name: feeds.table(name).select("security_id") for name in SECURITY_CHILDREN}
    frames["master"] = feeds.security_master.select("security_id").distinct()
    parts = [f"""SELECT '{name}' AS child_table, 'security_id' AS child_column,
                        'security_master' AS parent_table, 'security_id' AS parent_column,
                        count(*) AS child_rows, count_if(c.security_id IS NULL) AS null_key_rows,
                        count_if(c.security_id IS NOT NULL AND m.security_id IS NULL) AS orphan_rows,
                        count(DISTINCT CASE WHEN m.security_id IS NULL THEN c.security_id END) AS distinct_orphan_ids
                 FROM {{{name}}} c LEFT JOIN {{master}} m ON c.security_id = m.security_id"""
             for name in SECURITY_CHILDREN]
    return spark.sql(" UNION ALL ".join(parts), **frames)


def audit_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged queries that risk look-ahead bias or read unregistered tables.

    Text rules on the lower-cased SQL: referenced names follow ``from`` or
    ``join`` (a ``schema.`` prefix dropped); a time-sensitive table must be
    filtered on one of its time columns; a price-to-statement join must align
    ``publication_date <= price_date``; ``lead(`` and ``rows between ...
    following`` look forward; a quoted date after the query's own date is a
    future reference.
    """
    q = unique_queries(Feeds(spark, data_dir)).select(
        "query_id", "user_name", "query_timestamp", F.lower("query_text").alias("t"))
    temporal_checks = " OR ".join(
        f"(array_contains(refs, '{table}') AND NOT ({' OR '.join(f'contains(t, {chr(39)}{c}{chr(39)})' for c in cols)}))"
        for table, cols in TEMPORAL_TABLES.items())
    registered = ", ".join(f"'{t}'" for t in REGISTERED_TABLES)
    return spark.sql(f"""
        WITH refs AS (
            SELECT query_id, user_name, query_timestamp, t,
                   array_distinct(concat(
                       coalesce(regexp_extract_all(t, 'from\\\\s+(\\\\w+\\\\.)?(\\\\w+)', 2), array()),
                       coalesce(regexp_extract_all(t, 'join\\\\s+(\\\\w+\\\\.)?(\\\\w+)', 2), array()))) AS refs,
                   regexp_extract_all(t, '\\'(\\\\d\\\\d\\\\d\\\\d-\\\\d\\\\d-\\\\d\\\\d)\\'', 1) AS dates
            FROM {{q}}),
        flagged AS (
            SELECT query_id, user_name,
                   coalesce({temporal_checks}, false) AS missing_temporal_filter,
                   coalesce(array_contains(refs, 'fact_daily_prices') AND array_contains(refs, 'fact_quarterly_financials')
                            AND NOT t RLIKE 'publication_date\\\\s*<=\\\\s*price_date', false) AS unaligned_join,
                   coalesce(t RLIKE 'lead\\\\s*\\\\(', false) AS uses_lead,
                   coalesce(t RLIKE 'rows\\\\s+between.*following', false) AS uses_following,
                   coalesce(exists(dates, d -> try_to_date(d, 'yyyy-MM-dd') > to_date(query_timestamp)), false)
                       AS future_date,
                   coalesce(exists(refs, r -> NOT array_contains(array({registered}), r)), false) AS unregistered
            FROM refs)
        SELECT * FROM flagged
        WHERE missing_temporal_filter OR unaligned_join OR uses_lead OR uses_following OR future_date
              OR unregistered""", q=q)


def cost_report(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31", days: int = 30) -> DataFrame:
    """Cloud cost over the last ``days`` days: total, per service, and the five costliest.

    The billing lines are derived from the logs: warehouse compute per queue
    from query run time, ETL compute per job from stage run time.  Returned
    rows: one per service plus a total row (service NULL); ``cost_rank``
    orders services by cost and ``is_top5`` marks the five costliest.
    """
    feeds = Feeds(spark, data_dir)
    q = unique_queries(feeds)
    runs = feeds.etl_runs.dropDuplicates(["job_log_id"])
    end = dt.date.fromisoformat(as_of)
    start = end - dt.timedelta(days=days - 1)
    return spark.sql(f"""
        WITH billing AS (
            SELECT to_date(query_timestamp) AS usage_date, concat('warehouse:', coalesce(queue_name, 'none')) AS service,
                   CAST(execution_time_ms AS DOUBLE) / 3600000 * {CHARGED_HOUR_COST} AS cost
            FROM {{q}}
            UNION ALL
            SELECT to_date(start_time), concat('etl:', job_name),
                   CAST(execution_time_seconds AS DOUBLE) / 3600 * {ETL_WORKER_HOUR_COST} * {ETL_WORKERS}
            FROM {{r}}),
        recent AS (SELECT * FROM billing WHERE usage_date BETWEEN DATE'{start}' AND DATE'{end}'),
        totals AS (SELECT service, sum(cost) AS cost FROM recent GROUP BY ROLLUP(service))
        SELECT service, cost,
               CASE WHEN service IS NOT NULL THEN rank() OVER (ORDER BY CASE WHEN service IS NULL THEN 1 ELSE 0 END,
                                                                     cost DESC, service) END AS cost_rank,
               service IS NOT NULL AND rank() OVER (ORDER BY CASE WHEN service IS NULL THEN 1 ELSE 0 END,
                                                          cost DESC, service) <= 5 AS is_top5
        FROM totals""", q=q, r=runs)


def storage_growth(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31", days: int = 30) -> DataFrame:
    """Growth of stored data over the last ``days`` days, per table and in total.

    Stored size per day is the cumulative size of the rows that had arrived by
    then, each row sized by its JSON text.  Growth is last minus first sample
    in GiB and percent; cost is the last size at the storage rate.  A table
    needs two samples in the window.
    """
    feeds = Feeds(spark, data_dir)
    sources = {"price_feed": ("arrived_at", feeds.price_feed), "financial_feed": ("arrived_at", feeds.financial_feed),
               "flow_feed": ("arrived_at", feeds.flow_feed), "query_log": ("query_timestamp", feeds.query_log)}
    parts = [f"SELECT '{name}' AS table_name, to_date({ts}) AS day, octet_length(to_json(struct(*))) AS bytes FROM {{{name}}}"
             for name, (ts, _) in sources.items()]
    frames = {name: df for name, (_, df) in sources.items()}
    end = dt.date.fromisoformat(as_of)
    start = end - dt.timedelta(days=days - 1)
    return spark.sql(f"""
        WITH sized AS ({' UNION ALL '.join(parts)}),
        daily AS (SELECT coalesce(table_name, 'all') AS table_name, day, sum(bytes) AS bytes
                  FROM sized WHERE day IS NOT NULL GROUP BY GROUPING SETS ((table_name, day), (day))),
        cumulative AS (SELECT table_name, day,
                              sum(bytes) OVER (PARTITION BY table_name ORDER BY day) / power(1024, 3) AS gib
                       FROM daily),
        window_samples AS (SELECT * FROM cumulative WHERE day BETWEEN DATE'{start}' AND DATE'{end}')
        SELECT table_name, count(*) AS samples, min(day) AS first_day, max(day) AS last_day,
               min_by(gib, day) AS first_gib, max_by(gib, day) AS last_gib,
               max_by(gib, day) - min_by(gib, day) AS growth_gib,
               try_divide(max_by(gib, day) - min_by(gib, day), min_by(gib, day)) * 100 AS growth_pct,
               max_by(gib, day) * {STORAGE_GIB_COST} AS storage_cost
        FROM window_samples GROUP BY table_name HAVING count(*) >= 2""", **frames)
