"""Structured Streaming jobs over feed files landing in a folder.

Every job reads its folder with a declared schema, runs each micro-batch
through ``foreachBatch`` and writes its output under a path named by the
batch id with overwrite semantics.  A batch replayed after a failure (Spark
re-runs the last uncommitted batch with the same id and the same files)
therefore rewrites the same output instead of adding a second copy, and the
checkpoint guarantees each file is taken exactly once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.jobs.quality import price_file_verdicts
from tempora.sources.store import TableStore
from tempora.sources.tables import ddl


def file_stream(spark: SparkSession, folder: str, feed: str, max_files: int | None = None,
                archive_dir: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(ddl(feed)).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(folder)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop.

    Spark turns adaptive execution off for a stream's own plan.  A batch is an
    ordinary table, so ``handler`` gets the caller's setting back; without it
    each shuffle of each batch has all shuffle partitions, however few its rows.
    """
    setting = "spark.sql.adaptive.enabled"
    adaptive = stream.sparkSession.conf.get(setting)

    def handle(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        streams_own = conf.get(setting)
        conf.set(setting, adaptive)
        try:
            handler(batch, batch_id)
        finally:
            conf.set(setting, streams_own)

    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_price_files(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                       as_of: str = "2024-12-31", max_files: int | None = None) -> DataFrame:
    """Validate each arriving price file as a unit; load valid files, quarantine the rest.

    A feed file's rows always travel in one stored file, so every micro-batch
    holds whole feed files and the verdict is the same as in batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        verdicts = price_file_verdicts(rows.sparkSession, rows, as_of).persist()
        valid = verdicts.filter("is_valid").select("source_file")
        rows.join(valid, "source_file", "left_semi").write.mode("overwrite").parquet(
            store.path(f"staging/stream_prices/batch_id={batch_id}"))
        # Sorted by file, not in a folder for each: a batch may set aside thousands of files.
        rows.join(valid, "source_file", "left_anti").sortWithinPartitions("source_file").write.mode("overwrite").parquet(
            store.path(f"quarantine/stream_price_files/batch_id={batch_id}"))
        (verdicts.filter(~F.col("is_valid")).withColumn("reason", F.lit("validation errors"))
         .write.mode("overwrite").parquet(store.path(f"quarantine/stream_dead_letters/batch_id={batch_id}")))
        verdicts.unpersist()
        rows.unpersist()

    run_to_end(file_stream(spark, landing, "price_feed", max_files), handle, checkpoint)
    if not store.exists("staging/stream_prices"):
        return spark.createDataFrame([], ddl("price_feed"))
    return store.read("staging/stream_prices").drop("batch_id")


def record_processed_files(spark: SparkSession, landing: str, feed: str, run: int, store: TableStore,
                           checkpoint: str, archive_dir: str | None = None) -> None:
    """Count the rows of each feed file once, tagged with the run that first saw it, then archive it."""
    table = {"prices": "price_feed", "flows": "flow_feed"}[feed]

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
         .withColumn("feed", F.lit(feed)).withColumn("run", F.lit(run))
         .write.mode("overwrite").parquet(store.path(f"control/processed_files/feed={feed}/batch_id={batch_id}")))

    run_to_end(file_stream(spark, landing, table, archive_dir=archive_dir), handle, checkpoint)
    if archive_dir:
        # Spark archives the files of a batch when the next one starts, so an empty file closes the last one.
        spark.createDataFrame([], ddl(table)).write.mode("append").parquet(landing)
        run_to_end(file_stream(spark, landing, table, archive_dir=archive_dir), handle, checkpoint)


def processed_files(spark: SparkSession, store: TableStore) -> DataFrame:
    return store.read("control/processed_files").select("source_file", "feed", "rows", "run")


# Threshold alarms ------------------------------------------------------------------------

# Alarm rules: statistic, window minutes, comparison, threshold, consecutive windows.
ALARM_RULES = [
    ("failures", 5, ">=", 1.0, 1),
    ("pass_rate", 5, "<", 95.0, 3),
    ("query_failure_rate", 15, ">", 5.0, 2),
]


def _window_stream(spark: SparkSession, landing: str, feed: str, ts: str, minutes: int, dedupe: list[str] | None,
                   numerator: str, denominator: str) -> DataFrame:
    rows = file_stream(spark, landing, feed)
    rows = rows.dropDuplicates(dedupe) if dedupe else rows.dropDuplicates()
    return (rows.groupBy(F.window(ts, f"{minutes} minutes").alias("w"))
            .agg(F.sum(F.expr(numerator)).alias("num"), F.sum(F.expr(denominator)).alias("den")))


def stream_window_table(spark: SparkSession, windows: DataFrame, store: TableStore, name: str,
                        checkpoint: str) -> None:
    """Upsert updated window aggregates into a versioned window table, one version per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        updated = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                               "num", "den")
        prev = store.current_version(name)
        table = updated if prev is None else prev.join(updated.select("window_start"), "window_start",
                                                       "left_anti").unionByName(updated)
        store.write_version(table.checkpoint(eager=True), name, version=f"batch_{batch_id}")

    query = (windows.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def alarms_from_windows(spark: SparkSession, windows: DataFrame, name: str, minutes: int, op: str,
                        threshold: float, runs: int, value: str) -> DataFrame:
    """Windows that complete ``runs`` adjacent breaching windows in a row (gaps and islands)."""
    seconds = minutes * 60
    return spark.sql(f"""
        WITH v AS (SELECT window_start, window_end, {value} AS value,
                          CAST(floor(unix_seconds(CAST(window_start AS TIMESTAMP)) / {seconds}) AS BIGINT) AS idx
                   FROM {{w}}),
        breach AS (SELECT *, idx - row_number() OVER (ORDER BY idx) AS island FROM v WHERE value {op} {threshold}),
        runs AS (SELECT *, row_number() OVER (PARTITION BY island ORDER BY idx) AS streak FROM breach)
        SELECT '{name}' AS alarm_name, window_start, window_end, value FROM runs WHERE streak >= {runs}""",
                     w=windows)


def threshold_alarms(spark: SparkSession, etl_dir: str, rules_dir: str, queries_dir: str, store: TableStore,
                     checkpoint_root: str) -> DataFrame:
    """Alarms from the job, validation and query streams.

    Each stream is de-duplicated (copies count once) and aggregated into
    tumbling windows aligned to midnight, with no watermark, so a row counts
    however late it lands; updated windows are upserted into a window table
    per statistic.  Runs of consecutive breaching windows are found over the
    stored windows, and the alarm table is rewritten from them, so a restart
    never duplicates an alarm.
    """
    etl = file_stream(spark, etl_dir, "etl_runs").dropDuplicates(["job_log_id"]).select(
        F.col("start_time").alias("ts"), (F.col("status") == "FAILED").cast("int").alias("num"),
        F.lit(1).alias("den"))
    rules = file_stream(spark, rules_dir, "rule_results").dropDuplicates()
    rule_fail = rules.select(F.col("validation_timestamp").alias("ts"),
                             (F.col("rule_status") == "FAIL").cast("int").alias("num"), F.lit(0).alias("den"))
    failures = (etl.unionByName(rule_fail).groupBy(F.window("ts", "5 minutes").alias("w"))
                .agg(F.sum("num").alias("num"), F.sum("den").alias("den")))
    pass_rate = (rules.groupBy(F.window("validation_timestamp", "5 minutes").alias("w"))
                 .agg(F.count_if(F.col("rule_status") == "PASS").alias("num"), F.count(F.lit(1)).alias("den")))
    queries = file_stream(spark, queries_dir, "query_log").dropDuplicates(["query_id"])
    query_fail = (queries.groupBy(F.window("query_timestamp", "15 minutes").alias("w"))
                  .agg(F.count_if(~F.col("query_status").eqNullSafe("SUCCESS")).alias("num"), F.count(F.lit(1)).alias("den")))
    values = {"failures": "CAST(num AS DOUBLE)", "pass_rate": "CAST(num AS DOUBLE) * 100 / den",
              "query_failure_rate": "CAST(num AS DOUBLE) * 100 / den"}
    for name, windows in (("failures", failures), ("pass_rate", pass_rate), ("query_failure_rate", query_fail)):
        stream_window_table(spark, windows, store, f"control/alarm_windows/{name}", f"{checkpoint_root}/{name}")
    fired = None
    for name, minutes, op, threshold, runs in ALARM_RULES:
        windows = store.current_version(f"control/alarm_windows/{name}")
        if windows is None:
            continue
        part = alarms_from_windows(spark, windows, name, minutes, op, threshold, runs, values[name])
        fired = part if fired is None else fired.unionByName(part)
    if fired is None:
        return spark.createDataFrame([], "alarm_name string, window_start timestamp_ntz, "
                                         "window_end timestamp_ntz, value double")
    return store.overwrite(fired, "control/alarms")
