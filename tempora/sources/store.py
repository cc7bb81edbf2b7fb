"""A folder of Parquet tables in four zones, with the write patterns the jobs need.

* ``append`` -- add rows (staging loads, logs).
* ``overwrite`` -- full rebuild (marts).
* ``write_version`` -- write a complete new version into its own folder, then
  switch a one-row pointer to it; readers never see a half-written table.
* ``replace_range`` -- idempotent replacement of a date range: the affected
  years are written anew from their rows outside the range plus the batch, and
  a numbered list of live folders switches readers to them.

Plain Parquet has no row-level delete, so every change is expressed as a
rewrite of whole partitions or versions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.columns import date_lit
from tempora.session import run_folder


class TableStore:
    """Tables under ``root``: ``<root>/<zone>/<name>``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or run_folder(spark, "warehouse")).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether anything was written; an error other than a missing path is raised, not taken for a no."""
        return self._found(lambda: self.spark.read.parquet(self.path(name))) is not None

    def _found(self, read: Callable[[], DataFrame]) -> DataFrame | None:
        try:
            return read()
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Append ``df`` and return the table (``df``'s schema and no rows if nothing was ever written)."""
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        return self.read(name) if self.exists(name) else df.limit(0)

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                  sort_by: list[str] | None = None) -> DataFrame:
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        return self.read(name)

    # Versioned tables -------------------------------------------------------------

    def write_version(self, df: DataFrame, name: str, version: str | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and switch readers to it."""
        version = version or uuid.uuid4().hex[:12]
        target = f"{self.path(name)}/versions/{version}"
        df.write.mode("overwrite").parquet(target)
        (self.spark.createDataFrame([(target, dt.datetime.now())], "path string, switched_at timestamp")
         .coalesce(1).write.mode("overwrite").json(f"{self.path(name)}/_current"))
        return self.spark.read.parquet(target)

    def current_version(self, name: str) -> DataFrame | None:
        found = self._found(lambda: self.spark.read.json(f"{self.path(name)}/_current"))
        pointer = found.first() if found is not None and found.columns else None
        return self.spark.read.parquet(pointer["path"]) if pointer else None

    # Range replacement --------------------------------------------------------------

    def replace_range(self, batch: DataFrame, name: str, date_col: str, start: str | dt.date,
                      end: str | dt.date, partition_col: str = "year") -> DataFrame:
        """Replace rows with ``date_col`` in ``[start, end]`` by the batch rows in that range.

        Rows outside the range are untouched; applying the same batch twice
        gives the same table.  Partitions are ``year(date_col)``.  The years of
        the range are written to a new folder, and a new numbered list of live
        folders then takes effect.  Nothing is overwritten, so a stop halfway
        leaves the old table, and a year without rows is gone from the list.
        """
        in_range = F.col(date_col).between(date_lit(start), date_lit(end))
        rows = batch.filter(in_range)
        number, live = self._live_folders(name)
        lo, hi = (dt.date.fromisoformat(str(d)).year for d in (start, end))
        touched = [path for year, path in live.items() if lo <= year <= hi]
        if touched:
            rows = self.spark.read.parquet(*touched).filter(~in_range).unionByName(rows)
        folder = f"{self.path(name)}/data/{uuid.uuid4().hex[:12]}"
        (rows.withColumn(partition_col, F.year(date_col)).repartition(partition_col, F.month(date_col))
         .write.partitionBy(partition_col).parquet(folder))
        written = self._found(lambda: self.spark.read.parquet(folder))
        years = [r[0] for r in written.select(partition_col).distinct().collect()] if written is not None else []
        live = {y: p for y, p in live.items() if not lo <= y <= hi} | {y: f"{folder}/{partition_col}={y}" for y in years}
        (self.spark.createDataFrame(list(live.items()) or [(0, "")], "year int, path string").coalesce(1)
         .write.json(f"{self.path(name)}/live/number={number + 1}"))
        table = self.spark.read.parquet(*live.values()) if live else batch.limit(0)
        return table.withColumn(partition_col, F.year(date_col))

    def _live_folders(self, name: str) -> tuple[int, dict[int, str]]:
        """The highest number of a list of live folders, and that list by year."""
        lists = self._found(lambda: self.spark.read.schema("year int, path string, number int").json(f"{self.path(name)}/live"))
        if lists is None:
            return 0, {}
        rows = lists.collect()
        number = max((r["number"] for r in rows), default=0)
        return number, {r["year"]: r["path"] for r in rows if r["number"] == number and r["path"]}

    # Control tables -----------------------------------------------------------------

    def log_run(self, job_name: str, status: str, rows: int, started: dt.datetime,
                details: str | None = None) -> None:
        """Append one row to the job log."""
        row = [(job_name, status, int(rows), started, dt.datetime.now(), details)]
        df = self.spark.createDataFrame(
            row, "job_name string, status string, row_count bigint, start_time timestamp, "
                 "end_time timestamp, details string")
        df.write.mode("append").parquet(self.path("control/etl_job_log"))

    def high_water_mark(self, table: str) -> dt.date | None:
        """The stored mark of ``table``; None when no mark was ever stored."""
        path = self.path("control/etl_high_water_marks")
        if not self.exists("control/etl_high_water_marks"):
            return None
        row = (self.spark.read.parquet(path).filter(F.col("target_table") == table)
               .agg(F.max("mark_date").alias("m")).first())
        return row["m"] if row else None

    def set_high_water_mark(self, table: str, mark: dt.date) -> None:
        """Replace ``table``'s mark, keeping the marks of other tables."""
        name = "control/etl_high_water_marks"
        new = self.spark.createDataFrame([(table, mark)], "target_table string, mark_date date")
        if self.exists(name):
            others = self.read(name).filter(F.col("target_table") != table)
            new = others.unionByName(new).checkpoint(eager=True)
        new.coalesce(1).write.mode("overwrite").parquet(self.path(name))
