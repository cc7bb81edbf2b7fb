"""Tables that outlive a run, kept as numbered states of a whole warehouse.

A table is a set of parts, each a folder of Parquet files that is written once
and never changed.  A state lists the parts of all tables, how far each feed has
been taken, and what the run that made it did.  A run writes new parts and then
one new state, as a single file.  So all its tables, load positions and log
entries take effect together or not at all: a run that stops halfway leaves the
state before it, and starting it again neither loses nor repeats a row.  Two runs
at once want the same number, and the later one fails.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Times are text, which keeps their microseconds.
_ENTRY = "kind string, name string, part string, value string, rows bigint, at string"


class Part(NamedTuple):
    path: str
    rows: int


class Change:
    """What one run adds to a state; nothing shows before ``commit``."""

    def __init__(self, store: StateStore) -> None:
        self.store, self.started = store, dt.datetime.now()
        self.parts = {name: dict(parts) for name, parts in store.parts.items()}
        self.schemas, self.positions, self.log = dict(store.schemas), dict(store.positions), []
        self.batches = dict(store.batches)

    def table(self, name: str, parts: list[str] | None = None) -> DataFrame | None:
        """The table as this run has changed it so far, or only some of its parts; None if it never was written."""
        return self.store.read(self.parts, self.schemas, name, parts)

    def replace(self, name: str, rows: DataFrame, part: str, parts: list[str] | None = None, placed: bool = False) -> list[str]:
        """Put ``rows`` in place of ``parts`` (default: of those that rows fall into); column ``part`` tells a row's part.

        With ``placed`` the rows are written where they are; else they are first dealt out by part, which is a shuffle.
        Returns the parts that were replaced.
        """
        folder = f"{self.store.root}/data/{name}/{uuid.uuid4().hex[:12]}"
        kept = rows.drop(part)
        named = rows.select(*kept.columns, F.coalesce(F.col(part).cast("string"), F.lit("none")).alias("_part"))
        (named if placed else named.repartition("_part", *kept.columns[:1])).write.partitionBy("_part").parquet(folder)
        self.schemas[name] = kept.schema.json()
        written = self.store.spark.read.schema(kept.schema.add("_part", "string")).parquet(folder)
        new = {r["_part"]: Part(f"{folder}/_part={r['_part']}", r["count"]) for r in written.groupBy("_part").count().collect()}
        own = self.parts.setdefault(name, {})
        replaced = sorted({*new, *(parts or ())})
        for p in replaced:
            own.pop(p, None)
        own.update(new)
        return replaced

    def rows(self, name: str) -> int:
        """The number of rows of a table."""
        return sum(p.rows for p in self.parts.get(name, {}).values())

    def commit(self) -> None:
        now = dt.datetime.now().isoformat()
        entries = [("part", name, part, p.path, p.rows, None) for name, parts in self.parts.items() for part, p in parts.items()]
        entries += [("schema", name, None, schema, None, None) for name, schema in self.schemas.items()]
        entries += [("position", feed, None, None, None, at.isoformat()) for feed, at in self.positions.items()]
        entries += [("batch", stream, None, None, batch, None) for stream, batch in self.batches.items()]
        entries += [("log", name, status, self.started.isoformat(), rows, now) for name, status, rows in self.log]
        number = self.store.number + 1
        self.store.spark.createDataFrame(entries, _ENTRY).coalesce(1).write.json(f"{self.store.root}/states/number={number}")
        self.store.load()


class StateStore:
    """The latest state under ``root``, a folder that all executors see."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.load()

    def _entries(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"{_ENTRY}, number int").json(f"{self.root}/states")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def load(self) -> None:
        """Take up the state with the highest number."""
        found = self._entries()
        self.number = (found.agg(F.max("number")).first()[0] or 0) if found is not None else 0
        entries = found.filter((F.col("number") == self.number) & (F.col("kind") != "log")).collect() if self.number else []
        self.parts: dict[str, dict[str, Part]] = {}
        for e in entries:
            if e["kind"] == "part":
                self.parts.setdefault(e["name"], {})[e["part"]] = Part(e["value"], e["rows"])
        self.schemas = {e["name"]: e["value"] for e in entries if e["kind"] == "schema"}
        #: The last batch of each stream that the state holds.
        self.batches = {e["name"]: e["rows"] for e in entries if e["kind"] == "batch"}
        self.positions = {e["name"]: dt.datetime.fromisoformat(e["at"]) for e in entries if e["kind"] == "position"}

    def read(self, tables: dict[str, dict[str, Part]], schemas: dict[str, str], name: str, parts: list[str] | None) -> DataFrame | None:
        if name not in schemas:
            return None
        schema = T.StructType.fromJson(json.loads(schemas[name]))
        paths = [p.path for part, p in tables.get(name, {}).items() if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def table(self, name: str) -> DataFrame:
        """A stored table; one that was never written, or whose files are gone, is an error."""
        found = self.read(self.parts, self.schemas, name, None)
        if found is None:
            raise LookupError(f"{self.root} has no table {name}")
        return found

    def runs(self) -> DataFrame:
        """The job log: one row per run and table."""
        found = self._entries()
        rows = found if found is not None else self.spark.createDataFrame([], f"{_ENTRY}, number int")
        return rows.filter("kind = 'log'").select(F.col("number").alias("run"), F.col("name").alias("table_name"), F.col("part").alias("status"),
                                                  F.col("rows").alias("delivered_rows"), F.col("value").cast("timestamp_ntz").alias("started_at"),
                                                  F.col("at").cast("timestamp_ntz").alias("ended_at"))

    def change(self) -> Change:
        return Change(self)
