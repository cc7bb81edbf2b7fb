"""Feeds delivered as CSV files, read with their declared types.

Fields are matched by the header.  A row with a field that does not fit its type
is set aside with its file, its raw text and the fields at fault; an empty field
is NULL and no fault.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.sources.store import TableStore
from tempora.sources.tables import SCHEMAS

RAW = "_raw_text"
#: Quotes within quoted fields are doubled; fields may hold line breaks.
FORMAT = {"header": "true", "multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _fault(column: str, kind: str) -> Column:
    given = F.col(f"_given.{column}")
    return F.when(given.isNotNull() & given.try_cast(kind).isNull(), F.concat(F.lit(f"{column}: "), given))


def read_csv_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The rows of all files, with ``file`` (from folders named ``file=<name>``), and ``_raw_text`` where a row is malformed.

    A file whose header has other columns or another order than the first one fails the read.
    """
    kinds = dict(SCHEMAS[feed])
    header = [c for c in spark.read.options(**FORMAT).csv(folder).columns if c != "file"]
    schema = ", ".join([*(f"`{c}` {kinds.get(c, 'string')}" for c in header), f"{RAW} string", "file string"])
    return (spark.read.options(**FORMAT, enforceSchema="false", columnNameOfCorruptRecord=RAW).schema(schema).csv(folder))


def load_csv_feed(spark: SparkSession, folder: str, feed: str, store: TableStore) -> DataFrame:
    """Write well-formed rows to ``staging/<feed>`` and the others to ``quarantine/<feed>_csv``; counts by file.

    Returns (feed, source_file, loaded_rows, rejected_rows).  A row's file is its
    ``source_file`` if the feed has that field, else the file it was read from.
    """
    rows = read_csv_feed(spark, folder, feed)
    header = [c for c in rows.columns if c not in (RAW, "file")]
    # All fields are written, so all are parsed, and once only.
    parsed = store.overwrite(rows, f"landing/{feed}_parsed")
    typed = [F.col(c) if c in header else F.lit(None).cast(k).alias(c) for c, k in SCHEMAS[feed]]
    store.append(parsed.filter(F.col(RAW).isNull()).select(*typed), f"staging/{feed}")

    text = ", ".join(f"`{c}` string" for c in header)
    faults = F.concat_ws("; ", *(_fault(c, k) for c, k in SCHEMAS[feed] if c in header and k != "string"))
    name = F.coalesce("source_file", "file") if "source_file" in header else F.col("file")
    rejected = (parsed.filter(F.col(RAW).isNotNull()).withColumn("_given", F.from_csv(RAW, text, {k: v for k, v in FORMAT.items() if k != "header"}))
                .select(name.alias("file"), F.col(RAW).alias("raw_text"), F.coalesce(F.nullif(faults, F.lit("")), F.lit("wrong number of fields")).alias("reason")))
    store.append(rejected, f"quarantine/{feed}_csv")
    return parsed.groupBy(F.lit(feed).alias("feed"), name.alias("source_file")).agg(
        F.count_if(F.col(RAW).isNull()).alias("loaded_rows"), F.count_if(F.col(RAW).isNotNull()).alias("rejected_rows"))
