"""Vendor JSON payloads flattened into feed rows.

A stored payload is one JSON document per delivery: the delivery's file name
and an array of records.  Quote and flow records may omit numbers the vendor
had no value for; those become zero, as the loaders expect.  Macro records
keep missing values as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUOTE_RECORD = ("struct<security_id:string, price_date:date, open:decimal(18,4), high:decimal(18,4), "
                "low:decimal(18,4), close:decimal(18,4), volume:bigint, turnover:decimal(18,2), source:string>")
FLOW_RECORD = ("struct<security_id:string, flow_date:date, fii_buy_value:decimal(18,2), "
               "fii_sell_value:decimal(18,2), dii_buy_value:decimal(18,2), dii_sell_value:decimal(18,2)>")
MACRO_RECORD = ("struct<indicator_name:string, indicator_date:date, indicator_value:decimal(18,4), unit:string, "
                "frequency:string, source:string, publication_date:date>")
RECORDS = {"quotes": QUOTE_RECORD, "flows": FLOW_RECORD, "macro": MACRO_RECORD}
ZERO_FILLED = {"quotes": ["open", "high", "low", "close", "volume", "turnover"],
               "flows": ["fii_buy_value", "fii_sell_value", "dii_buy_value", "dii_sell_value"]}


def flatten_payloads(payloads: DataFrame, feed: str) -> DataFrame:
    """Rows of one feed from ``payloads`` (columns ``feed``, ``payload``)."""
    schema = f"struct<source_file:string, records:array<{RECORDS[feed]}>>"
    docs = payloads.filter(F.col("feed") == feed).select(F.from_json("payload", schema).alias("doc"))
    rows = docs.select(F.col("doc.source_file").alias("source_file"),
                       F.explode("doc.records").alias("r")).select("source_file", "r.*")
    for c in ZERO_FILLED.get(feed, []):
        rows = rows.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(rows.schema[c].dataType)))
    return rows.withColumn("feed", F.lit(feed))


def normalize_payloads(payloads: DataFrame) -> DataFrame:
    """All feeds' rows in one frame (columns a feed lacks are NULL)."""
    out = None
    for feed in RECORDS:
        rows = flatten_payloads(payloads, feed)
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out
