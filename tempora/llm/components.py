"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is named by its smallest node.

    Links are replaced by links to ever smaller neighbours until every node
    links to the smallest of its component only.  A node with very many
    links is one row of a partial aggregate and one side of a join that can be
    split, never a list.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "components")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("n"), F.least("a", "low").alias("low"))
        # Larger neighbours first, then smaller ones, move to the smallest neighbour.
        large = (both.filter("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        down = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "n")
        small = (large.join(down, F.col("a") == F.col("n"))
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").filter("a <> b").distinct())
        edges = written(small, "components")
        chained = edges.select(F.col("b").alias("a")).join(edges, "a", "left_semi").limit(1).count()
        doubled = edges.groupBy("a").count().filter("count > 1").limit(1).count()
        if not chained and not doubled:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
