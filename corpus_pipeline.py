"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept.  ``run`` writes each stage's result as Parquet and reads it
again, so a lost executor repeats at most one stage.  A document's columns travel
as one struct where an operator adds columns of its own, so none is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import byte_bpe, language_spans, quality_rules, set_join, source_mixing
from tempora.llm.tables import fresh_name, written

#: A text stays when at least this share of its letters is in its main language.
MAIN_LANGUAGE_SHARE = 0.5


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.struct("*").alias("_document"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are mainly in one known language; texts without letters go."""
    model = language_spans.fit(docs)
    labelled = language_spans.label_languages(_packed(docs, "text"), model)
    clear = (F.col("language.lang") != language_spans.UNDETERMINED) & (F.col("language.score") >= MAIN_LANGUAGE_SHARE)
    return labelled.filter(clear).select("_document.*")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge_quality(_packed(docs, "text")).filter("quality.kept").select("_document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: that of the smallest id, which a NULL id never is."""
    key = fresh_name(docs, "_key")
    keyed = docs.withColumn(key, F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64(*docs.columns).alias("row")))
    groups = written(set_join.near_copies(keyed, key), "groups")
    removed = groups.filter(F.col(key) != F.col("component_id")).select(key).distinct()
    kept = keyed.join(removed, key, "left_anti")
    # Rows that are equal in every column share a key; one of them stays.
    repeated = groups.groupBy(key).count().filter("count > 1").select(key)
    once = kept.join(repeated, key, "left_anti")
    return once.unionByName(kept.join(repeated, key, "left_semi").dropDuplicates([key])).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in the order of the mixture: by file name, and by row within a file."""
    mixed = source_mixing.mix_sources(_packed(docs, "source"))
    return mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position").select("_document.*")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of texts; (mix_file, mix_row) keeps the order in which ``docs`` were written.

    The ids are decoded again, and a text that they do not give back fails the job.
    """
    file, row, told, decoded = (fresh_name(docs, n) for n in ("mix_file", "mix_row", "_told", "_decoded"))
    placed = docs.select("*", F.col("_metadata.file_name").alias(file), F.col("_metadata.row_index").alias(row),
                         F.xxhash64(F.coalesce("text", F.lit("")).cast("binary")).alias(told))
    ranks = byte_bpe.load_ranks(spark)
    ids = byte_bpe.decode(byte_bpe.encode(placed, ranks), ranks, bytes_col=decoded)
    checked = F.when(F.xxhash64(decoded) == F.col(told), F.col("ids")).otherwise(F.raise_error(F.lit("token ids do not decode to their text")))
    return ids.withColumn("ids", checked).drop(told, decoded)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_each_group),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
