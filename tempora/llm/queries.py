"""The training-data operators applied to whole tables: functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import (byte_bpe, language_spans, packing, page_text, quality_rules, set_join, shard_tree, source_mixing,
                         token_alignment, token_counts)
from tempora.llm.subwords import byte_ranks, vocabulary_path
from tempora.llm.tables import numbered_within

SHARDS = 40


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes when the sources are mixed to smoothed weights."""
    return source_mixing.mix_sources(_table(spark, data_dir, "documents").select("doc_id", "source"))


def documents_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model of the documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = language_spans.held_out(F.col("doc_id"))
    model = language_spans.fit(docs.filter(~held_out))
    return (language_spans.label_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score",
                    F.size("language.spans").alias("n_spans")))


def documents_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and the bytes they decode to, as digests."""
    ranks = byte_bpe.load_ranks(spark)
    ids = byte_bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(ids, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word triples are at least nine tenths the same."""
    return set_join.near_copies(_table(spark, data_dir, "documents").select("doc_id", "text"), words=3, percent=90)


def documents_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of unigram tokens of each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, token_counts.load_pieces()).select("doc_id", "n_tokens")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return (page_text.main_text(pages, page_text.trained())
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def documents_judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules per document."""
    return (quality_rules.judge_quality(_table(spark, data_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
                    "quality.n_repeat_words", "quality.base_failed", "quality.kept", "quality.broken_rules"))


def documents_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, place in the shard, and the shard after one is added, per document."""
    text = F.coalesce("text", F.lit(""))
    tree = shard_tree.planned_tree(SHARDS)
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    sharded = shard_tree.assign_shards(rows, "doc_id", tree)
    both = shard_tree.assign_shards(sharded, "doc_id", shard_tree.grown(tree), "grown_shard")
    return (numbered_within(both, "shard", "slot", "shards")
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard"))


def documents_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie to each other in each document."""
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokenizers(docs, byte_ranks(vocabulary_path("byte_bpe_50k.json")), model)
    groups = F.col("alignment.groups")
    return aligned.select("doc_id", *(f"alignment.{m}" for m in token_alignment.MEASURES),
                          F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"))


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each stretch of each document lies when all are packed into sequences of 2,048 tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, byte_ranks(vocabulary_path("byte_bpe_50k.json"))).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"), F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
