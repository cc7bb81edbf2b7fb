"""The corpus pipeline from end to end, and odd input to the operators; all rows are made up."""

from __future__ import annotations

import random
import time

import pytest
import tiktoken

import corpus_pipeline
from tempora.llm import byte_bpe, fingerprints, language_spans, page_text, quality_rules, shard_tree, source_mixing
from tempora.llm.tables import written
from tempora.session import run_folder

WORDS = "the cat and dog was in house of green with apple stone water to river it is mountain that light for paper".split()


def _text(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def test_the_pipeline_keeps_clean_documents_and_one_of_each_group(spark):
    texts = [_text(i) for i in range(40)] + [_text(7), _text(7) + " more", None, "", "123 456", "short text", "# $ % " * 40]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "kept", i, "x") for i, t in enumerate(texts)]
    folder = run_folder(spark, "made_up")
    # Columns named like those of the operators come out as they went in.
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, language string, mix_row int, quality string").write.parquet(
        f"{folder}/documents.parquet")
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(out) == list(range(40))
    library = tiktoken.Encoding("all", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.load_ranks(spark), special_tokens={})
    for i, r in out.items():
        assert list(r["ids"]) == library.encode_ordinary(texts[i]) and (r["language"], r["mix_row"], r["quality"]) == ("kept", i, "x")


def test_input_that_changes_between_readings_fails(spark):
    texts = spark.range(4).selectExpr("id", "concat('word', CAST(rand() * 1000000 AS INT)) AS text")
    changing = texts.mapInPandas(lambda frames: (f.assign(text=[f"w{time.time_ns()}" for _ in f.id]) for f in frames), "id bigint, text string")
    with pytest.raises(Exception, match="changed between two readings"):
        byte_bpe.encode(changing, byte_bpe.load_ranks(spark)).collect()


@pytest.mark.parametrize(("page", "texts"), [
    ("<p title=it's>One.</p><p>It's two.</p><p>Three.</p>", ["One.", "It's two.", "Three."]),
    ("<p title=\"it's > 'all'\">One.</p><p class = 'a>b'>Two.</p>", ["One.", "Two."]),
    ("<p>1 < 2 and <b>3</b> > 2</p><p title=\"open>Two.</p><p>Three.", ["1 < 2 and 3 > 2", "Two.", "Three."]),
    ("<p>One.</p><!-- <p>no</p> --><!doctype x><p>Two.</p><p", ["One.", "Two.<p"]),
])
def test_stray_quotes_and_open_tags_lose_no_text(page, texts):
    found = [b.text for b in page_text.blocks_of(page)]
    assert found == texts or found == [*texts[:-1], *texts[-1].replace("<p", "\n<p").split("\n")]


@pytest.mark.parametrize("part", ["<a", "<a b=\"", "<a b='>", "<b>x", "<div>x", "<!--", "</p>", "<select>x", "= \"", "&amp"])
def test_long_broken_pages_take_linear_time(part):
    began = time.process_time()
    page_text.blocks_of(part * (300_000 // len(part)))
    assert time.process_time() - began < 20


def test_signs_are_no_letters_and_other_languages_need_no_stop_words(spark):
    model = language_spans.fit(spark.createDataFrame([("the word", "en")], "text string, lang string"))
    signs = spark.createDataFrame([("½ ② ⁴ Ⅷ",), ("a½",)], "text string").coalesce(1)
    assert [r["language"]["lang"] for r in language_spans.label_languages(signs, model).collect()] == ["und", "en"]
    russian = " ".join(random.Random(1).choices("дом кот вода река свет гора лист поле море небо".split(), k=80))
    english = " ".join(random.Random(1).choices("house cat river light mountain leaf field ocean sky".split(), k=80))
    judged = quality_rules.judge_quality(spark.createDataFrame([(russian,), (english,)], "text string").coalesce(1)).collect()
    assert [r["quality"]["broken_rules"] for r in judged] == [[], ["stop_words"]]


def test_a_shard_of_weight_0_gets_no_rows(spark):
    tree = shard_tree.planned_tree(4)
    drained = (*tree[:3], tree[3]._replace(weight=0.0))
    out = shard_tree.assign_shards(shard_tree.assign_shards(spark.range(800), "id", tree), "id", drained, "later")
    assert {r["later"] for r in out.select("later").distinct().collect()} == {0, 1, 2}
    assert out.filter("shard <> 3 AND shard <> later").count() == 0


def test_mixing_leaves_other_columns_alone(spark):
    rows = spark.range(50).selectExpr("id", "'a' AS source", "id AS mix_row", "id AS _g", "id AS _group")
    out = source_mixing.mix_sources(written(rows, "made_up")).collect()
    assert all(r["mix_row"] == r["_g"] == r["_group"] == r["id"] for r in out) and len(out) == 50


def test_a_long_text_without_empty_lines_has_a_fingerprint():
    assert fingerprints.fingerprint("word " * 1_000_000).count("/") == 1
    assert fingerprints.fingerprint("a\n\n\nb\nc\n\nd").count("/") == 3
