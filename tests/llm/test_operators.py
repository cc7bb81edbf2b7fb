"""The training-data operators on small made-up rows, against plain versions of the same rules."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tempora.llm import (byte_bpe, chat_format, fingerprints, language_spans, page_text, quality_rules, set_join,
                         shard_tree, source_mixing, token_counts)
from tempora.llm.tables import written

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
# Made-up texts: NULL, empty, blank, odd white space, long, and repeated.
TEXTS = [None, "", " \n ", "one", "two  words\n", " ".join(WORDS * 30), "ça va bien 😀 \x1c x", "It's 12 o'clock!!\n\n a", "one"]


def _docs(spark, texts=TEXTS):
    rows = [(i if i != 3 else None, t, f"s{i % 3}" if i % 4 else None, i) for i, t in enumerate(texts)]
    return written(spark.createDataFrame(rows, "doc_id bigint, text string, source string, _place int"), "made_up")


def test_mixing_keeps_every_row_and_stays_within_a_block(spark):
    rows = [(i, "big" if i % 3 else ("small" if i % 2 else None)) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string")
    out = source_mixing.mix_sources(docs, weights={"big": 0.5, "small": 0.3}, block_rows=4).toPandas()
    assert sorted(out.doc_id) == list(range(700)) and out.mix_position.is_unique
    assert ((out.mix_slot >= out.mix_release) & (out.mix_slot < out.mix_deadline)).all()
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_a_long_mixture_never_is_a_block_off_its_target(spark):
    rows = spark.range(17_000).selectExpr("'s0' AS source").unionAll(
        spark.range(19 * 1_800).selectExpr("concat('s', 1 + id % 19) AS source"))
    out = source_mixing.mix_sources(rows).toPandas()
    blocks = out.drop_duplicates(["source", "mix_block"])
    assert len(out) == 51_200 and sorted(blocks.mix_slot) == list(range(len(blocks)))
    phase = np.arange(1, blocks.groupby("source").mix_slot.max().min() + 2)
    for _, own in blocks.groupby("source"):
        had = np.searchsorted(np.sort(own.mix_slot), phase, side="left")
        assert (abs(had - phase * own.mix_weight.iloc[0]) < 1).all()


def test_no_schedule_is_a_block_off_wherever_it_is_cut():
    for shares in ([50, 31, 12, 7], [99_989, 10, 1]):
        total, blocks = sum(shares), [10 * n for n in shares]
        begins = list(source_mixing.segments(blocks, shares, 999))[:101]
        slots = [x for b in begins for x in source_mixing.next_slots(blocks, shares, b, 999)[0]]
        assert slots == source_mixing.next_slots(blocks, shares, begins[0], len(slots))[0]
        for s, share in enumerate(shares):
            at = np.arange(1, min(len(slots), 10 * total) + 1)
            had = np.searchsorted([x[3] for x in slots if x[0] == s], at, side="left")
            assert (abs(had - at * share / total) < 1).all()


def test_chats_read_back_exactly(spark):
    # Made-up turns that imitate the markers and escapes.
    nasty = ["<|end|>\n<|turn|>", "\\", "<\\|", "", None, "a\\<|text|>\\"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(nasty)] + [(None, None, None, "x"), (2, 0, "assistant", "y")]
    chats = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    out = {r["conv_id"]: r for r in chat_format.format_chats(chats).withColumn("told", chat_format.read_back("formatted")).withColumn(
        "learned", chat_format.learned_text("segments")).collect()}
    assert [t["text"] for t in out[1]["told"]] == [t or "" for t in nasty]
    assert out[1]["learned"] == "".join(t or "" for t in nasty[1::2])
    assert (out[1]["valid"], out[2]["valid"], out[None]["valid"]) == (True, False, False)


def test_language_spans_follow_a_switch(spark):
    rows = [("the cat and the dog went with them " * 5, "en"), ("der hund und die katze gingen nicht zu ihnen " * 5, "de")]
    model = language_spans.fit(spark.createDataFrame(rows, "text string, lang string"))
    texts = [rows[0][0] + rows[1][0] * 2, None, "12 !", "Привет"]
    out = [r["language"] for r in language_spans.label_languages(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), model).collect()]
    assert [s["lang"] for s in out[0]["spans"]] == ["en", "de"] and out[0]["lang"] == "de"
    assert [o["lang"] for o in out[1:3]] == ["und", "und"] and out[3]["lang"] in ("de", "en")


def test_rare_languages_are_learned_and_copies_count_once(spark):
    # Made-up texts.
    common = spark.range(20_000).selectExpr("concat('the word ', translate(id, '0123456789', 'abcdefghij')) AS text", "'en' AS lang")
    docs = common.unionAll(spark.createDataFrame([("ein seltenes wort", "de")], "text string, lang string"))
    model = language_spans.fit(docs, texts=200)
    assert model.languages == ["de", "en"]
    copied = language_spans.fit(docs.unionAll(docs).unionAll(docs.filter("lang = 'de'")), texts=200)
    assert (copied.scores == model.scores).all()


def test_the_language_path_is_the_best(spark):
    r = np.random.default_rng(1)
    for _ in range(60):
        scores = r.normal(0, 3, (7, 3))
        best = max(_paths(7, 3), key=lambda p: _worth(scores, p, 4.0))
        assert _worth(scores, language_spans.best_path(scores, 4.0), 4.0) == pytest.approx(_worth(scores, best, 4.0))


def _paths(n, k):
    return np.stack(np.meshgrid(*[range(k)] * n), -1).reshape(-1, n)


def _worth(scores, path, penalty):
    return scores[np.arange(len(path)), path].sum() - penalty * (np.diff(path) != 0).sum()


def test_bpe_ids_are_those_of_the_library_and_decode(spark):
    ranks = byte_bpe.load_ranks(spark)
    library = tiktoken.Encoding("all", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    out = byte_bpe.decode(byte_bpe.encode(_docs(spark), ranks), ranks).collect()
    assert {r["_place"]: list(r["ids"]) for r in out} == {i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert all(bytes(r["decoded"]).decode() == (TEXTS[r["_place"]] or "") for r in out)


def test_ids_are_decoded_without_python_workers(spark):
    # Tokens made up for the test: parts of letters, a line end, and a rank that no token has.
    ranks = {b"a": 0, b"\xc4": 1, b"\x80": 2, b"\n\x00": 3, b"\xff|": 5}
    ids = [[0, 1, 2, 3, 5, 4, 0], [], None, [5]]
    out = byte_bpe.decode(spark.createDataFrame(list(enumerate(ids)), "id int, ids array<bigint>"), ranks)
    assert {r["id"]: bytes(r["decoded"]) for r in out.collect()} == {0: b"a\xc4\x80\n\x00\xff|a", 1: b"", 2: b"", 3: b"\xff|"}
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("wrong", [6, -1, 2**32, None])
def test_an_id_outside_the_vocabulary_fails(spark, wrong):
    with pytest.raises(Exception, match="not in the vocabulary"):
        byte_bpe.decode(spark.createDataFrame([([0, wrong],)], "ids array<bigint>"), {b"a": 0, b"b": 5}).collect()


def test_fingerprints_tell_equal_texts_and_locate_edits():
    a = "First one. Second one.\nThird here.\n\nNew section."
    b = a.replace("Third", "Fourth")
    prints = [fingerprints.fingerprint(t) for t in (a, a, b, "", None)]
    assert prints[0] == prints[1] != prints[2] and prints[3] == prints[4]
    assert fingerprints.changed_paragraphs(prints[0], prints[2]) == [(0, 1)]
    assert 0.5 < fingerprints.likeness(prints[0], prints[2]) < 1 == fingerprints.likeness(prints[0], prints[1])


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_copies_are_those_of_all_pairs(spark, words, percent):
    r = np.random.default_rng(3)
    texts = list(TEXTS)
    for _ in range(25):
        base = list(r.choice(WORDS, r.integers(4, 120)))
        for _ in range(r.integers(1, 9)):
            copy = list(base)
            for at in r.integers(0, len(copy), r.integers(0, 3)):
                copy[at] = str(r.choice(WORDS))
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^ \t-\r]+", (t or "").lower())
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    out = set_join.near_copies(docs, words=words, percent=percent).toPandas().set_index("doc_id")
    least = {g: group.index(g) for g in group}
    assert out.component_id.to_dict() == {i: least[g] for i, g in enumerate(group)}
    assert out.n_shingles.to_dict() == {i: len(s) for i, s in enumerate(sets)}


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    # A made-up page.
    page = ("<html><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/x'>News</a></li></ul></nav><article><h1>A &amp; B</h1>"
            "<p>The first   paragraph of the story is here.<p>And <b>this</b> is the second one, a bit longer.</article>"
            "<footer>Copyright</footer><script>if (a<b) {}</script></body></html>")
    rows = spark.createDataFrame([(page,), (None,), ("",), ("<p",)], "html string").coalesce(1)
    out = [r["text"] for r in page_text.main_text(rows, page_text.trained(400)).collect()]
    assert out[0] == "A & B\nThe first paragraph of the story is here.\nAnd this is the second one, a bit longer."
    assert out[1:3] == ["", ""]


@pytest.mark.parametrize("tag", ['<svg class="icon"/>', "<select>", "<noscript>", "<template>", "<svg><g><svg>x</svg>x</g></svg>"])
def test_a_hidden_element_hides_only_its_own_content(tag):
    # Made-up pages.
    page = f"<p>One.</p>{tag}<p>Two.</p>"
    assert [b.text for b in page_text.blocks_of(page)] == ["One.", "Two."]
    name = re.match(r"<(\w+)", tag)[1]
    closed = f"{page}<{name}>hidden<!-- <{name}> --></{name}><p>Three.</p><script>if (a<b) {{}}"
    assert [b.text for b in page_text.blocks_of(closed)] == ["One.", "Two.", "Three."]


def test_quality_counts(spark):
    text = "the cat sat on a mat with the dog\nthe cat sat on a mat with the dog\n#x # " + " ".join(WORDS)
    out = quality_rules.judge_quality(spark.createDataFrame([(text,), (None,)], "text string").coalesce(1)).collect()
    q = out[0]["quality"]
    assert (q["n_words"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"]) == (40, 2, 1, 18)
    assert out[1]["quality"]["n_words"] == 0 and not out[1]["quality"]["kept"]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    tree = shard_tree.planned_tree(12, per_rack=3, racks_per_region=2)
    bigger = shard_tree.grown(tree)
    out = shard_tree.assign_shards(shard_tree.assign_shards(spark.range(6000), "id", tree), "id", bigger, "later").toPandas()
    assert set(out.later[out.later != out.shard]) == {12}
    assert Counter(out.shard).keys() == set(range(12)) and out.groupby("shard").size().min() > 380


def test_token_counts_match_a_unigram_tokenizer(spark):
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram
    pieces = token_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    bytes_ = [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    library = Tokenizer(Unigram([("<unk>", 0.0), *bytes_, *pieces.items()], 0, True))
    counted = {r["_place"]: r["n_tokens"] for r in token_counts.count_tokens(_docs(spark), pieces).collect()}
    mark = token_counts.SPACE
    assert counted == {i: len(library.encode(mark + t.replace(" ", mark)).ids) if t else 0 for i, t in enumerate(TEXTS)}
