"""Tokenizer alignment, packing and the prefix trie on small made-up rows, against plain versions of the same rules."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tempora.llm import packing, prefix_trie, token_alignment
from tempora.llm.subwords import byte_ranks, vocabulary_path
from tempora.llm.tables import written

# Made-up parts of texts: white space of all kinds, marks of the tokenizers, several scripts.
PARTS = ["a", "b", "foo", " ", "  ", " ", " ", "\n", "\t", "\x0b", "\x1c", "\x85", "▁", "é", "'s", "don't", "12", "x!", "Привет", "漢字", "😀", "\x00", "<|endoftext|>", "<s>"]


def _texts(n: int) -> list[str | None]:
    r = random.Random(1)
    return [None, "", " ", "a ", " a", "a", "a", "the story goes on " * 3_000, *("".join(r.choices(PARTS, k=r.randint(1, 12))) for _ in range(n))]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def ranks():
    return byte_ranks(vocabulary_path("byte_bpe_50k.json"))


def test_alignment_is_that_of_a_plain_loop(spark, library, ranks):
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    pieces, token_of = SentencePieceProcessor(model_proto=model), {i: t for t, i in ranks.items()}
    b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(pieces.id_to_piece, range(32_000)))]
    texts, links, groups = _texts(400), {}, {}
    for i, text in enumerate(texts):
        a, b = library.encode(f" {text}", add_special_tokens=False).ids if text else [], pieces.encode(text or "")
        links[i], groups[i] = [], []
        if text and b"".join(b_bytes[t] for t in b) == f" {text}".encode():
            ends_a, ends_b = (dict(zip(np.cumsum(n).tolist(), range(1, len(n) + 1))) for n in ([len(token_of[t]) for t in a], [len(b_bytes[t]) for t in b]))
            x = y = 0
            for end in sorted(ends_a.keys() & ends_b.keys()):
                groups[i].append((a[x:ends_a[end]], b[y:ends_b[end]]))
                x, y = ends_a[end], ends_b[end]
                links[i].append((a[x - 1], b[y - 1]))
    count = Counter(link for found in links.values() for link in found)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id int, text string, alignment string").repartition(3)
    out = {r["id"]: r["alignment"] for r in token_alignment.align_tokenizers(written(rows, "made_up"), ranks, model).collect()}
    for i, found in links.items():
        assert out[i]["groups"] == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups[i])
        assert (out[i]["n_a"], out[i]["n_b"]) == tuple(sum(len(g[k]) for g in groups[i]) for k in (0, 1))
        assert (out[i]["n_links"], out[i]["count_sum"]) == (len(found), sum(count[link] for link in found))
        assert out[i]["n_best"] == sum(count[link] == best[link[1]] for link in found)
    assert token_alignment.align_tokenizers(rows.limit(0), ranks, model).count() == 0


def test_a_perfect_hash_numbers_its_keys_and_knows_no_others():
    keys = np.random.default_rng(1).choice(1 << 40, 50_000, replace=False)
    index = token_alignment.PerfectHash(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    with pytest.raises(ValueError, match="changed"):
        index.find(np.array([keys.max() + 1]))


@pytest.mark.parametrize("length", [2_048, 60])
def test_packed_pieces_put_every_document_together_again(spark, library, ranks, length):
    texts = _texts(700)
    rows = written(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, start int").repartition(2), "made_up")
    out = packing.pack_documents(rows, ranks, length=length).toPandas()
    out["length"] = out.tokens.map(len) // 4
    for i, own in out.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own.tokens), "<u4").tolist() == [*library.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {own.length.sum()}
    sizes = out.groupby("sequence_id").length.sum()
    for _, own in out.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
    assert out.doc_id.nunique() == len(texts) and all(n == length or n < length and n & n - 1 == 0 for n in sizes)
    assert (sizes < length).sum() <= 2 * 11
    assert packing.pack_documents(rows.limit(0), ranks).count() == 0


def test_the_best_fill_is_that_of_all_subsets():
    r = random.Random(2)
    for _ in range(200):
        lengths = [r.randint(1, 12) for _ in range(r.randint(0, 9))]
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        counts = [lengths.count(n) for n in range(13)]
        space = r.randint(0, 40)
        taken = packing.best_fill(counts, space)
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= space)
        assert all(k <= counts[n] for n, k in taken.items())


@pytest.mark.parametrize("shard", [1, 4, 1_000])
def test_the_trie_is_that_of_a_plain_loop(spark, shard, monkeypatch):
    monkeypatch.setattr(prefix_trie, "isqrt", lambda n: 0)
    r = random.Random(3)
    said = {c: [(r.choice(["user", "assistant", None]), r.choice(["x", "yy", None, ""])) for _ in range(r.choice([0, 1, 2, 3, 5]))] for c in range(120)}
    said[200] = [("user", "x")] * 300  # one long conversation
    turns = spark.createDataFrame([(c, i or None, *turn, i) for c, own in said.items() for i, turn in enumerate(own)],
                                  "conv_id bigint, turn bigint, role string, text string, node int")
    ids = spark.createDataFrame([(c,) for c in said], "conv_id bigint")
    prefixes = written(prefix_trie.conversation_prefixes(turns, ids), "made_up")
    digests = {x["node"]: x["ends_sha256"] for x in prefix_trie.end_digests(prefixes).collect()}
    got = {(x["conv_id"], x["depth"]): (x["parent_conv_id"], x["n_convs"], x["n_children"], x["n_leaves"], x["saved_chars"], digests.get(x["node"]))
           for x in prefix_trie.prefix_trie(prefixes, shard).collect()}

    members = defaultdict(list)
    for c, own in said.items():
        own = [(role or "", text or "") for role, text in own]
        for d in range(len(own) + 1):
            members[tuple(own[:d])].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p in members:
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(members[p]) - 1) * len(p[-1][1]) if p else 0
    ends = {p: ",".join(str(c) for c in sorted(m) if len(said[c]) == len(p)) for p, m in members.items()}
    assert got == {(min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
                                      sha256(ends[p].encode()).hexdigest() if ends[p] else None) for p, m in members.items()}
    assert prefix_trie.prefix_trie(prefixes.limit(0)).count() == 0


def test_a_queue_gives_the_same_when_it_spills():
    r = random.Random(4)
    queue = prefix_trie.SpillingQueue(most=10)
    messages = [(r.randint(0, 30), str(r.randint(0, 3)), i) for i in range(500)]
    for m in messages:
        queue.push(m)
    keys = sorted({m[:2] for m in messages})
    assert [m for key in keys for m in queue.pop_for(key)] == sorted(messages)
    assert list(queue.pop_for((1, "0"))) == []
