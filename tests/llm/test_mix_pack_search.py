"""Mixing, packing and vector search against brute-force versions and exact round trips."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from assay.llm import mixing, packing, vector_search

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def brute_targets(sizes, weights, share, epochs):
    """Clamp and reshare by weight until no source is above its cap."""
    clamped, total = {}, share * sum(sizes.values())
    while True:
        left = {s: w for s, w in weights.items() if s not in clamped}
        rest = total - sum(clamped.values())
        targets = {s: rest * w / sum(left.values()) for s, w in left.items()}
        over = {s for s, t in targets.items() if t > epochs * sizes[s]}
        if not over:
            return clamped | targets
        clamped |= {s: epochs * sizes[s] for s in over}


@pytest.mark.parametrize("share,epochs", [(1.5, 2), (0.3, 1), (3.9, 4), (1.0, 1)])
def test_mix_fills_targets(spark, share, epochs):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        source = rng.choice(["a", "b", "b", "b", "b", "c", "Z", "é", None, "empty"])
        text = None if source == "empty" else " ".join(["w"] * int(rng.paretovariate(1)))
        rows.append((i, text, "en", source, 0))
    got = mixing.mix(spark.createDataFrame(rows, DOCS), share, epochs).collect()
    assert len(got) == 300
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r["size"] == len((rows[r["doc_id"]][1] or "").split())
        assert 0 <= r["taken"] <= epochs * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = brute_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, share, epochs)
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - targets[s]) <= 0.5 + 1e-6 for s in order)


def test_mix_is_repeatable_and_gives_documents(spark):
    rows = [(i, f" a{i}  b\tc \n d{i}", "en", "xyz"[i % 3] if i % 7 else None, 5) for i in range(60)] + [(99, None, None, "x", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    first = {r["doc_id"]: r["taken"] for r in mixing.mix(docs).collect()}
    assert first == {r["doc_id"]: r["taken"] for r in mixing.mix(docs.repartition(5)).collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        assert rows[r["doc_id"]][1].startswith(r["text"])
        words[r["doc_id"]] += len(r["text"].split())
    assert words == {i: n for i, n in first.items() if n}
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixed_documents_keep_repeated_rows_and_rows_without_id(spark):
    docs = spark.createDataFrame([(1, "a b c d", "en", "x", 7)] * 3 + [(None, "e f g", "en", "x", 5), (None, None, None, None, None)],
                                 DOCS).selectExpr("*", "'kept' AS size", "1 AS taken")
    mixed = mixing.mixed_documents(docs, share=1.2)
    assert mixed.schema.names == docs.schema.names
    rows = mixed.collect()
    assert sum(len(r["text"].split()) for r in rows) == 18
    assert all(r["n_chars"] == len(r["text"]) and r["size"] == "kept" for r in rows)
    assert any(r["doc_id"] is None for r in rows)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_ids(texts, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


ODD = [None, "", " \n", "It's don't 'tis I'LL x's", "É ß µ ª º İ Σίσυφος ΣΑΣ é Å", "a<|endoftext|>b <|ENDOFTEXT|>",
       "x1y2 3.14 --- ... (ok), [no]!", "nbsp in word\x85 \x1c z", "日本語 текст 👍🏽 ﬁ", "a" * 30000, "no stop here " * 900, "\x00 \x01"]


def check_pieces(rows, texts, tokenizer_file, length):
    ids = plain_ids(texts, tokenizer_file)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    assert by_doc.keys() == set(range(len(texts)))
    for i, own in by_doc.items():
        at = 0
        for r in sorted(own, key=lambda r: r["start"]):
            part = np.array(ids[i][at:at + r["length"]], "<u4")
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids[i]), zlib.crc32(part.tobytes())), texts[i]
            at += r["length"]
        assert at == len(ids[i])
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= length
    return sum(map(len, ids)) / (length * len(by_sequence))


def test_packing_keeps_every_token_once(spark, data_root, tokenizer_file):
    texts = ODD + [r["text"] for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], DOCS).coalesce(2)
    rows = packing.pack(docs, tokenizer_file).collect()
    assert check_pieces(rows, texts, tokenizer_file, 2048) > 0.98
    assert check_pieces(packing.pack(docs.limit(40), tokenizer_file, 64).collect(), texts[:40], tokenizer_file, 64) > 0.7
    assert packing.pack(docs.limit(0), tokenizer_file).count() == 0


def test_packing_takes_rows_without_id(spark, tokenizer_file):
    docs = spark.createDataFrame([(None, "one two", "en", "s", 7), (4, None, None, None, None), (None, None, None, None, None)], DOCS)
    rows = packing.pack(docs.coalesce(1), tokenizer_file).collect()
    assert sorted((r["doc_id"] or 0, r["doc_tokens"]) for r in rows) == [(0, 1), (0, 3), (4, 1)]


def test_cuts_cost_least():
    rng = random.Random(2)
    for _ in range(200):
        gaps = [rng.randint(1, 9) for _ in range(rng.randint(1, 12))]
        ends, costs = np.cumsum(gaps), np.array([rng.choice([0, 2, 7]) for _ in gaps])
        best = {0: 0}
        for i, end in enumerate(ends.tolist()):
            best[end] = costs[i] + min(best[p] + 10 - end + p for p in best if end - p <= 10)
        price = dict(zip(ends.tolist(), costs.tolist()))
        cuts = packing.window_cuts(ends, costs, 10)
        assert cuts[-1] == ends[-1]
        assert sum(price[b] + 10 - b + a for a, b in zip([0, *cuts], cuts)) == best[int(ends[-1])]


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=8).round(2).tolist() for i in range(160)}
    vectors |= {i: vectors[3] for i in range(200, 230)}
    vectors |= {300: None, 301: [], 302: [1.0, None] + [0.0] * 6, 303: [float("nan")] * 8, 304: [float("inf")] * 8,
                310: [1.0, 2.0], 320: [0.5, -3.0], 330: [2.5e7, 3.1e7]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    ready = vector_search.integer_vectors(table)
    got = vector_search.nearest(ready, ready.where("vec_id % 10 = 0"), top=5, block_vectors=50, block_queries=7).collect()
    usable = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items() if not 300 <= i <= 304}
    want = set()
    for q in usable:
        if q % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items()
                      if i != q and len(v) == len(usable[q])]
            want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5])}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    none = ready.limit(0)
    assert vector_search.nearest(none, none).count() == 0


def test_search_resolves_few_scores_exactly():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 64))
    vectors = np.floor(60 * (centres[rng.integers(0, 20, 3000)] + 0.4 * rng.normal(size=(3000, 64)))).astype(np.int64)
    queries, other = vectors[:50], np.arange(50)[:, None] != np.arange(3000)
    scores = np.where(other, queries @ vectors.T, np.iinfo(np.int64).min)
    row, column = vector_search.list_heads(queries, vectors, other, 20, 4)
    assert (vector_search.exact_scores(queries, vectors, row, column) == scores[row, column]).all() and len(row) == 50 * 20
    cutoff = np.array([np.sort(scores[i, column[row == i]])[-5] for i in range(50)])
    row, column = vector_search.sufficient_entries(queries, vectors, other, cutoff.astype(float), 4)
    assert len(row) < 0.1 * scores.size
    assert set(zip(*np.nonzero(scores >= cutoff[:, None]))) <= set(zip(row, column))


def test_search_takes_a_repeated_query_once(spark):
    rows = [(10, [1, 0])] * 3 + [(i, [i, 1]) for i in range(1, 8)] + [(7, [7, 1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = vector_search.nearest(table, table.where("vec_id = 10"), top=5).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(1, 7, 7), (2, 7, 7), (3, 6, 6), (4, 5, 5), (5, 4, 4)]


def test_word_pattern_is_the_byte_split():
    text = "a\x1cb\x85c  d\te\x0bf\x0cg\rh\ni"
    assert [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", text)] == text.encode().split()
