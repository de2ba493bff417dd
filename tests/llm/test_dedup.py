"""Deduplication operators against brute-force versions on small invented texts."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from assay.llm import passages, repeated_bytes, simhash, windows
from assay.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, ids=None):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def invented_texts(seed=5):
    """Made-up texts: shared passages, exact and near copies, periodic text, nulls and odd spaces."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6))) for _ in range(60)]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared = [" ".join(draw(40)) for _ in range(3)]
    texts = [" ".join(draw(rng.randint(0, 90))) for _ in range(40)]
    texts += [f"{' '.join(draw(5))} {rng.choice(shared)}\n{' '.join(draw(9))}" for _ in range(25)]
    texts += [texts[4], texts[4], texts[9].upper(), texts[7] + " tail", None, "", " \t\n", "x", "a" * 700, "ab " * 200,
              "é" * 90, " nbsp wide " * 12]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("window", [2, 5, 13])
def test_passages_match_brute_force(spark, window):
    texts = invented_texts()
    first, want = {}, {}
    split = [(t or "").encode().split() for t in texts]
    for i, words in enumerate(split):
        for p in range(len(words) - window + 1):
            first.setdefault(tuple(words[p:p + window]), i)
    for i, words in enumerate(split):
        gone = {q for p in range(len(words) - window + 1) if first[tuple(words[p:p + window])] < i
                for q in range(p, p + window)}
        want[i] = (b" ".join(w for p, w in enumerate(words) if p not in gone), len(words), len(gone))
    got = passages.without_passages(frame(spark, texts), window).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_words"], r["n_removed"]) for r in got} == want


@pytest.mark.parametrize("length", [5, 21, 100])
def test_repeated_bytes_match_brute_force(spark, length):
    texts = invented_texts(8)
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone.update(range(p, p + length))
            seen.add(data[p:p + length])
        cuts = sum(p - 1 not in gone for p in gone)
        want[i] = (bytes(b for p, b in enumerate(data) if p not in gone), len(data), len(gone), cuts)
    got = repeated_bytes.without_repeated_bytes(frame(spark, texts), length).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got} == want


def brute_fingerprint(text, k=4):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance):
    label = dict(prints)
    for a in label:
        label[a] = a
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= distance and label[b] > label[a]:
                    label[b] = label[a]
                    changed = True
    return label


def test_fingerprints_and_groups_match_brute_force(spark):
    texts = invented_texts(3)
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    got = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == brute_components(prints, 4)


@pytest.mark.parametrize("distance,split", [(4, 50_000), (4, 3), (3, 3), (2, 50_000), (1, 2), (5, 3)])
def test_close_fingerprints_are_linked_however_lists_are_split(spark, monkeypatch, distance, split):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = {}
    for i in range(60):
        value = rng.choice(centres)
        for b in rng.sample(range(64), rng.randint(0, 3)):
            value ^= 1 << b
        prints[i] = value
    table = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()],
                                  "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "document_fingerprints", lambda docs, k: docs)
    got = simhash.near_duplicates(table, max_distance=distance, split_list=split).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_components(prints, distance)


def test_long_posting_lists_are_split_by_a_further_byte(spark):
    rows = [((7 << 40) + (i << 16) + i % 3, i) for i in range(300)]
    prints = spark.createDataFrame(rows, "fingerprint long, node long")
    whole, split = (simhash.posting_lists(prints, 4, n).groupBy("mask", "key").count().toPandas() for n in (1000, 50))
    assert whole["count"].max() == 300 and {bin(m % (1 << 64)).count("1") for m in whole["mask"]} == {24}
    sizes = {bin(m % (1 << 64)).count("1") for m in split["mask"]}
    assert sizes == {24, 32} and split[split["mask"].map(lambda m: bin(m % (1 << 64)).count("1") == 24)]["count"].max() <= 50


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    docs = frame(spark, [text, text, "", None, "other words are here now", text], [4, 2, 9, 8, 7, None])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {2, 7, 8, None}


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3), (7, 6), (6, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}}


def test_empty_tables_and_clashing_columns(spark):
    empty = spark.createDataFrame([], DOCS)
    assert passages.without_passages(empty).count() == 0
    assert repeated_bytes.without_repeated_bytes(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(40))
    extra = spark.createDataFrame([(1, text, 0, "x"), (2, text, 0, "y")], "doc_id int, text string, start int, spans string")
    assert {r["doc_id"]: r["n_removed"] for r in passages.without_passages(extra).collect()} == {1: 0, 2: 40}
    assert {r["doc_id"]: r["n_removed"] for r in repeated_bytes.without_repeated_bytes(extra).collect()} == {1: 0, 2: len(text)}
    assert simhash.near_duplicates(extra).where("component_id = 1").count() == 2


def test_repeated_rows_do_not_remove_each_other(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = frame(spark, [text, text], [1, 1])
    assert {r["n_removed"] for r in passages.without_passages(docs).collect()} == {0}
    assert {r["n_removed"] for r in repeated_bytes.without_repeated_bytes(docs).collect()} == {0}


def test_digest_of_kept_text(spark, data_root):
    rows = {r["doc_id"]: r for r in passages.document_passages(spark, f"{data_root}/sf0.001").collect()}
    whole = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    assert rows.keys() == whole.keys()
    clean = [i for i, r in rows.items() if r["n_removed"] == 0]
    assert clean
    for i in clean:
        assert rows[i]["kept_sha256"] == hashlib.sha256(b" ".join(whole[i].encode().split())).hexdigest()


def test_passages_are_packed_with_little_more_memory_than_their_text():
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(0, 10_000, 2000))).encode() for _ in range(400)]
    ids, order = np.arange(len(texts)), windows.GramOrder([])
    pack = passages._pack(13)
    tracemalloc.start()
    packed = pack(ids, texts, 4, order)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 * sum(map(len, texts))
    apart = [pack(ids[i:i + 1], texts[i:i + 1], 4, order) for i in range(len(texts))]
    runs = [sorted(zip(*(x.tolist() for x in windows.unpack_runs(pa.Table.from_batches(b))[1][:3]))) for b in ([packed], apart)]
    assert runs[0] == runs[1]
