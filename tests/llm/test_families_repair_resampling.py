"""Near-duplicate families, conversation repair and resampling against plain versions on small invented rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from assay.llm import conversations as repairs
from assay.llm import minhash, resampling

DOCS = "doc_id long, text string, lang string, source string"


def documents(spark, texts, extra=()):
    rows = [(i, text, "en", "web") for i, text in enumerate(texts)] + list(extra)
    return spark.createDataFrame(rows, DOCS).repartition(3)


# ---------------------------------------------------------------- families

def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_families(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def near_copies(seed):
    """Invented texts: a family whose members differ more from the first than from each other, copies and odd ones."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(200)]
    texts = ["", None, "  \n", "One two", "one  TWO", "one two three four five", "x " * 40, "x " * 41, " ".join(base)]
    for _ in range(30):
        words = list(base)
        for _ in range(rng.choice([1, 2, 3, 6, 9])):
            words[rng.randrange(len(words))] = f"n{rng.randrange(10 ** 6)}"
        texts += [" ".join(words)] * rng.choice([1, 1, 2])
        words[rng.randrange(len(words))] = "again"
        texts.append(" ".join(words).upper())
    return texts + [" ".join(f"u{rng.randrange(10 ** 6)}" for _ in range(80)) for _ in range(10)]


@pytest.mark.parametrize("block", [2048, 4])
def test_families_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    texts = near_copies(block)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in
             minhash.similar_documents(documents(spark, texts)).collect()}
    assert found == plain_families(texts)
    assert len({g for _, g, _ in found.values()}) < len(texts)


def test_whole_sets_are_shuffled_once_to_confirm_links(spark, monkeypatch):
    """The plan for tables too large to broadcast."""
    plans, write = [], minhash.written
    monkeypatch.setattr(minhash, "written", lambda df, job: plans.append(
        df._jdf.queryExecution().executedPlan().toString() if "linked" in df.columns else "") or write(df, job))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        minhash.similar_documents(documents(spark, near_copies(3)))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    confirmed, = filter(None, plans)
    assert confirmed.count("ReusedExchange") == 1


def test_families_of_empty_odd_and_clashing_tables(spark):
    docs = documents(spark, [])
    assert minhash.similar_documents(docs).count() == 0
    odd = documents(spark, ["a b c d e f"] * 2, [(None, "a b c d e f", None, None), (1, "a b c d e f", None, None)])
    for name in ("digest", "bands", "node", "root", "n_shingles", "component_id", "shingles"):
        odd = odd.withColumn(name, odd["source"])
    rows = minhash.similar_documents(odd).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"], r["component_id"], r["kept"]) for r in rows if r["doc_id"] is not None) == [
        (False, 0, 0, True), (False, 1, 0, False), (False, 1, 0, False)]
    assert [(r["component_id"], r["kept"]) for r in rows if r["doc_id"] is None] == [(None, True)]


def test_sketch_fills_every_bin_and_estimates_similarity():
    rng = np.random.default_rng(5)
    for size in (1, 3, 40, 2000):
        common = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
        own = [np.append(common, rng.integers(0, 2 ** 63, size // 3, dtype=np.uint64)) for _ in range(2)]
        found = minhash.sketches(np.array([len(x) for x in own]), np.concatenate(own), 640)
        assert (found != minhash._EMPTY).all()
        expected = size / (size + 2 * (size // 3))
        assert abs((found[0] == found[1]).mean() - expected) < 0.08


# ------------------------------------------------------------------ repair

def plain_repair(turns):
    """The cheapest (cost, audit) by trying all edits of every turn and up to two insertions at every place."""
    best = None
    for edits in product("KRD", repeat=len(turns)):
        for inserts in product(range(3), repeat=len(turns) + 1):
            audit, roles, cost = "", [""], 0
            for at in range(len(turns) + 1):
                audit, cost = audit + "I" * inserts[at], cost + 2 * inserts[at]
                roles = [r + "".join(x) for r in roles for x in product("ua", repeat=inserts[at])]
                if at < len(turns):
                    role, fault = turns[at]
                    edit = edits[at]
                    audit += edit
                    cost += {"K": 0, "R": 2, "D": 3}[edit] + (fault == "t" and edit != "D") + 1000 * (fault in "bd" and edit != "D")
                    roles = [r + x for r in roles for x in {"K": [role], "R": "ua", "D": [""]}[edit]]
            if any(re.fullmatch("(s?(ua)+)?", r) for r in roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_lightest_repair_equals_all_edits():
    rng = random.Random(3)
    for _ in range(60):
        turns = [rng.choice("suax") + rng.choice("---tbd") for _ in range(rng.randrange(4))]
        ends = repairs.lightest(turns, repairs.START)
        assert min(ends[s] for s in repairs.SOUND_ENDS if s in ends) == plain_repair(turns), turns


def invented_turns(rng, conv, size):
    """Made-up chat turns with missing numbers, blanks, repeats and cut-off ends."""
    return [(conv, None if rng.random() < 0.05 else turn + rng.randrange(2), rng.choice(["user", "assistant", "system", None]),
             rng.choice(["Hello.", "Yes", " ", "", None, f"Answer {turn}.", f"Cut {turn}"])) for turn in range(size)]


def test_blocks_give_the_repair_of_the_whole_conversation(spark):
    rng = random.Random(8)
    rows = [row for conv in range(12) for row in invented_turns(rng, conv, rng.choice([1, 2, 5, 40]))]
    turns = spark.createDataFrame(rows + invented_turns(rng, None, 6), "conv_id long, turn long, role string, text string")
    turns = turns.withColumn("place", turns["text"]).withColumn("block", turns["text"])
    whole = repairs.repair(turns)
    split = repairs.repair(turns, block_bits=2)
    for one, other in zip(whole, split):
        assert sorted(map(repr, one.collect())) == sorted(map(repr, other.collect()))
    plans, repaired = ({}, {})
    for r in split[0].collect():
        plans[r["conv_id"]] = r
    for r in sorted(split[1].collect(), key=lambda r: r["step"]):
        repaired.setdefault(r["conv_id"], []).append(r)
    assert len(plans) == 13
    for conv, plan in plans.items():
        own = repaired.get(conv, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(r["role"][0] for r in own))
        assert [r["edit"] for r in own] == [c for c in plan["audit"] if c != "D"]
        assert plan["audit"].count("D") >= plan["blank"] + plan["duplicate"]


def test_repair_of_an_empty_table_and_digest(spark):
    schema = "conv_id long, turn long, role string, text string"
    plans, turns = repairs.repair(spark.createDataFrame([], schema))
    assert plans.count() == turns.count() == repairs.conversation_digests(turns).count() == 0
    _, turns = repairs.repair(spark.createDataFrame([(7, 1, "user", "Hi."), (7, 2, "assistant", "Ho.")], schema))
    assert repairs.conversation_digests(turns).collect()[0]["sha256"] == hashlib.sha256(b"user:Hi.\nassistant:Ho.").hexdigest()


# -------------------------------------------------------------- resampling

def plain_ranks(texts, target, percent):
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts + target]
    buckets = [[zlib.crc32(w.encode()) % 10000 for w in own] for own in words]
    own, wanted = Counter(sum(buckets[:len(texts)], [])), Counter(sum(buckets[len(texts):], []))
    s_all, t_all = sum(own.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((own[b] + 1) * (t_all + 10000)))) for b in own}
    out = {}
    for i in range(len(texts)):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets[i])
        out[i] = [len(buckets[i]), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((i for i in out if out[i][0] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        out[i][3] = rank
    return out


def test_ranks_equal_a_plain_sort(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SAMPLES", 3)
    rng = random.Random(2)
    texts = [None, "", "Ünïcode-word É", *[" ".join(rng.choice(["Cat", "dog", "it's", "fish,", "42"]) for _ in range(rng.randrange(60)))
                                         for _ in range(300)]]
    target = ["cat cat fish", "Fish 42"]
    ranks = resampling.importance_ranks(documents(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"), 40)
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in ranks.collect()} == plain_ranks(texts, target, 40)


def test_ranks_of_ties_repeated_rows_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SAMPLES", 2)
    rows = [(i % 40 if i % 7 else None, 5 if i % 3 else i, i % 5 != 0) for i in range(400)]
    scored = spark.createDataFrame(rows, "doc_id long, score long, eligible boolean").repartition(5)
    for segments in (1, 16, 1024):
        found = resampling.ranked(scored, 50, segments).collect()
        able = sorted((r for r in rows if r[2]), key=lambda r: (-r[1], r[0] is not None, r[0] or 0))
        drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
        assert len(found) == len(rows)
        assert [(r["doc_id"], r["score"], r["rank"]) for r in drawn] == [(*r[:2], i) for i, r in enumerate(able[:len(able) // 2], 1)]


def test_resampling_of_empty_tables(spark):
    empty, target = documents(spark, []), spark.createDataFrame([], "text string")
    assert resampling.importance_ranks(empty, target).count() == 0
    docs = documents(spark, ["word " * 30] * 10).withColumnRenamed("lang", "rank").withColumnRenamed("source", "score")
    drawn = resampling.resampled_documents(docs, target)
    assert drawn.columns == docs.columns and drawn.count() == 1


def test_longer_features():
    words, sizes, buckets = resampling.feature_buckets([b"a b c", b"", b"A-b"], 2, 1000)
    assert words.tolist() == [3, 0, 2] and sizes.tolist() == [5, 0, 3]
    assert buckets.tolist() == [zlib.crc32(x) % 1000 for x in (b"a", b"b", b"c", b"a b", b"b c", b"a", b"b", b"a b")]
