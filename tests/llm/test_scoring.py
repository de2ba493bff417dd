"""Scoring operators: parts against brute-force versions, whole models by held-out accuracy."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from assay.llm import language, outliers, quality, statistics, text, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(1, None, None, None, 0), (2, "", "en", "s", 0), (3, " \n\t", "en", "s", 3), (4, "*** 12 |", "en", "s", 8), (5, "Wort", None, "s", 4),
       (5, "Wort", None, "s", 4), (6, "long " * 30000, "en", "s", 150000)]


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return folder, spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def brute_counts(text):
    words = (text or "").encode().split()
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if x.encode().strip()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(again))


def test_words_are_numbered_by_first_appearance():
    words = [b"b", b"a", b"b", "é".encode(), b"\xff", b"a", b"B"]
    codes, distinct = text.word_codes(words)
    assert distinct == [b"b", b"a", "é".encode(), b"\xff", b"B"]
    assert codes.dtype == np.int64 and codes.tolist() == [0, 1, 0, 2, 3, 1, 4]
    codes, distinct = text.word_codes([])
    assert codes.dtype == np.int64 and not len(codes) and distinct == []


def test_counts_match_brute_force(spark):
    texts = [None, "", "a b c a b c a b", "a a a a", "é *x* <b>|\n\n x\nx\n x", "one\ntwo\none\ntwo \n", "w " * 60, "nbsp x\x1cy \x85"]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], DOCS)
    got = statistics.document_counts(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in got} == {
        i: brute_counts(t) for i, t in enumerate(texts)}


def test_chains_match_all_paths():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(6, 2, 3)), np.exp(rng.normal(size=(3, 3)))
    valid = np.ones((6, 2), bool)
    valid[[0, 4, 5], 1] = False  # the second chain covers places 1 to 3
    found = language.marginals(*language.forward_backward(scores, valid, moves))
    for chain, places in ((0, range(6)), (1, range(1, 4))):
        want = np.zeros((6, 3))
        for path in itertools.product(range(3), repeat=len(places)):
            weight = math.exp(sum(scores[t, chain, k] for t, k in zip(places, path)))
            weight *= math.prod(moves[a, b] for a, b in itertools.pairwise(path))
            for t, k in zip(places, path):
                want[t, k] += weight
        for t in places:
            assert found[t, chain] == pytest.approx(want[t] / want[t].sum())


def test_language_of_held_out_documents_and_switches(spark, corpus):
    folder, docs, _ = corpus
    found = language.document_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert found.count() == docs.count() and right > 0.97
    longest = {r["lang"]: r["text"] for r in docs.groupBy("lang").agg(F.max_by("text", F.length("text")).alias("text")).collect()}
    mixed = " ".join(longest["de"].split()[:80] + longest["es"].split()[:80])
    odd = spark.createDataFrame([*ODD, (9, mixed, None, None, 0)], DOCS)
    rows = {r["doc_id"]: r for r in language.label_languages(odd, docs).collect()}
    assert [rows[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["und"] * 4
    assert rows[9]["langs"][0] == "de" and rows[9]["langs"][-1] == "es"
    assert any(abs(s - 80) <= 3 for s in rows[9]["starts"])
    assert {r["lang_pred"] for r in language.label_languages(odd, docs.limit(0)).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, corpus):
    folder, docs, marked = corpus
    found = quality.document_quality(spark, folder)
    right = found.join(marked, "doc_id").where("held_out").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")))
    assert found.count() == docs.count() and right.first()[0] > 0.95
    odd = spark.createDataFrame(ODD, DOCS)
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, marked).collect())
    assert quality.score_quality(docs.limit(0), marked).count() == 0


def test_ordinal_thresholds_stay_in_order_and_share_weights():
    rng = np.random.default_rng(2)
    held = rng.random((600, 5)) < 0.4
    true = held @ np.array([0.0, 1, 2, 3, 0])
    grades = np.searchsorted([1.5, 3.5, 5.5], true + rng.normal(0, 0.3, 600))
    weights, thresholds = toxicity.fit_ordinal(np.nonzero(held), grades, 5, 3)
    assert (np.diff(thresholds) > 0).all()
    assert weights[3] > weights[2] > weights[1] > max(abs(weights[0]), abs(weights[4]))
    assert np.corrcoef(held @ weights, true)[0, 1] > 0.98


def test_toxic_documents_are_found_and_clean_ones_stay(spark, data_root):
    docs, marked = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    fold = F.xxhash64("doc_id") % 4 == 0
    found = toxicity.score_severity(docs, marked.where(~fold)).withColumnRenamed("toxic", "found").join(marked.where(fold), "doc_id")
    rows = found.where("toxic is not null").collect()
    assert sum(r["found"] for r in rows if not r["toxic"]) <= 0.01 * len(rows)
    assert sum(r["found"] for r in rows if r["toxic"]) > 0.8 * sum(r["toxic"] for r in rows)
    odd = spark.createDataFrame(ODD, DOCS)
    kept = toxicity.without_toxic(odd, marked)
    assert kept.columns == odd.columns and kept.count() == len(ODD)
    assert toxicity.without_toxic(odd, marked.limit(0)).count() == len(ODD)


def test_outlier_rules_keep_clean_and_reject_junk(spark, corpus):
    folder, docs, marked = corpus
    rows = outliers.document_rules(spark, folder).join(marked, "doc_id").where("not base_failed and quality is not null").collect()
    clean, junk = [r["kept"] for r in rows if r["quality"]], [r["kept"] for r in rows if not r["quality"]]
    assert sum(clean) >= 0.98 * len(clean) and sum(junk) <= 0.1 * len(junk)
    odd = outliers.judged(spark.createDataFrame(ODD, DOCS)).collect()
    assert len(odd) == len(ODD) and not any(r["kept"] for r in odd)
    assert outliers.judged(docs.limit(0)).count() == 0


def test_chi_square_quantile():
    assert outliers.chi_square_quantile(0.95, 4) == pytest.approx(9.4877, abs=1e-3)
    assert outliers.chi_square_quantile(0.5, 2) == pytest.approx(2 * math.log(2))


EXTRA = ("score", "rank", "size", "lang_pred", "words", "label", "severity", "toxic", "kept", "grade", "node", "place", "features", "n_words")


def test_extra_columns_and_empty_tables(spark, corpus):
    _, docs, marked = corpus
    few = docs.where("doc_id < 300")
    extra = few.select("*", *[F.lit("x").alias(c) for c in EXTRA if c not in docs.columns])
    known = marked.select("*", *[F.lit("y").alias(c) for c in EXTRA if c not in marked.columns])
    jobs = {"severity": lambda d, m: toxicity.score_severity(d, m), "quality": lambda d, m: quality.score_quality(d, m),
            "language": lambda d, m: language.label_languages(d, d, 40), "rules": lambda d, m: outliers.judged(d)}
    for name, job in jobs.items():
        plain, wide = ({r["doc_id"]: r for r in job(*tables).collect()} for tables in ((few, marked), (extra, known)))
        assert len(plain) == few.count() and plain == wide, name
        assert job(few.limit(0), marked).count() == 0, name
    assert toxicity.without_toxic(extra, known).columns == extra.columns


def test_drawn_documents_are_bounded_for_each_language(spark):
    rows = [(i % 3000, "text", "en" if i % 10 else "de") for i in range(6000)] + [(None, "text", "en"), (1, None, "fr"), (7, "text", "es")]
    drawn = language.drawn_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 50).collect()
    counts = {lang: sum(r["lang"] == lang for r in drawn) for lang in ("en", "de", "fr", "es")}
    assert counts == {"en": 50, "de": 50, "fr": 0, "es": 1} and len(set(drawn)) == len(drawn)
