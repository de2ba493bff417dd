"""Metrics against brute-force values computed in plain Python on small invented tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from assay.operators import analyzers as A

ROWS = [
    ("a", "x", "1.5", None), ("a", "x", "2", "k"), ("b", None, "-3", "k"), (None, "y", "NaN", None),
    ("c", "y", "", "m"), ("c", "y", "1,250.00", "m"), ("d", None, "0E-19", "n"), (None, None, None, None),
    ("a", "x", "4.25", "k"),
]
SCHEMA = "k string, g string, amount string, tag string"


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _values(table, analyzers):
    return {r["metric_key"]: r["value"] for r in A.run_analysis(table, analyzers).collect()}


def _num(t):
    try:
        return float(t.strip()) if t is not None and t.strip() not in ("", "NaN") and "," not in t else None
    except ValueError:
        return None


def test_scan_metrics_match_brute_force(table):
    xs = [_num(r[2]) for r in ROWS if _num(r[2]) is not None]
    mean = sum(xs) / len(xs)
    analyzers = [A.Size(), A.Completeness("k"), A.single("Mean", "amount"), A.single("Sum", "amount"),
                 A.single("Minimum", "amount"), A.single("Maximum", "amount"),
                 A.single("StandardDeviation", "amount"), A.single("MaxLength", "amount"),
                 A.single("MinLength", "amount"), A.PatternMatch("k", "^[ab]$")]
    got = _values(table, analyzers)
    assert got["Size(*)"] == len(ROWS)
    assert got["Completeness(k)"] == pytest.approx(7 / 9)
    assert got["Mean(amount)"] == pytest.approx(mean)
    assert got["Sum(amount)"] == pytest.approx(sum(xs))
    assert got["Minimum(amount)"] == min(xs) and got["Maximum(amount)"] == max(xs)
    assert got["StandardDeviation(amount)"] == pytest.approx(math.sqrt(sum((x - mean) ** 2 for x in xs) / len(xs)))
    assert got["MaxLength(amount)"] == 8 and got["MinLength(amount)"] == 0
    assert got["PatternMatch(k,^[ab]$)"] == pytest.approx(4 / 9)


def test_frequency_metrics_match_brute_force(table):
    ks = [r[0] for r in ROWS if r[0] is not None]
    f = Counter(ks)
    m = len(ks)
    pairs = Counter((r[0], r[1]) for r in ROWS if r[0] is not None or r[1] is not None)
    got = _values(table, [A.single("CountDistinct", "k"), A.single("Distinctness", "k"),
                          A.single("Uniqueness", "k"), A.single("UniqueValueRatio", "k"),
                          A.single("Entropy", "k"), A.multi("Uniqueness", ("k", "g"))])
    assert got["CountDistinct(k)"] == len(f)
    assert got["Distinctness(k)"] == pytest.approx(len(f) / m)
    assert got["Uniqueness(k)"] == pytest.approx(sum(1 for v in f.values() if v == 1) / m)
    assert got["UniqueValueRatio(k)"] == pytest.approx(sum(1 for v in f.values() if v == 1) / len(f))
    assert got["Entropy(k)"] == pytest.approx(-sum(v / m * math.log(v / m) for v in f.values()))
    assert got["Uniqueness(k,g)"] == pytest.approx(sum(1 for v in pairs.values() if v == 1) / sum(pairs.values()))


def _mutual_information(rows):
    kept = [(a, b) for a, b in rows if a is not None or b is not None]
    m = len(kept)
    fa, fb, fab = Counter(a for a, _ in kept), Counter(b for _, b in kept), Counter(kept)
    return sum(f / m * math.log(f * m / (fa[a] * fb[b])) for (a, b), f in fab.items()
               if a is not None and b is not None)


def test_mutual_information_matches_brute_force(table):
    got = _values(table, [A.multi("MutualInformation", ("k", "tag"))])
    assert got["MutualInformation(k,tag)"] == pytest.approx(_mutual_information([(r[0], r[3]) for r in ROWS]))


def test_correlation_is_null_for_a_constant_column(spark):
    df = spark.createDataFrame([("1", "2"), ("1", "5"), ("1", "7")], "x string, y string")
    assert _values(df, [A.multi("Correlation", ("x", "y"))])["Correlation(x,y)"] is None


def test_empty_input_gives_null_shares(spark):
    df = spark.createDataFrame([], SCHEMA)
    got = _values(df, [A.Size(), A.Completeness("k"), A.single("Mean", "amount"), A.single("Entropy", "k")])
    assert got["Size(*)"] == 0 and got["Completeness(k)"] is None and got["Mean(amount)"] is None
    assert got.get("Entropy(k)") is None


def test_histogram_counts_null_bin_and_orders_ties_by_value(table):
    rows = A.histogram(table, ["k"]).collect()
    got = sorted(((r["value"], r["count"], r["n_bins"]) for r in rows), key=repr)
    assert got == sorted([("a", 3, 5), ("c", 2, 5), (None, 2, 5), ("b", 1, 5), ("d", 1, 5)], key=repr)
    top = A.histogram(table, ["k"], top=2).collect()
    assert sorted((r["value"], r["count"]) for r in top) == [("a", 3), ("c", 2)]


def test_kll_buckets_sum_to_count_and_stay_close(spark):
    rnd = random.Random(7)
    xs = [rnd.gauss(0, 1) for _ in range(5000)] + [0.0] * 500
    df = spark.createDataFrame([(str(x),) for x in xs], "v string")
    rows = A.kll_buckets(df, "v").collect()
    assert sum(r["count"] for r in rows) == len(xs)
    lo, hi = min(xs), max(xs)
    w = (hi - lo) / 100
    exact = Counter(min(int((x - lo) / w), 99) for x in xs)
    for r in rows:
        assert abs(r["count"] - exact.get(r["bucket"], 0)) <= 0.01 * len(xs)


def test_counted_values_give_the_same_information_without_another_grouping(spark):
    rows = [("p", "a", "x"), ("p", "a", "x"), ("p", "a", "y"), ("p", "b", "y"), ("p", "b", None), ("p", None, "x"), ("p", None, "x"),
            ("half", "a", None), ("half", None, "x"), ("one", "a", "x")]
    pairs = spark.createDataFrame(rows, "pair string, a string, b string")
    counted = A.mutual_information_from_counts(pairs.groupBy("pair", "a", "b").count(), "count")
    found = {r["pair"]: r["value"] for r in counted.collect()}
    assert found == pytest.approx({r["pair"]: r["value"] for r in A.mutual_information_from_counts(pairs).collect()})
    terms = [(2, 3, 4), (1, 3, 2), (1, 2, 2)]  # how often a pair of values, its first and its second one occur
    assert found == pytest.approx({"p": sum(f / 7 * math.log(f * 7 / (a * b)) for f, a, b in terms), "half": 0.0, "one": 0.0})
    expand = counted._jdf.queryExecution().optimizedPlan().toString().split("Expand [[")[1].split("]]")[0]
    assert expand.count("], [") + 1 == 3  # first values, second values, totals


def test_long_texts_are_grouped_by_digest(spark):
    long = ["x" * 65 + end for end in ("a", "b", "b")]
    df = spark.createDataFrame([(v,) for v in [*long, "x" * 64, "", None]], "v string")
    counts = {r["key"][0]: r["count"] for r in A.frequencies(df, [("v",)]).collect()}
    assert sorted(counts.values()) == [1, 1, 1, 2]
    assert max(map(len, counts)) == 65 and "x" * 64 in counts and "" in counts
