"""Property tests: metrics on random small tables equal plain-Python brute force."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from assay.operators import analyzers as A

values = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "a ", "A", ""]))
tables = st.lists(st.tuples(values, values), min_size=0, max_size=25)


def _brute(rows):
    present = [k for k, _ in rows if k is not None]
    f = Counter(present)
    m = len(present)
    out = {"CountDistinct(k)": float(len(f)),
           "Distinctness(k)": len(f) / m if m else None,
           "Uniqueness(k)": sum(1 for v in f.values() if v == 1) / m if m else None,
           "Entropy(k)": -sum(v / m * math.log(v / m) for v in f.values()) if m else None}
    kept = [(a, b) for a, b in rows if a is not None or b is not None]
    n = len(kept)
    if n:
        fa, fb, fab = Counter(a for a, _ in kept), Counter(b for _, b in kept), Counter(kept)
        out["MutualInformation(k,g)"] = sum(c / n * math.log(c * n / (fa[a] * fb[b])) for (a, b), c in fab.items()
                                            if a is not None and b is not None)
    else:
        out["MutualInformation(k,g)"] = None
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_frequency_and_information_metrics(spark, rows):
    df = spark.createDataFrame(rows, "k string, g string")
    analyzers = [A.single("CountDistinct", "k"), A.single("Distinctness", "k"), A.single("Uniqueness", "k"),
                 A.single("Entropy", "k"), A.multi("MutualInformation", ("k", "g"))]
    got = {r["metric_key"]: r["value"] for r in A.run_analysis(df, analyzers).collect()}
    for key, want in _brute(rows).items():
        value = got.get(key)
        if want is None:
            assert value is None or (key.startswith("CountDistinct") and value == 0), key
        else:
            assert value is not None and math.isclose(value, want, rel_tol=1e-9, abs_tol=1e-12), (key, value, want)
