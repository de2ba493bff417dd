"""Robust estimates against a search of all subsets, and verdicts on groups of every size."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from assay.llm import outliers


def smallest_determinant(points, floors, size, scale):
    """The estimate of the subset with the smallest determinant, by trying all of them."""
    best = None
    for chosen in combinations(range(len(points)), size):
        own = points[list(chosen)]
        spread = scale * np.cov(own.T, bias=True) + np.diag(np.square(floors))
        if best is None or np.linalg.det(spread) < best[0]:
            best = np.linalg.det(spread), own.mean(axis=0)
    return best


def test_estimates_reach_the_smallest_determinant(spark):
    rng = np.random.default_rng(7)
    groups, rows = {}, []
    for name, far in (("near", 0.0), ("junk", 30.0), ("line", 8.0)):
        points = rng.normal(size=(12, 2))
        points[:3] = points[:3] * 0.1 + far
        groups[name] = points
        rows += [(name, *map(float, p)) for p in points]
    floors = [0.05, 0.05]
    found = {r["kin"]: r for r in outliers.robust_estimates(spark.createDataFrame(rows, "kin string, x double, y double"),
                                                            {"x": floors[0], "y": floors[1]}).collect()}
    scale = outliers.CORE / outliers.chi_square_below(outliers.chi_square_quantile(outliers.CORE, 2), 4)
    for name, points in groups.items():
        determinant, centre = smallest_determinant(points, floors, 9, scale)
        assert found[name]["determinant"] <= 1.3 * determinant
        if name != "near":
            assert np.abs(np.array(found[name]["centre"]) - centre).max() < 0.5


def test_group_names_are_joined_once_and_repeated_rows_count(spark, monkeypatch):
    """Names of any form, equal rows, and rows without a group, which have no estimate."""
    tables, write = [], outliers.written
    monkeypatch.setattr(outliers, "written", lambda df, job: tables.append(df.columns) or write(df, job))
    rows = [(name, float(i % 3), float(i % 2)) for name in ("", "a", None) for i in range(6)] + [("one", 5.0, 7.0)] * 4
    found = {r["kin"]: r for r in outliers.robust_estimates(spark.createDataFrame(rows, "kin string, x double, y double"), {"x": 0.1, "y": 0.1}).collect()}
    assert set(found) == {"", "a", "one"}
    assert found[""]["centre"] == found["a"]["centre"] and found["one"]["centre"] == [5.0, 7.0]
    assert sum("kin" in columns for columns in tables) == 1  # all later steps go by numbers


def invented(rng, words, junk=False):
    mark = "#" if junk else ""
    return " ".join(rng.choice(["lorem", "ipsum", "dolor", "sit", "amet"]) + str(rng.randrange(100)) + mark for _ in range(words))


@pytest.mark.parametrize("size", [1, 5, 150, 400])
def test_groups_of_every_size_keep_prose_and_reject_junk(spark, size):
    """Made-up prose in one large source and one of the given size, each with a document full of symbols."""
    rng = random.Random(size)
    rows = [(i, invented(rng, 80), "en", "web" if i < 300 else "small") for i in range(300 + size)]
    rows += [(-1, invented(rng, 80, True), "en", "web"), (-2, invented(rng, 80, True), "en", "small"), (-3, "too short", "en", "web"), (-4, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in outliers.judged(docs).select("doc_id", "kept").collect()}
    assert [i for i, k in kept.items() if not k and i >= 0] == []
    assert not any(kept[i] for i in (-1, -2, -3, -4))
