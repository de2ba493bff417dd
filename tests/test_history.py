"""Metric history round trips and anomaly detection on invented runs."""

from __future__ import annotations

import math

import pytest

from assay.operators import analyzers as A
from assay.operators import anomaly as N

DAY = 86_400_000


def _points(spark, rows):
    return spark.createDataFrame(rows, "dataset_date bigint, tags map<string,string>, entity string, "
                                       "instance string, name string, value double")


def test_relative_rate_edge_cases(spark):
    t = {"k": "v"}
    rows = [(d * DAY, t, "Column", "c", "Sum", v) for d, v in enumerate([0.0, 0.0, 3.0, float("nan"), 1.0, 2.5])]
    got = sorted(N.judge_points(_points(spark, rows), limits={}, default_limit=2.0).collect(),
                 key=lambda r: r["dataset_date"])
    flags = [r["is_anomaly"] for r in got]
    assert flags == [False, False, True, False, False, True]
    assert got[0]["previous"] is None and got[2]["rate"] is None and got[4]["rate"] is None
    assert math.isclose(got[5]["rate"], 2.5)


def test_series_are_separated_by_tags(spark):
    rows = [(0, {"kind": "batch"}, "Dataset", "*", "Size", 10.0), (DAY, {"kind": "cumulative"}, "Dataset", "*",
                                                                      "Size", 100.0)]
    got = N.judge_points(_points(spark, rows)).collect()
    assert all(r["previous"] is None for r in got)


def test_check_against_history_warns_on_growth(spark, tmp_path):
    path = str(tmp_path / "watched")
    small = spark.createDataFrame([("1",), ("2",)], "v string")
    big = spark.createDataFrame([(str(i),) for i in range(20)], "v string")
    watched = [A.Size(), A.single("Sum", "v")]
    status, _ = N.check_against_history(small, watched, path, 0, {"feed": "x"})
    assert status == "Success"
    status, judged = N.check_against_history(big, watched, path, DAY, {"feed": "x"})
    assert status == "Warning"
    assert {r["name"] for r in judged.where("is_anomaly").collect()} == {"Size", "Sum"}
