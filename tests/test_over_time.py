"""Trailing windows, states over time, replays, alerts and landed fields on small invented rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from assay.operators import anomaly
from assay.operators.replays import reconcile
from assay.operators.things import IDENTIFIERS, states_over_time
from assay.sources.landed_fields import landed_fields

START = dt.datetime(2026, 3, 2)


def test_a_repeat_begins_no_state_and_a_return_begins_anew(spark):
    rows = [("t1", 1, "a", "A"), ("t2", 2, "b", "A"), ("t3", 3, "c", "B"), ("t4", 4, "d", "A"), ("t4", 9, "e", "C"), ("t4", 9, "f", "A")]
    df = spark.createDataFrame(rows, "stamp string, ingested_at int, source_reference string, content string").withColumn("entity", F.lit("agreement"))
    for name in IDENTIFIERS:
        df = df.withColumn(name, F.lit(None if name == "account_id" else "1").cast("string"))
    found = states_over_time(df).select("valid_from", "valid_to", "source_reference").orderBy("valid_from").collect()
    assert [tuple(r) for r in found] == [("t1", "t3", "a"), ("t3", "t4", "c"), ("t4", None, "f")]


def test_replays_compare_with_the_last_landing_before_them(spark):
    schema = "source_file string, ingested_at int, transactionId string, payload struct<m:map<string,int>,l:array<int>,t:string>"
    landed = spark.createDataFrame([("o1", 1, "x", ({"a": 1, "b": 2}, [1, 2], "")), ("o2", 3, "x", None), ("o3", 3, "y", ({}, None, "t"))], schema)
    replays = spark.createDataFrame([
        ("same", 2, "x", ({"b": 2, "a": 1}, [1, 2], "")), ("list", 1, "x", ({"a": 1, "b": 2}, [2, 1], None)), ("early", 0, "x", None),
        ("lost", 4, "y", None), ("nulls", 4, "x", None), ("found", 4, "x", (None, None, "t")), ("no key", 4, None, None)], schema)
    rows = {r["source_reference"]: (r["original"], r["outcome"], r["changed"]) for r in reconcile(replays, landed).collect()}
    assert rows == {"same": ("o1", "same", []), "list": ("o1", "changed", ["l", "t"]), "early": (None, "new", None),
                    "lost": ("o3", "lost", ["m", "t"]), "nulls": ("o2", "same", []), "found": ("o2", "changed", ["t"]), "no key": (None, "new", None)}


def test_only_the_newest_run_raises_an_alert(spark):
    def point(feed, date, value, name="Size"):
        return {"feed": feed} if feed else None, "Dataset", "*", name, date, float(value)

    rows = [point("old", 1, 1), point("old", 2, 9), point("old", 3, 9), point("new", 1, 1), point("new", 2, 9), point("new", 2, 1, "Other"),
            point("later", 1, 1), point("later", 2, 9), point("later", 3, 1, "Other"), point(None, 1, 1), point(None, 2, 5)]
    points = spark.createDataFrame(rows, "tags map<string,string>, entity string, instance string, name string, dataset_date long, value double")
    status, history = anomaly.feed_alerts(points)
    assert {(r["tags"] or {}).get("feed"): r["status"] for r in status.collect()} == {
        "old": "Success", "new": "Warning", "later": "Success", None: "Warning"}
    assert sorted(((r["tags"] or {}).get("feed") or "", r["dataset_date"], r["is_trigger"]) for r in history.collect()) == [
        ("", 1, False), ("", 2, True), ("new", 1, False), ("new", 2, True)]


def test_landed_fields_know_what_is_declared(spark):
    record = {"known": {"text": {"deep": [1]}, "map": {"any": None}, "list": [{"in": True, "out": 1.5}], "extra": []}, "Known": "x"}
    bodies = [json.dumps(record, indent=2), json.dumps([{"known": None}, 5, {"known": "t"}]), '{"known": 1', "", "[]", '{"a": 1}\r\n{"a": "b"}']
    raw = spark.createDataFrame([(b, START + dt.timedelta(days=i)) for i, b in enumerate(bodies)], "body string, modified_at timestamp")
    declared = spark.createDataFrame([], "known struct<text:string,map:map<string,int>,list:array<struct<in:boolean>>>").schema
    rows = {r["path"]: r for r in landed_fields(raw.repartition(3), declared).collect()}
    assert {p for p, r in rows.items() if not r["declared"]} == {"Known", "a", "known.extra", "known.list[].out"}
    assert {p for p, r in rows.items() if r["declared"]} == {
        "known", "known.text", "known.text.deep", "known.text.deep[]", "known.map", "known.map.any", "known.list", "known.list[]", "known.list[].in"}
    assert (rows["known"]["records"], rows["known"]["types"]) == (3, ["null", "object", "string"])
    assert (rows["a"]["records"], rows["a"]["types"]) == (2, ["number", "string"])
    assert rows["known"]["last_landed"] - rows["known"]["first_landed"] == dt.timedelta(days=1)
