"""Job spec expansion, validation and binding, on invented specs."""

from __future__ import annotations

import json

import pytest

from assay.plans import spec as S

SPEC_SCHEMA = ("spec_id bigint, spec_name string, Rules struct<Analysers:array<struct<function:string,"
               "columnName:string,condition:string>>,Checks:array<struct<checkName:string,function:string,"
               "columnName:string,params:string,multipleColumns:string>>>, Source struct<Path:string,Format:string>, "
               "Destination struct<Path:string,Format:string,Mode:string>")


@pytest.fixture(scope="module")
def specs(spark):
    analysers = [("Size", None, None), ("completeness", "a", None), ("Completeness", "zz", None),
                 ("ApproxQuantile", "n", "1.5"), ("MutualInformation", '["a", "n"]', None),
                 ("Compliance", "any label", "n > 0"), None]
    checks = [("c1", "hasSize", None, '{"minValue": "10"}', None),
              ("c2", "isContainedIn", "a", None, '["HKD", "NOT A COLUMN"]'),
              ("c3", "hasMin", "n", '{"minValue": "abc", "maxValue": "5"}', None),
              ("c4", "hasApproxQuantile", "n", '{"minValue": "0", "maxValue": "5", "doubleValue": "0.5"}', None),
              ("c5", "isLessThan", None, '{"minValue": "0", "maxValue": "1"}', '["a", "missing"]')]
    return spark.createDataFrame([
        (1, "ok", (analysers, checks), ("/in", "json"), ("/out", "parquet", "Overwrite")),
        (2, "no source", ([("Size", None, None)], []), (None, "json"), ("/out2", "parquet", "append")),
        (3, "empty", (None, []), ("/in", "json"), ("/out3", "parquet", "append")),
    ], SPEC_SCHEMA)


def test_explode_keeps_positions_and_skips_null_elements(specs):
    rows = S.explode_rules(specs).collect()
    analysers = sorted(r["position"] for r in rows if r["spec_id"] == 1 and r["kind"] == "analyser")
    assert analysers == [0, 1, 2, 3, 4, 5]
    assert len([r for r in rows if r["spec_id"] == 3]) == 0
    assert {r["destination_mode"] for r in rows if r["spec_id"] == 1} == {"Overwrite"}


def test_validation_reasons(spark, specs):
    schema = spark.createDataFrame([], "a string, n string, s struct<x:string>").schema
    got = {(r["spec_id"], r["kind"], r["position"]): r["reason"]
           for r in S.validate_rules(S.explode_rules(specs), schema).collect()}
    assert got[(1, "analyser", 0)] is None
    assert got[(1, "analyser", 1)] == "unknown function"
    assert got[(1, "analyser", 2)] == "missing column"
    assert got[(1, "analyser", 3)] == "bad parameter"
    assert got[(1, "analyser", 4)] is None and got[(1, "analyser", 5)] is None
    assert got[(1, "check", 1)] is None
    assert got[(1, "check", 2)] == "bad parameter"
    assert got[(1, "check", 3)] is None
    assert got[(1, "check", 4)] == "missing column"
    assert got[(2, "analyser", 0)] == "no source"


def test_rules_bind_to_metrics_and_checks():
    c = S.constraint_from_rule("isContainedIn", "ccy", json.dumps({"minValue": "0.5", "maxValue": "1"}),
                               '["HKD", "SGD"]')
    assert c.assertion == "band" and c.metric.values == ("HKD", "SGD")
    q = S.constraint_from_rule("hasApproxQuantile", "n", '{"minValue": "0", "maxValue": "5", "doubleValue": "0.9"}',
                               None)
    assert q.metric.quantile == 0.9
    a = S.analyzer_from_rule("MutualInformation", '["a", "b"]', None)
    assert a.columns == ("a", "b")


def test_run_spec_file_end_to_end(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Two invented landed records, one without an address.
    (landing / "r1.json").write_text('{"address": "a1", "transactionId": "t1", "telemetry": {"k": "v"}}')
    (landing / "r2.json").write_text('{\n "transactionId": "t2"\n}')
    spec_file = tmp_path / "spec.json"
    spec_file.write_text(json.dumps([{
        "spec_id": 7, "spec_name": "demo",
        "Rules": {"Analysers": [{"function": "Size"}, {"function": "Completeness", "columnName": "address"}],
                  "Checks": [{"checkName": "size", "function": "hasSize", "params": {"minValue": "1"}},
                             {"checkName": "complete", "function": "isComplete", "columnName": "address"}]},
        "Source": {"Path": str(landing), "Format": "json"},
        "Destination": {"Path": "/out/demo", "Format": "parquet", "Mode": "Overwrite"}}]))
    out = tmp_path / "out"
    rows = {(r["kind"], r["name"]): (r["value"], r["status"]) for r in
            S.run_spec_file(spark, str(spec_file), str(out), str(tmp_path / "history")).collect()}
    assert rows[("metric", "Size")][0] == 2.0
    assert rows[("metric", "Completeness")][0] == 0.5
    assert rows[("check", "hasSize(1)")][1] == "Success"
    assert rows[("check", "isComplete(address)")][1] == "Failure"
    assert spark.read.parquet(str(out / "out/demo/checks")).count() == 2
    assert spark.read.parquet(str(out / "profiles")).where("column = 'address'").first()["completeness"] == 0.5


BAD_RULES = [
    ("analyser", ("PatternMatch", "a", "("), "pattern"),
    ("analyser", ("Compliance", "label", "a > ("), "syntax"),
    ("analyser", ("Compliance", "label", "no_such_column = 1"), "no_such_column"),
    ("analyser", ("Compliance", "label", "raise_error('never') IS NULL"), "never"),
    ("analyser", ("Correlation", "n", None), "two columns"),
    ("analyser", ("MutualInformation", '["a", "n", "a"]', None), "two columns"),
    ("analyser", ("Mean", '["a", "n"]', None), "one column"),
    ("analyser", ("Completeness", None, None), "no column"),
    ("analyser", ("noSuchMetric", "a", None), "unknown function"),
    ("check", ("c", "hasPattern", "a", '{"pattern": "[", "minValue": "0"}', None), "pattern"),
    ("check", ("c", "isLessThan", "a", "{}", None), "two columns"),
    ("check", ("c", "hasMin", "gone", "{}", None), "missing column"),
]


def test_a_bad_rule_is_reported_and_stops_no_other_spec(spark, tmp_path):
    good = ([("Size", None, None), ("Completeness", "a", None)],
            [("c", "isContainedIn", "n", '{"lowerBound": "2"}', None), ("c", "isContainedIn", "n", '{"upperBound": "3"}', None)])
    place = (("/in", "json"), ("/out", "parquet", "append"))
    specs = [(0, "good", good, *place), (99, "no source", ([("Size", None, None)], []), (None, "json"), place[1])]
    for i, (kind, rule, _) in enumerate(BAD_RULES, 1):
        specs.append((i, "bad", ([rule], []) if kind == "analyser" else ([("Size", None, None)], [rule]), *place))
    source = spark.createDataFrame([("x", 1), (None, 3), ("y", None)], "a string, n int")
    rows = S.run_specs(spark, spark.createDataFrame(specs, SPEC_SCHEMA), lambda path, fmt: source, str(tmp_path / "out"),
                       str(tmp_path / "history")).collect()
    assert sorted((r["name"], r["value"], r["status"]) for r in rows if r["spec_id"] == 0) == [
        ("Completeness", 2 / 3, None), ("Size", 3.0, None),
        ("isContainedIn(n,2,None,true,true)", 2 / 3, "Failure"), ("isContainedIn(n,None,3,true,true)", 1.0, "Success")]
    rejected = {r["spec_id"]: r["status"] for r in rows if (r["status"] or "").startswith("Rejected")}
    assert rejected.pop(99) == "Rejected: no source"
    assert sorted(rejected) == list(range(1, len(BAD_RULES) + 1))
    for i, (_, rule, reason) in enumerate(BAD_RULES, 1):
        assert reason.lower() in rejected[i].lower(), (rule, rejected[i])
