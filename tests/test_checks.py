"""Check forms: a pass, a fail and an exact bound for each assertion shape."""

from __future__ import annotations

import pytest

from assay.operators import checks as C

ROWS = [("a", "1", "2", "HKD"), ("b", "2", "1", "SGD"), ("c", None, "5", "hkd"), ("d", "-4", None, None)]
SCHEMA = "id string, x string, y string, ccy string"


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _status(table, constraints):
    return {r["constraint"]: (r["value"], r["status"]) for r in C.evaluate(table, constraints).collect()}


def test_bands_exclude_both_ends(table):
    got = _status(table, [C.has_completeness("x", 0.5, 1), C.has_completeness("x", 0.75, 1),
                          C.has_completeness("x", 0.5, 0.75), C.has_completeness("id", 0, 1)])
    assert got["hasCompleteness(x,0.5,1)"] == (0.75, "Success")
    assert got["hasCompleteness(x,0.75,1)"][1] == "Failure"
    assert got["hasCompleteness(x,0.5,0.75)"][1] == "Failure"
    assert got["hasCompleteness(id,0,1)"] == (1.0, "Failure")


def test_size_and_equality_assertions(table):
    got = _status(table, [C.has_size(4), C.has_size(5, max_value=1), C.is_complete("id"), C.is_unique("id"),
                          C.is_primary_key("ccy")])
    assert got["hasSize(4)"] == (4.0, "Success")
    assert got["hasSize(5)"][1] == "Failure"
    assert got["isComplete(id)"][1] == "Success" and got["isUnique(id)"][1] == "Success"
    assert got["isPrimaryKey(ccy)"] == (1.0, "Success")


def test_sign_comparison_and_containment(table):
    got = _status(table, [C.is_non_negative("x", 0.7, 1.1), C.is_positive("x", 0.8, 1.1),
                          C.is_less_than("x", "y", 0.4, 0.6), C.is_contained_in("ccy", ["HKD", "SGD"]),
                          C.is_contained_in("ccy", ["HKD", "SGD"], 0.7, 0.8),
                          C.is_contained_in_range("x", -4, 2, True, True),
                          C.is_contained_in_range("x", -4, 2, False, True)])
    assert got["isNonNegative(x,0.7,1.1)"] == (0.75, "Success")
    assert got["isPositive(x,0.8,1.1)"] == (0.75, "Failure")
    assert got["isLessThan(x,y,0.4,0.6)"] == (0.25, "Failure")
    assert got["isContainedIn(ccy,[HKD,SGD])"] == (0.75, "Failure")
    assert got["isContainedIn(ccy,[HKD,SGD],0.7,0.8)"][1] == "Success"
    assert got["isContainedIn(x,-4,2,true,true)"] == (1.0, "Success")
    assert got["isContainedIn(x,-4,2,false,true)"] == (0.75, "Failure")


def test_data_type_shares(table):
    got = _status(table, [C.has_data_type("x", "Integral", 0.9, 1.1), C.has_data_type("ccy", "Null", 0.25, 0.3),
                          C.has_data_type("y", "Numeric", 0.99, 1.01)])
    assert got["hasDataType(x,Integral,0.9,1.1)"] == (1.0, "Success")
    assert got["hasDataType(ccy,Null,0.25,0.3)"] == (0.25, "Failure")
    assert got["hasDataType(y,Numeric,0.99,1.01)"] == (1.0, "Success")


def test_report_is_emitted_whole_only_on_failure(table):
    passing = C.failure_report(C.verification_report(table, [C.has_size(1)], "g")).collect()
    assert passing == []
    failing = C.failure_report(C.verification_report(table, [C.has_size(1), C.is_complete("x")], "g")).collect()
    assert {r["constraint"] for r in failing} == {"hasSize(1)", "isComplete(x)"}
    assert {r["check_status"] for r in failing} == {"Error"}
    assert [r["constraint_message"] is None for r in failing] == [True, False]


def test_nan_metric_fails(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,)], "v double")
    got = _status(df, [C.has_mean("v", 0, None), C.has_max("v", None, 10)])
    assert got["hasMean(v,0)"][1] == "Failure" and got["hasMax(v,10)"][1] == "Failure"
