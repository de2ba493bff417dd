"""Violations, current states, orphans, drift and suggestions on small invented rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assay.operators import checks as C
from assay.operators import things as T
from assay.operators.drift import weekly_drift
from assay.operators.suggest import suggest_checks
from assay.operators.violations import record_violations
from assay.plans import stewardship
from assay.sources.tables import envelopes

RECORDS = ("source_file string, ingested_at timestamp, payload struct<objectClass:string,agreementNumber:string,"
           "agreementComponentId:string,coverageId:string,accountId:string,accountName:string,sysAudit:struct<sysTxDateStamp:string>>")


def test_violating_records_account_for_what_each_check_lacks(spark, data_root):
    table = envelopes(spark, f"{data_root}/odd").cache()
    broken = Counter(x for r in stewardship.record_violations(spark, f"{data_root}/odd").collect() for x in r["broken"])
    values = {r["constraint"]: r["value"] for r in C.evaluate(table, stewardship.REPAIR_CHECKS).collect()}
    counted = {"isUnique(transactionId)": table.where("transactionId is not null").count()}
    total = table.count()
    assert set(broken) == set(values)
    for label, value in values.items():
        assert broken[label] / counted.get(label, total) == pytest.approx(1 - value)


def test_violations_of_predicates_types_and_tuples(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("b", 1, "x"), ("c", None, "7"), ("d", 4, None)], "id string, n int, t string")
    checks = [C.has_uniqueness(("n", "t"), 0, 2, label="pair"), C.has_data_type("t", "Integral", 0, 2, label="type"),
              C.is_less_than("n", "n", 0, 2, label="less")]
    found = {r["source_reference"]: r["broken"] for r in record_violations(df, checks, F.col("id")).collect()}
    assert found == {"a": ["pair", "type", "less"], "b": ["pair", "type", "less"], "c": ["less"], "d": ["less"]}
    with pytest.raises(ValueError, match="single records"):
        record_violations(df, [C.has_size(1)], F.col("id"))


def test_current_state_is_the_same_for_any_arrival_order(spark, data_root):
    records = T.identified(envelopes(spark, f"{data_root}/odd"))
    whole = T.newest(T.landings(records))
    states = None
    for part in range(3):
        batch = T.newest(T.landings(records.where(F.pmod(F.xxhash64("source_reference"), F.lit(3)) == 2 - part)))
        states = batch if states is None else T.newest(states.unionByName(batch))
    assert states.exceptAll(whole).isEmpty() and whole.exceptAll(states).isEmpty()
    assert whole.agg(F.sum("landings")).first()[0] + records.where("not named").count() == records.count()


def test_only_the_direct_parent_counts(spark):
    def row(name, kind, *keys):
        classes = {"g": "ins.core.models.Agreement", "c": "ins.core.models.AgreementComponent", "v": "ins.core.models.Coverage",
                   "a": "ins.core.models.HoldingAccount"}
        number, component, coverage, account = (*keys, None, None, None)[:4]
        return name, None, (classes[kind], number, component, coverage, account, "X" if kind == "a" else None, None)

    rows = [row("g1", "g", "1"), row("c1", "c", "1", "01"), row("c1 again", "c", "1", "01"), row("v1", "v", "1", "01", "001"),
            row("lost component", "c", "2", "01"), row("lost coverage", "v", "1", "02", "001"), row("no component", "v", "1", None, "001"),
            row("a1", "a", "1", "01", "001", "x"), row("a2", "a", "1", "01", None, "x"), row("a3", "a", "1", None, None, "x"),
            row("lost account", "a", "1", "01", "009", "x"), row("half a key", "a", "1", None, "001", "x"), row("quarantined", "g", None)]
    found = {r["source_reference"]: r["parent"] for r in T.orphans(T.identified(spark.createDataFrame(rows, RECORDS))).collect()}
    assert found == {"lost component": "agreement", "lost coverage": "agreement_component", "no component": "agreement_component",
                     "lost account": "coverage", "half a key": "coverage"}


def test_equal_weeks_do_not_drift(spark):
    days = {"2026-03-02": "aab", "2026-03-08": "b", "2026-03-09": "abab", "2026-03-30": "ccc", "2026-04-06": [None]}
    df = spark.createDataFrame([(f"{day} 23:59:59", v) for day, values in days.items() for v in values], "t string, v string")
    rows = weekly_drift(df.withColumn("t", F.col("t").cast("timestamp")), ("v", "t"), landed="t").where("field = 'v'").collect()
    assert [(str(r["week"]), r["records"], r["distance"]) for r in sorted(rows, key=lambda r: r["week"])] == [
        ("2026-03-02", 4, None), ("2026-03-09", 4, 0.0), ("2026-03-30", 3, 1.0), ("2026-04-06", 1, 1.0)]


def test_suggestions_hold_and_none_is_missing(spark):
    rng = random.Random(4)
    rows = [(f"id{i}", str(i % 20 - 3), rng.choice(["true", "false"]), str(i % 21), None, f" {i}.5" if i % 2 else None, rng.choice(["", "HKD", "hkd"]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id string, code string, flag string, many string, none string, amount string, text string")
    found = {(r["column"], r["function"]): r["arguments"] for r in suggest_checks(df).collect()}
    expected = {}
    for i, name in enumerate(df.columns):
        values = [r[i] for r in rows if r[i] is not None]
        counts = Counter(values)
        if not values:
            continue
        if len(values) == len(rows):
            expected[name, "isComplete"] = None
        if len(counts) == len(values):
            expected[name, "isUnique"] = None
        elif len(counts) <= 20:
            expected[name, "isContainedIn"] = sorted(counts)
    expected |= {("code", "hasDataType"): ["Integral"], ("many", "hasDataType"): ["Integral"], ("flag", "hasDataType"): ["Boolean"],
                 ("many", "isNonNegative"): None, ("amount", "isNonNegative"): None}
    assert found == expected
    assert suggest_checks(df.limit(0)).count() == 0
