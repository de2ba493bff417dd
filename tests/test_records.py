"""Normalisation, routing and child-record explodes on invented ledger records."""

from __future__ import annotations

import json

import pytest
from assay.operators import records as R


def _payload(cls, agreement, account=None, balance=None, issue=None, statuses=None, params=None, pending=None,
             audit=None):
    return {"objectClass": cls, "agreementNumber": agreement, "accountName": account, "balance": balance,
            "issueDate": issue, "coverageStatuses": statuses, "underwritingParameters": params,
            "pendingTransactions": [{"amount": a, "date": d, "type": t} for a, d, t in pending] if pending else None,
            "sysAudit": {"objectClass": audit[0], "sysTxDateStamp": audit[1]} if audit else None}


# Invented records: one per routing outcome, plus a null payload and odd spellings.
RECORDS = [
    ("f1.json", _payload("ins.core.models.Agreement", "0000000a", issue="2026-03-02T10:00:00.123+0000",
                         audit=("audit", "2026-03-02T10:00:00.123Z"))),
    ("f2.json", _payload("ins.tech.model.Coverage", "0000000b", issue="2026-03-02", statuses=["ACTIVE"],
                         params={"Age": "40"})),
    ("f3.json", _payload("ins.core.models.HoldingAccount", "0000000c", "PX_ACT_FUND",
                         '{"allocation":0.5,"units":"1.25"}',
                         pending=[("1.5", "2026-03-02T10:00:00.000+0800", "BUY"), ("x", "bad", "SELL")])),
    ("f4.json", _payload("ins.core.models.HoldingAccount", "0000000d", "PX_ACT_PAIDTODATE",
                         "2027-01-14T10:29:52Z[UTC]")),
    ("f5.json", _payload("ins.core.models.HoldingAccount", "0000000e", "PX_ACT_PREMIUM", " 0E-19 ")),
    ("f6.json", _payload("ins.core.models.HoldingAccount", "0000000f", None, "1")),
    ("f7.json", _payload("ins.core.models.holdingaccount", None)),
    ("f8.json", None),
]


def test_compact_telemetry(spark):
    # Invented header texts; the second is cut off mid-text.
    df = spark.createDataFrame([("a", '{ "k" : "v w",\n "n": 1.50 }'), ("b", '{"k": "v'), ("c", None),
                                ("d", '{"k":"v w","n":1.50}')], "source_file string, telemetry string")
    got = {r["source_file"]: r for r in R.compact_telemetry(df).collect()}
    assert got["a"]["telemetry_compact"] == '{"k":"v w","n":1.50}' == got["d"]["telemetry_compact"]
    assert got["a"]["valid"] and got["b"]["valid"] is False and got["c"]["valid"] is None
    assert got["a"]["length_after"] == 20 and got["b"]["telemetry_compact"] is None


def test_landed_files_batch_read_and_generic_explode(spark, tmp_path):
    from assay.sources.files import read_landed

    folder = tmp_path / "landed"
    folder.mkdir()
    # Invented landing files: one pretty-printed envelope and one array of two.
    (folder / "a.json").write_text('{\n  "address": "a1",\n  "payload": {"objectClass": "x",'
                                    ' "basePremiumModifiers": [{"premiumModifierName": "m1"}, '
                                    '{"premiumModifierName": "m2"}]}\n}\n')
    (folder / "b.json").write_text('[{"address": "b1"}, {"address": "b2"}]')
    df = read_landed(spark, str(folder))
    assert sorted(r["address"] for r in df.collect()) == ["a1", "b1", "b2"]
    mods = R.explode_records(df.select("source_file", "payload.*"), "basePremiumModifiers", keep=("source_file",))
    assert sorted(r["premiumModifierName"] for r in mods.collect()) == ["m1", "m2"]


def test_landed_files_in_other_formats(spark, tmp_path):
    from assay.sources.files import read_landed

    rows = spark.createDataFrame([("a1", "t1"), ("a2", None)], "address string, telemetry string")
    for fmt in ("parquet", "orc", "csv"):
        folder = str(tmp_path / fmt)
        writer = rows.coalesce(1).write.format(fmt)
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.save(folder)
        options = {"header": "true"} if fmt == "csv" else None
        got = read_landed(spark, folder, fmt, "address string, telemetry string", options).collect()
        assert sorted(r["address"] for r in got) == ["a1", "a2"], fmt
        assert all(r["source_file"].startswith("part-") for r in got), fmt


def test_compact_telemetry_needs_exactly_one_object(spark):
    # Invented header texts: trailing text, two objects and a quoted brace are made up for the test.
    texts = ['{"a": 1} trailing', '{"a":1}{"b":2}', '{"a":1}"s"', '[1]', ' {"a": [1, {"b": "}"}]} ', '{}']
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "source_file string, telemetry string")
    got = {r["source_file"]: r["valid"] for r in R.compact_telemetry(df).collect()}
    assert [got[str(i)] for i in range(len(texts))] == [False, False, False, False, True, True]
