"""Repeated landings and landing delays against brute-force values on invented rows."""

from __future__ import annotations

import datetime as dt

import pytest

from assay.plans.landing_quality import delays, duplicates

SCHEMA = "source_file string, ingested_at timestamp, transactionId string, payload struct<a:string," \
         "sysAudit:struct<sysTxDateStamp:string>>"
T0 = dt.datetime(2026, 3, 2, 10, 0, 0)

# Invented landings: t1 twice with equal payloads, t2 three times with one differing copy, t3 once.
ROWS = [
    ("f1", T0, "t1", ("x", ("2026-03-02T09:00:00.000+0000",))),
    ("f2", T0 + dt.timedelta(days=2), "t1", ("x", ("2026-03-02T09:00:00.000+0000",))),
    ("f3", T0, "t2", ("y", ("2026-03-02T10:00:00.000Z",))),
    ("f4", T0, "t2", ("z", None)),
    ("f5", T0, "t2", None),
    ("f6", T0, "t3", ("q", ("2026-02-27T10:00:00.000+0000",))),
    ("f7", T0, None, None),
]


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_duplicates(landed):
    got = {r["transactionId"]: (r["copies"], r["distinct_payloads"]) for r in duplicates(landed).collect()}
    assert got == {"t1": (2, 1), "t2": (3, 2)}


def test_delays(landed):
    got = {r["day"]: r for r in delays(landed).collect()}
    first = got[dt.date(2026, 3, 2)]
    assert first["records"] == 6 and first["stamped"] == 2
    assert first["max_delay_seconds"] == pytest.approx(3 * 86400)
    assert first["late_records"] == 1
    later = got[dt.date(2026, 3, 4)]
    assert later["late_records"] == 1 and later["max_delay_seconds"] == pytest.approx(2 * 86400 + 3600)
