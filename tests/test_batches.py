"""Saved batch states, cut-off files, stopped streams and result tables, on invented landed records."""

from __future__ import annotations

import json
import random

import pytest

from assay.operators import analyzers as A
from assay.plans.backfill import backfill
from assay.sources.files import reset_table

METRICS = [A.Size(), A.Completeness("t"), A.single("MinLength", "t"), A.single("MaxLength", "t"), A.single("Minimum", "n"), A.single("Maximum", "n"),
           A.single("Mean", "n"), A.single("Sum", "n"), A.single("StandardDeviation", "n"), A.multi("Correlation", ["n", "m"]),
           A.single("ApproxCountDistinct", "t"), A.single("Uniqueness", "t"), A.single("Entropy", "t"), A.multi("MutualInformation", ["t", "n"])]


def land(folder, start, stop):
    """Made-up records, every fifth cut off mid-way."""
    folder.mkdir(exist_ok=True)
    for i in range(start, stop):
        text = json.dumps({"address": "a", "transactionId": f"t{i}", "telemetry": "{}", "ingested_at": f"2026-03-0{1 + i % 3}T00:00:00Z"})
        (folder / f"r{i:03}.json").write_text(text[:-20] if i % 5 == 4 else text)


def test_backfill_replaces_its_tables(spark, tmp_path):
    landing = tmp_path / "landing"
    land(landing, 0, 10)
    backfill(spark, str(landing), str(tmp_path / "one"), "test_backfill")
    land(landing, 10, 15)
    rows = backfill(spark, str(landing), str(tmp_path / "two"), "test_backfill").collect()
    assert sum(r["value"] for r in rows if r["rule"] == "Size") == 12
    assert len({(r["batchID"], r["kind"], r["rule"]) for r in rows}) == len(rows) == 3 * 7
    assert spark.read.parquet(str(tmp_path / "one" / "checks")).count() == 9
    assert spark.read.parquet(str(tmp_path / "two" / "quarantine")).count() == 3


def test_a_table_that_owns_its_files_is_not_dropped(spark, tmp_path):
    spark.range(1).createOrReplaceTempView("someone_elses")
    with pytest.raises(ValueError, match="not dropped"):
        reset_table(spark, "someone_elses", "x int", str(tmp_path / "x"))
