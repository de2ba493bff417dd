"""Landing folders read as one batch, result tables and lenient sessions."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException

from assay.plans.landing import batch_landing_checks
from assay.session import lenient_session
from assay.sources.files import start_table


def test_batch_checks_fill_a_new_result_table(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(3):  # invented records
        (landing / f"{i}.json").write_text(json.dumps({"address": f"a{i}", "transactionId": str(i), "telemetry": "t"}))
    rows = batch_landing_checks(spark, str(landing), str(tmp_path / "results")).collect()
    assert {r["constraint"]: (r["value"], r["status"], r["batchID"]) for r in rows}["isComplete(telemetry)"] == (
        1.0, "Success", 0)


def test_a_started_table_is_empty_and_never_wiped(spark, tmp_path):
    path = start_table(spark.range(3), str(tmp_path / "table"))
    assert spark.read.parquet(path).columns == ["id", "batchID"] and spark.read.parquet(path).count() == 0
    with pytest.raises(AnalysisException):
        start_table(spark.range(3), path)


def test_lenient_session_leaves_the_first_one_alone(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    other = lenient_session(spark)
    assert other.sql("SELECT CAST('x' AS INT) AS v").first()["v"] is None
    assert spark.conf.get("spark.sql.ansi.enabled") == before
    assert other.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
