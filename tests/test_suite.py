"""The analysis suite: stamped successful metrics, appended to a metrics table per run."""

from __future__ import annotations

from assay.plans.envelope_metrics import suite_analysis


def test_runs_append_and_return_their_own_rows(spark, data_root, tmp_path):
    path = str(tmp_path / "metrics")
    folder = f"{data_root}/sf0.001"
    first = suite_analysis(spark, folder, path).collect()
    second = suite_analysis(spark, folder, path).collect()
    assert {(r["entity"], r["instance"], r["name"]) for r in first} == {
        ("Dataset", "*", "Size"), ("Column", "telemetry", "Completeness"), ("Column", "transactionId", "MaxLength"),
        ("Multicolumn", "transactionId,address", "MutualInformation")}
    assert len({r["ts"] for r in first}) == 1 and len(second) == len(first)
    assert spark.read.parquet(path).count() == len(first) + len(second)
