"""Plan shape: shared scans, pruned reads, no Python evaluation in metric plans."""

from __future__ import annotations

from assay.operators import analyzers as A
from assay.plans import envelope_checks, envelope_metrics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_metrics_share_one_pruned_scan(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/envelopes.parquet")
    analyzers = [A.Size(), A.Completeness("telemetry"), A.single("Mean", "payload.balance"),
                 A.single("MaxLength", "transactionId"), A.PatternMatch("address", "^3f")]
    plan = _plan(A.scan_metrics(df, analyzers))
    assert plan.count("FileScan parquet") == 1
    assert "contextId" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_metric_and_check_plans_have_no_python(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (envelope_metrics.metric_uniqueness, envelope_metrics.metric_mutual_information,
                envelope_checks.check_statistic_bands, envelope_checks.check_pattern_family):
        plan = _plan(job(spark, folder))
        assert "EvalPython" not in plan, job.__name__


def test_frequency_metrics_pre_aggregate_before_the_shuffle(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/envelopes.parquet")
    plan = _plan(A.frequency_metrics(df, [A.single("Uniqueness", "contextId"), A.single("Entropy", "address")]))
    assert "partial_count" in plan
