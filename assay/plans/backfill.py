"""Rebuild the result tables of the shipped job from all landed files, one batch per landing day."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.functions.values import utc_date
from assay.operators.analyzers import Analyzer
from assay.operators.checks import Constraint
from assay.operators.state import StatePlan
from assay.plans.envelope_checks import SHIPPED_CHECKS
from assay.plans.envelope_metrics import shipped_metrics
from assay.sources.files import read_landed, reset_table
from assay.streaming.landing import CORRUPT, LANDED_ENVELOPE_SCHEMA

METRICS = "day date, rule string, value double"
CHECKS = "day date, rule string, value double, status string"


def rule_name(metric: Analyzer) -> str:
    """``Size``, or the metric with what it measures."""
    return metric.name if metric.instance == "*" else f"{metric.name}({metric.instance})"


def daily_results(landed: DataFrame, metrics: list[Analyzer], checks: list[Constraint]) -> DataFrame:
    """(batchID, day, kind, rule, value, status) for every metric that has a value and for every check.

    Batches are the UTC landing days that have rows, numbered from 0.  All
    days are measured together from one state each, so their number adds no
    passes over the rows, and a day with a large share of them is aggregated
    in every task before rows move.
    """
    plan = StatePlan([*metrics, *[c.metric for c in checks], Analyzer("Size")])
    day = utc_date(F.col("ingested_at"))
    values = plan.each(plan.scan_states(landed, day), plan.freq_states(landed, day), plan.pair_states(landed, day))
    keys = dict.fromkeys([m.key for m in metrics] + [c.metric.key for c in checks])
    column = {key: F.col(f"v{i}") for i, key in enumerate(keys)}
    # one row a day
    wide = values.groupBy(F.col("part").alias("day")).agg(*[
        F.max(F.when(F.col("metric_key") == key, F.col("value"))).alias(f"v{i}") for i, key in enumerate(keys)])
    wide = wide.withColumn("batchID", (F.row_number().over(Window.orderBy("day")) - 1).cast("long"))

    def row(kind: str, rule: str, value: Column, status: Column):
        return F.struct(F.lit(kind).alias("kind"), F.lit(rule).alias("rule"), value.alias("value"), status.alias("status"))

    rows = [row("metric", rule_name(m), column[m.key], F.lit(None).cast("string")) for m in metrics]
    rows += [row("check", c.label, column[c.metric.key], F.when(c.holds(column[c.metric.key]), "Success").otherwise("Failure")) for c in checks]
    return wide.select("batchID", "day", F.inline(F.array(*rows))).where("kind = 'check' or value is not null")


def backfill(spark: SparkSession, landing: str, root: str, table_prefix: str = "ledger_quality") -> DataFrame:
    """Drop the result tables, create them anew and fill them from every file of ``landing``.

    The tables ``<table_prefix>_metrics`` and ``<table_prefix>_checks`` have a
    ``batchID`` and lie under ``root``, a new folder for each run, so readers
    never see old and new rows together and a second run doubles nothing.
    Files that are cut off enter no value; ``root``/quarantine lists them.
    Returns both tables as (batchID, day, kind, rule, value, status).
    """
    landed = read_landed(spark, landing, schema=f"{LANDED_ENVELOPE_SCHEMA}, {CORRUPT} string",
                         options={"columnNameOfCorruptRecord": CORRUPT}).persist(StorageLevel.MEMORY_AND_DISK)
    results = daily_results(landed.where(f"{CORRUPT} is null"), shipped_metrics(riders=False), list(SHIPPED_CHECKS)).persist()
    try:
        landed.where(f"{CORRUPT} is not null").select("source_file", CORRUPT).write.parquet(f"{root}/quarantine")
        for kind, schema in (("metric", METRICS), ("check", CHECKS)):
            table = reset_table(spark, f"{table_prefix}_{kind}s", schema, f"{root}/{kind}s")
            results.where(F.col("kind") == kind).select(*spark.table(table).columns).write.insertInto(table)
    finally:
        results.unpersist()
        landed.unpersist()
    metrics = spark.table(f"{table_prefix}_metrics").select(
        "batchID", "day", F.lit("metric").alias("kind"), "rule", "value", F.lit(None).cast("string").alias("status"))
    checks = spark.table(f"{table_prefix}_checks").select("batchID", "day", F.lit("check").alias("kind"), "rule", "value", "status")
    return metrics.unionByName(checks)


# ------------------------------------------------------------- reference SQL

_DAY = "CAST(timezone('UTC', ingested_at) AS DATE)"
_BATCHES = f"(SELECT *, {_DAY} AS day, dense_rank() OVER (ORDER BY {_DAY}) - 1 AS b FROM envelopes)"

QUALITY_BACKFILL_SQL = (
    f"WITH e AS {_BATCHES}, d AS (SELECT b, day, CAST(count(*) AS DOUBLE) AS n, count(telemetry) / count(*) AS complete, "
    "CAST(max(length(transactionId)) AS DOUBLE) AS longest, count(DISTINCT telemetry) / nullif(count(telemetry), 0) AS distinctness "
    "FROM e GROUP BY b, day), m AS (SELECT b, CAST(count(*) AS DOUBLE) AS m FROM e WHERE transactionId IS NOT NULL OR address IS NOT NULL "
    "GROUP BY b), p AS (SELECT b, transactionId AS x, address AS y, count(*) AS f FROM e WHERE transactionId IS NOT NULL "
    "AND address IS NOT NULL GROUP BY ALL), px AS (SELECT b, transactionId AS x, count(*) AS f FROM e GROUP BY ALL), "
    "py AS (SELECT b, address AS y, count(*) AS f FROM e GROUP BY ALL), i AS (SELECT m.b, coalesce(sum(p.f / m.m * "
    "ln(p.f * m.m / (px.f * py.f))), 0) AS mi FROM m LEFT JOIN p ON p.b = m.b LEFT JOIN px ON px.b = p.b AND px.x = p.x "
    "LEFT JOIN py ON py.b = p.b AND py.y = p.y GROUP BY m.b) "
    "SELECT * FROM (SELECT b, day, 'metric', 'Size', n AS value, NULL FROM d UNION ALL "
    "SELECT b, day, 'metric', 'Completeness(telemetry)', complete, NULL FROM d UNION ALL "
    "SELECT b, day, 'metric', 'MaxLength(transactionId)', longest, NULL FROM d UNION ALL "
    "SELECT d.b, day, 'metric', 'MutualInformation(transactionId,address)', mi, NULL FROM d JOIN i ON i.b = d.b) "
    "WHERE value IS NOT NULL UNION ALL "
    "SELECT b, day, 'check', 'isComplete(telemetry)', complete, CASE WHEN complete = 1 THEN 'Success' ELSE 'Failure' END FROM d UNION ALL "
    "SELECT b, day, 'check', 'hasSize(100)', n, CASE WHEN n >= 100 THEN 'Success' ELSE 'Failure' END FROM d UNION ALL "
    "SELECT b, day, 'check', 'hasDistinctness(telemetry,0,5)', distinctness, "
    "CASE WHEN distinctness > 0 AND distinctness < 5 THEN 'Success' ELSE 'Failure' END FROM d")
