"""Per-day mergeable metric state over the landed records.

Each landing day (UTC date of ``ingested_at``) is measured once into the
state tables; whole-table values are merged from the stored states without
reading rows again.  Loading another day only adds its state partition, and
reloading a day replaces its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.values import utc_date
from assay.operators import analyzers as A
from assay.operators.state import StatePlan, read_states, write_states
from assay.plans.envelope_metrics import _num, _union
from assay.session import new_run_path
from assay.sources.tables import envelopes

# The incrementally maintained metrics and the names they are reported under.
INCREMENTAL_METRICS = (
    ("Size", A.Size()),
    ("Completeness(telemetry)", A.Completeness("telemetry")),
    ("Mean(balance)", A.single("Mean", "payload.balance")),
    ("StandardDeviation(balance)", A.single("StandardDeviation", "payload.balance")),
    ("CountDistinct(transactionId)", A.single("CountDistinct", "transactionId")),
    ("Entropy(accountName)", A.single("Entropy", "payload.accountName")),
    ("Correlation(basePremiumAmount,finalPremiumAmount)",
     A.multi("Correlation", ("payload.basePremiumAmount", "payload.finalPremiumAmount"))),
)


def landing_day(df: DataFrame):
    return utc_date(F.col("ingested_at"))


def add_days(df: DataFrame, state_path: str) -> StatePlan:
    """Measure the days present in ``df`` and store their states (replacing those days only)."""
    plan = StatePlan([a for _, a in INCREMENTAL_METRICS])
    write_states(plan, df, landing_day(df), state_path)
    return plan


def merged_metrics(spark: SparkSession, plan: StatePlan, state_path: str) -> DataFrame:
    """``(metric, value)`` merged from every stored day state."""
    merged = plan.merge(*read_states(plan, spark, state_path))
    label = F.create_map(*[x for name, a in INCREMENTAL_METRICS for x in (F.lit(a.key), F.lit(name))])
    return merged.select(F.element_at(label, F.col("metric_key")).alias("metric"), "value")


def incremental_partition_metrics(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Store one state per landing day, then combine the states into whole-table metrics."""
    path = destination or new_run_path(spark, "incremental_partition_metrics")
    plan = add_days(envelopes(spark, folder), path)
    return merged_metrics(spark, plan, path)


_BAL, _BASE, _FINAL = _num("payload.balance"), _num("payload.basePremiumAmount"), _num("payload.finalPremiumAmount")

INCREMENTAL_PARTITION_METRICS_SQL = _union([
    "SELECT 'Size' AS metric, CAST(count(*) AS DOUBLE) AS value FROM envelopes",
    "SELECT 'Completeness(telemetry)', CAST(count(telemetry) AS DOUBLE) / count(*) FROM envelopes",
    f"SELECT 'Mean(balance)', avg({_BAL}) FROM envelopes",
    f"SELECT 'StandardDeviation(balance)', stddev_pop({_BAL}) FROM envelopes",
    "SELECT 'CountDistinct(transactionId)', CAST(count(DISTINCT transactionId) AS DOUBLE) FROM envelopes",
    "SELECT 'Entropy(accountName)', -sum((f / m) * ln(f / m)) FROM (SELECT CAST(count(*) AS DOUBLE) AS f, "
    "sum(count(*)) OVER () AS m FROM envelopes WHERE payload.accountName IS NOT NULL GROUP BY payload.accountName)",
    f"SELECT 'Correlation(basePremiumAmount,finalPremiumAmount)', CASE WHEN regr_sxx({_FINAL}, {_BASE}) > 0 AND "
    f"regr_syy({_FINAL}, {_BASE}) > 0 THEN regr_sxy({_FINAL}, {_BASE}) / sqrt(regr_sxx({_FINAL}, {_BASE}) * "
    f"regr_syy({_FINAL}, {_BASE})) END FROM envelopes",
])
