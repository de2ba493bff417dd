"""Jobs over the metric history and the daily metric series, including anomaly detection.

The saved history arrives in the nested run layout (``metric_history``);
``history_ingest`` turns it into the long, appendable points table that the
other jobs filter, export and judge.  The daily series jobs measure the
landed records per landing day and judge day-over-day growth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.values import num, utc_date
from assay.operators import anomaly as N
from assay.operators import history as H
from assay.plans.envelope_metrics import _num
from assay.session import new_run_path, work_path
from assay.sources.tables import envelopes, metric_history

# Tags of the daily series saved to history.
DAILY_TAGS = {"dataset": "envelopes", "kind": "daily"}
# Metric names watched by the history filter (exact).
WATCHED_NAMES = tuple(N.WATCHED_LIMITS)
# The saved-run key used when loading one run: the first batch run of the first feed.
PROBE_TAGS = {"dataset": "ledger_feed_00000", "kind": "batch"}
BACKFILL_TAGS = {"tag": "backfill"}


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return H.points_from_nested(metric_history(spark, folder))


def history_ingest(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Save the nested history as long metric points (repeated saves collapsed) and read them back."""
    path = H.save_points(_points(spark, folder), destination or new_run_path(spark, "history"))
    return H.load_points(spark, path).select(*H.POINT_COLUMNS)


def history_filter_tags(spark: SparkSession, folder: str) -> DataFrame:
    """All saved points of runs tagged as backfills."""
    return H.filter_tags(_points(spark, folder), BACKFILL_TAGS)


def history_filter_analyzers(spark: SparkSession, folder: str) -> DataFrame:
    """The saved series of the watched metric names."""
    return H.filter_analyzers(_points(spark, folder), WATCHED_NAMES)


def history_load_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One saved run by key: the earliest batch run of the first ledger feed, with its own tags."""
    raw = metric_history(spark, folder)
    tags = F.col("resultKey.tags")
    cond = F.lit(True)
    for k, v in PROBE_TAGS.items():
        cond = cond & F.coalesce(F.try_element_at(tags, F.lit(k)) == F.lit(v), F.lit(False))
    key = (raw.where(cond).orderBy(F.col("resultKey.dataSetDate"), H.tag_key(tags))
           .select(F.col("resultKey.dataSetDate").alias("d"), tags.alias("t")).first())
    if key is None:
        return spark.createDataFrame([], "entity string, instance string, name string, value double")
    return H.load_by_key(_points(spark, folder), key["d"], dict(key["t"] or {}))


def history_export_nested(spark: SparkSession, folder: str) -> DataFrame:
    """The long points written back in the nested run layout, one entry per run key."""
    return H.to_nested(_points(spark, folder))


def anomaly_relative_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved point judged against growth of more than 2x over the series' previous point."""
    judged = N.judge_points(_points(spark, folder), limits={}, default_limit=2.0)
    return judged.drop("limit")


def anomaly_suite(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """The watched series judged against their fixed limits.

    The judged points are written under ``destination``, and beside them the
    overall status: Warning when any point is anomalous, else Success.
    """
    base = destination or new_run_path(spark, "anomaly_suite")
    N.judge_points(_points(spark, folder)).write.mode("overwrite").parquet(f"{base}/points")
    judged = spark.read.parquet(f"{base}/points")
    N.status(judged).write.mode("overwrite").parquet(f"{base}/status")
    return judged


def anomaly_alert_history(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """The watched history of every feed whose newest run is anomalous, for review.

    The status of every feed, Success or Warning, is written under ``destination``.
    """
    status, history = N.feed_alerts(_points(spark, folder))
    status.write.mode("errorifexists").parquet(f"{destination or new_run_path(spark, 'anomaly_alerts')}/status")
    return history


# ------------------------------------------------------------ daily series

def daily_series(df: DataFrame) -> DataFrame:
    """Per landing day (UTC date of ingested_at): the watched metrics of that day's records."""
    x = num(F.col("payload.balance"))
    return (df.groupBy(utc_date(F.col("ingested_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("size"),
                 F.try_divide(F.count("telemetry").cast("double"), F.count(F.lit(1))).alias("telemetry_completeness"),
                 F.max(F.length("telemetry")).cast("int").alias("telemetry_max_length"),
                 F.sum(x).alias("balance_sum"),
                 F.min(x).alias("balance_min"),
                 F.try_divide(F.count_if(F.coalesce(x >= 0, F.lit(False))).cast("double"),
                              F.count(F.lit(1))).alias("balance_non_negative")))


# History names of the daily series columns: (column, entity, instance, metric name).
DAILY_METRICS = (
    ("size", "Dataset", "*", "Size"),
    ("telemetry_completeness", "Column", "telemetry", "Completeness"),
    ("telemetry_max_length", "Column", "telemetry", "MaxLength"),
    ("balance_sum", "Column", "payload.balance", "Sum"),
    ("balance_min", "Column", "payload.balance", "Minimum"),
    ("balance_non_negative", "Column", "balance_non_negative", "Compliance"),
)


def daily_points(series: DataFrame) -> DataFrame:
    """The daily series as history points, dated at the start of each day."""
    rows = [F.struct(F.lit(e).alias("entity"), F.lit(i).alias("instance"), F.lit(n).alias("name"),
                     F.col(c).cast("double").alias("value")) for c, e, i, n in DAILY_METRICS]
    date = F.unix_date(F.col("day")).cast("long") * F.lit(86_400_000)
    return series.select(date.alias("dataset_date"), H.tags_literal(DAILY_TAGS).alias("tags"),
                         F.inline(F.array(*rows)))


def daily_metric_series(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Measure the watched metrics per landing day and append them to the history.

    The day table is written once (it has one row per day), appended to the
    history with each day as its run date, and read back.  Without a
    ``destination`` every run appends to one history in the work folder.
    """
    base = destination or new_run_path(spark, "daily_series")
    history = f"{destination}/history" if destination else work_path(spark, "daily_series_history")
    series_path = f"{base}/series"
    daily_series(envelopes(spark, folder)).write.mode("overwrite").parquet(series_path)
    series = spark.read.parquet(series_path)
    H.save_points(daily_points(series), history)
    return series


def _daily_anomaly(spark, folder, column, limit, skip_null_previous=True, flag_growth_from_zero=True):
    series = daily_series(envelopes(spark, folder)).select("day", F.col(column).cast("double").alias("value"))
    judged = N.relative_rate(series, [], "day", limit, skip_null_previous=skip_null_previous,
                             flag_growth_from_zero=flag_growth_from_zero)
    return judged.select("day", "value", "previous", "rate", "is_anomaly")


def anomaly_daily_size(spark: SparkSession, folder: str) -> DataFrame:
    """Landing days whose record count exceeds four times the previous landing day's."""
    return _daily_anomaly(spark, folder, "size", 4.0, skip_null_previous=False)


def anomaly_daily_minimum(spark: SparkSession, folder: str) -> DataFrame:
    """Landing days whose minimum balance exceeds ten times the previous day's minimum."""
    return _daily_anomaly(spark, folder, "balance_min", 10.0)


def anomaly_daily_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Landing days whose balance sum exceeds five times the previous day's."""
    return _daily_anomaly(spark, folder, "balance_sum", 5.0)


def anomaly_daily_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Landing days whose longest telemetry exceeds twice the previous day's."""
    return _daily_anomaly(spark, folder, "telemetry_max_length", 2.0, flag_growth_from_zero=False)


def anomaly_daily_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Landing days whose share of non-negative balances grows at all over the previous day's."""
    return _daily_anomaly(spark, folder, "balance_non_negative", 1.0, skip_null_previous=False)


# ------------------------------------------------------------- reference SQL

_POINTS = ("SELECT resultKey.dataSetDate AS dataset_date, resultKey.tags AS tags, m.metric.entity AS entity, "
           "m.metric.instance AS instance, m.metric.name AS name, max(m.metric.value) AS value "
           "FROM (SELECT resultKey, unnest(analyzerContext.metricMap) AS m FROM metric_history) "
           "WHERE m.metric IS NOT NULL GROUP BY ALL")

HISTORY_INGEST_SQL = _POINTS
HISTORY_FILTER_ANALYZERS_SQL = (f"SELECT * FROM ({_POINTS}) WHERE name IN "
                                f"({', '.join(repr(n) for n in WATCHED_NAMES)})")
HISTORY_FILTER_TAGS_SQL = f"SELECT * FROM ({_POINTS}) WHERE tags['tag'] = 'backfill'"

_DAILY = ("SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS size, "
          "CAST(count(telemetry) AS DOUBLE) / count(*) AS telemetry_completeness, "
          "CAST(max(length(telemetry)) AS INTEGER) AS telemetry_max_length, "
          f"sum({_num('payload.balance')}) AS balance_sum, min({_num('payload.balance')}) AS balance_min, "
          f"CAST(count_if(coalesce({_num('payload.balance')} >= 0, false)) AS DOUBLE) / count(*) AS balance_non_negative "
          "FROM envelopes GROUP BY 1")

DAILY_METRIC_SERIES_SQL = _DAILY


def _daily_anomaly_sql(column: str, limit: float, skip_null: bool, from_zero: bool) -> str:
    prev = (f"last_value(v IGNORE NULLS) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
            if skip_null else "lag(v) OVER (ORDER BY day)")
    zero = " OR (p = 0 AND v > 0)" if from_zero else ""
    return (f"SELECT day, v AS value, p AS previous, CASE WHEN p <> 0 THEN v / p END AS rate, "
            f"coalesce((p <> 0 AND v / p > {limit}){zero}, false) AS is_anomaly "
            f"FROM (SELECT day, v, {prev} AS p FROM (SELECT day, CAST({column} AS DOUBLE) AS v FROM ({_DAILY})))")


ANOMALY_DAILY_SIZE_SQL = _daily_anomaly_sql("size", 4.0, False, True)
ANOMALY_DAILY_MINIMUM_SQL = _daily_anomaly_sql("balance_min", 10.0, True, True)
ANOMALY_DAILY_SUM_SQL = _daily_anomaly_sql("balance_sum", 5.0, True, True)
ANOMALY_DAILY_MAX_LENGTH_SQL = _daily_anomaly_sql("telemetry_max_length", 2.0, True, False)
ANOMALY_DAILY_COMPLIANCE_SQL = _daily_anomaly_sql("balance_non_negative", 1.0, False, True)


def _judged_sql(limit_case: str, where: str) -> str:
    return (
        f"SELECT tags, entity, instance, name, dataset_date, value, previous, "
        f"CASE WHEN previous IS NULL OR previous = 0 OR isnan(previous) OR isnan(value) THEN NULL "
        f"ELSE value / previous END AS rate, {limit_case} AS \"limit\", "
        f"coalesce(CASE WHEN previous IS NULL OR isnan(previous) OR isnan(value) THEN false "
        f"WHEN previous = 0 THEN value > 0 ELSE value / previous > {limit_case} END, false) AS is_anomaly "
        f"FROM (SELECT *, lag(value) OVER (PARTITION BY list_sort(map_entries(tags)), entity, instance, name "
        f"ORDER BY dataset_date) AS previous FROM ({_POINTS}) {where})")


_LIMITS = "CASE name " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in N.WATCHED_LIMITS.items()) + " END"

ANOMALY_SUITE_SQL = _judged_sql(_LIMITS, f"WHERE name IN ({', '.join(repr(n) for n in WATCHED_NAMES)})")
ANOMALY_RELATIVE_RATE_SQL = ("SELECT tags, entity, instance, name, dataset_date, value, previous, rate, is_anomaly "
                             f"FROM ({_judged_sql('2.0', '')})")

ANOMALY_ALERT_HISTORY_SQL = (
    "SELECT tags, entity, instance, name, dataset_date, value, is_trigger FROM (SELECT *, bool_or(is_trigger) OVER (PARTITION BY k) AS raised "
    "FROM (SELECT j.*, n.k, j.is_anomaly AND j.dataset_date = n.newest AS is_trigger FROM "
    f"({ANOMALY_SUITE_SQL}) j JOIN (SELECT list_sort(map_entries(tags)) AS k, max(dataset_date) AS newest FROM ({_POINTS}) GROUP BY k) n "
    "ON n.k = list_sort(map_entries(j.tags)))) WHERE raised")

HISTORY_LOAD_BY_KEY_SQL = (
    f"SELECT p.entity, p.instance, p.name, p.value FROM ({_POINTS}) p JOIN ("
    "SELECT resultKey.dataSetDate AS d, resultKey.tags AS t FROM metric_history "
    "WHERE resultKey.tags['dataset'] = 'ledger_feed_00000' AND resultKey.tags['kind'] = 'batch' "
    "ORDER BY d, list_sort(map_entries(t)) LIMIT 1) k "
    "ON p.dataset_date = k.d AND list_sort(map_entries(p.tags)) = list_sort(map_entries(k.t))")
