"""Anomaly detection by relative rate of change between consecutive points of a series.

``rate = value / previous`` within a series ordered by date.  A point is
anomalous when the rate exceeds the series' limit, or when it grows from
zero to a positive value.  The first point, 0 followed by 0 and any NaN are
never anomalous; decreases are never anomalous.  Each series is one window
partition, whose size is the number of runs, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay.operators import analyzers as A
from assay.operators import history as H
from assay.operators.history import tag_key

# Watched metrics of the anomaly suite and the largest allowed growth ratio of each.
WATCHED_LIMITS = {"Size": 4.0, "Minimum": 10.0, "Sum": 5.0, "MaxLength": 2.0, "Compliance": 1.0}


def relative_rate(series: DataFrame, keys, order: str, limit: Column | float, value: str = "value",
                  skip_null_previous: bool = False, flag_growth_from_zero: bool = True) -> DataFrame:
    """Add ``previous``, ``rate`` and ``is_anomaly`` to every point.

    ``previous`` is the value at the next smaller ``order`` in the same series
    (the nearest earlier non-null value with ``skip_null_previous``).
    """
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    v = F.col(value)
    if skip_null_previous:
        prev = F.last(v, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    else:
        prev = F.lag(v).over(w)
    lim = limit if isinstance(limit, Column) else F.lit(float(limit))
    out = series.withColumn("previous", prev.cast("double"))
    p = F.col("previous")
    usable = p.isNotNull() & v.isNotNull() & ~F.isnan(p) & ~F.isnan(v)
    out = out.withColumn("rate", F.when(usable & (p != 0), v / p))
    anomalous = F.coalesce(F.col("rate") > lim, F.lit(False))
    if flag_growth_from_zero:
        anomalous = anomalous | F.coalesce(usable & (p == 0) & (v > 0), F.lit(False))
    return out.withColumn("is_anomaly", anomalous)


def judge_points(points: DataFrame, limits: dict | None = None, default_limit: float | None = None) -> DataFrame:
    """Judge every history point against the limit of its metric name.

    A series is (tags, entity, instance, name), so batch and cumulative runs
    never mix.  Names without a limit are left out unless ``default_limit``
    is given.
    """
    limits = WATCHED_LIMITS if limits is None and default_limit is None else (limits or {})
    limit_of = F.element_at(F.create_map(*[F.lit(x) for k, v in limits.items() for x in (k, float(v))]),
                            F.col("name")) if limits else F.lit(None).cast("double")
    if default_limit is not None:
        limit_of = F.coalesce(limit_of, F.lit(float(default_limit)))
    rows = points.withColumn("limit", limit_of.cast("double")).where(F.col("limit").isNotNull())
    rows = rows.withColumn("tag_key", tag_key(F.col("tags")))
    judged = relative_rate(rows, ["tag_key", "entity", "instance", "name"], "dataset_date", F.col("limit"))
    return judged.select("tags", "entity", "instance", "name", "dataset_date", "value", "previous", "rate", "limit",
                         "is_anomaly")


def status(judged: DataFrame) -> DataFrame:
    """One row: ``Warning`` when any point is anomalous, else ``Success``."""
    return judged.agg(F.when(F.max(F.col("is_anomaly").cast("int")) == 1, F.lit("Warning"))
                      .otherwise(F.lit("Success")).alias("status"))


def feed_alerts(points: DataFrame, limits: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """The status of every feed's newest run, and the watched history of the feeds in ``Warning``.

    A feed is one set of tags.  Its newest run is the latest date among its
    points of any metric; it is ``Warning`` if a watched point of that run is
    anomalous.  Older anomalies raise nothing.  The first table has tags,
    dataset_date and status, the second every watched point of the feeds to
    look into, with ``is_trigger`` for the points that raised the alert.
    """
    feed = F.coalesce(F.to_json(tag_key(F.col("tags"))), F.lit("")).alias("feed")
    newest = points.groupBy(feed).agg(F.max("dataset_date").alias("newest"))
    judged = judge_points(points, limits).select("*", feed).join(newest, "feed")
    judged = judged.withColumn("is_trigger", F.col("is_anomaly") & (F.col("dataset_date") == F.col("newest")))
    raised = judged.where("is_trigger").select("feed").distinct()
    tags = points.select("tags", feed).groupBy("feed").agg(F.any_value("tags").alias("tags"))
    status = (tags.join(newest, "feed").join(raised.withColumn("raised", F.lit(True)), "feed", "left")
              .select("tags", F.col("newest").alias("dataset_date"), F.when(F.col("raised"), "Warning").otherwise("Success").alias("status")))
    history = judged.join(raised, "feed", "left_semi").select("tags", "entity", "instance", "name", "dataset_date", "value", "is_trigger")
    return status, history


def check_against_history(df: DataFrame, analyzers, history_path: str, dataset_date: int, tags: dict,
                          limits: dict | None = None) -> tuple[str, DataFrame]:
    """Measure ``analyzers`` on ``df``, save them to the history, and judge every watched series.

    Returns the overall status and, when it is ``Warning``, the judged
    history of the watched metrics (else an empty table of the same shape).
    Saving first makes the new run part of the series it is judged in; only
    runs carrying the same tags are compared.
    """
    limits = limits or WATCHED_LIMITS
    H.save_points(H.metrics_to_points(A.run_analysis(df, analyzers), dataset_date, tags), history_path)
    judged = judge_points(H.filter_tags(H.load_points(df.sparkSession, history_path), tags), limits)
    anomalous = judged.where("is_anomaly").limit(1).count() > 0
    return ("Warning" if anomalous else "Success"), (judged if anomalous else judged.limit(0))
