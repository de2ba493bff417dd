"""How far the mix of values in a field moves from one week to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assay.functions.values import utc_date
from assay.operators.analyzers import group_text


def weekly_drift(df: DataFrame, fields: tuple[str, ...], landed: str = "ingested_at") -> DataFrame:
    """(field, week, records, distance) for every field and week with rows; weeks begin on Monday, UTC.

    ``distance`` is the largest change of any value's share of the week's
    rows since the last week that has rows, between 0 and 1; a value that
    either week lacks has share 0 there, and null is a value of its own.  The
    first week has none.

    Every share counts once for its own week and once, with the opposite
    sign, for the next.  The sums are the changes, so no week is joined with
    another and values are counted before rows move.
    """
    day = utc_date(F.col(landed))
    entries = F.inline(F.array(*[F.struct(F.lit(name).alias("field"), group_text(df, name).alias("value")) for name in fields]))
    counts = df.select(F.date_sub(day, F.weekday(day)).alias("week"), entries).groupBy("field", "week", "value").count()
    totals = counts.where(F.col("field") == fields[0]).groupBy("week").agg(F.sum("count").alias("records"))
    # one row a week
    weeks = totals.withColumn("next", F.lead("week").over(Window.orderBy("week")))
    weeks = weeks.withColumn("first", F.lag("week").over(Window.orderBy("week")).isNull())
    shares = counts.join(weeks, "week").withColumn("share", F.col("count") / F.col("records"))
    changes = shares.select("field", "value", F.inline(F.array(
        F.struct(F.col("week").alias("week"), F.col("share").alias("change")),
        F.struct(F.col("next").alias("week"), (-F.col("share")).alias("change"))))).where("week is not null")
    moved = changes.groupBy("field", "week", "value").agg(F.abs(F.sum("change")).alias("change"))
    return (moved.groupBy("field", "week").agg(F.max("change").alias("distance")).join(weeks, "week")
            .select("field", "week", "records", F.when(~F.col("first"), F.col("distance")).alias("distance")))
