"""Tell corrections from mere repeats among records that are sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assay.functions.compare import comparable


def originals(replays: DataFrame, landed: DataFrame) -> DataFrame:
    """(source_reference, original): the record that each replay repeats, null where there is none.

    That is the last one landed under the same transaction no later than the
    replay, of several the one with the greatest file name.  Only keys, times
    and names of transactions that were replayed are ordered; payloads stay out.
    """
    keys = ["transactionId", "ingested_at", "source_file"]
    again = replays.select(*keys).where("transactionId is not null")
    first = landed.select(*keys).join(again.select("transactionId").distinct(), "transactionId", "left_semi")
    both = first.withColumn("original", F.col("source_file")).unionByName(again.withColumn("original", F.lit(None).cast("string")))
    order = Window.partitionBy("transactionId").orderBy("ingested_at", F.col("original").isNull(), "source_file")
    last = F.last("original", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("found", last).where("original is null").select(
        F.col("source_file").alias("source_reference"), F.col("found").alias("original"))


def reconcile(replays: DataFrame, landed: DataFrame) -> DataFrame:
    """(source_reference, original, outcome, changed) for every replay.

    ``changed`` lists the payload fields that differ from the original's, by
    name; it is null without an original.  The outcome is ``new`` without an
    original, ``lost`` if only the replay lacks its payload, ``changed`` or
    ``same``.  File names are unique over both tables.
    """
    payload = replays.schema["payload"].dataType
    found = replays.select(F.col("source_file").alias("source_reference"), "payload").join(
        originals(replays, landed), "source_reference", "left")
    pairs = found.join(landed.select(F.col("source_file").alias("original"), F.col("payload").alias("before")), "original", "left")
    differs = []
    for field in sorted(payload.fields, key=lambda f: f.name):
        now, before = (comparable(F.col(side).getField(field.name), field.dataType) for side in ("payload", "before"))
        differs.append(F.when(~now.eqNullSafe(before), F.lit(field.name)))
    changed = F.when(F.col("original").isNotNull(), F.array_compact(F.array(*differs)))
    outcome = (F.when(F.col("original").isNull(), "new").when(F.col("payload").isNull() & F.col("before").isNotNull(), "lost")
               .when(F.size("changed") > 0, "changed").otherwise("same"))
    return pairs.withColumn("changed", changed).select("source_reference", "original", outcome.alias("outcome"), "changed")
