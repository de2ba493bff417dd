"""Mix sources to target weights by capped water-filling, with DataFrame functions only.

Each source is to give words in proportion to its weight, but no more than a
maximum number of epochs over what it has.  What a clamped source cannot give
is shared among the others by weight until none is above its cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.llm.text import WORD_PATTERN, documents, written

SHARE = 1.5
MAX_EPOCHS = 2
WEIGHTS = (3, 1, 2)
SEED = 17

# Groups that a source's documents are dealt into by a seeded hash, so that no task orders a whole source.
SLICES = 4096


def water_fill(sources: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of sources with ``source_size`` and a positive ``weight``.

    Targets add up to ``share`` times all sizes, or to all caps if those are
    less.  Sources are taken in the order in which they would meet their cap.
    Before each one, the words still to give over the weights still open is
    the level so far; it rises while sources clamp and falls afterwards, so
    its maximum is the level at which the rest is feasible.  An empty source
    gets zero.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    open_words = (F.sum("source_size").over(everything) * F.lit(float(share))
                  - F.coalesce(F.sum(cap).over(rest), F.lit(0.0)))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sources.withColumn("level", open_words / open_weight)
    level = F.max("level").over(everything)
    return levels.withColumn("target", F.least(cap, F.col("weight") * level)).drop("level")


def repeating_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def mix(docs: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS, weights: tuple[int, ...] = WEIGHTS,
        seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken): how many words of each document the mix takes.

    Every document of a source is repeated as often as its target holds the
    whole source.  What is left goes to documents in a seeded order, one more
    repetition each, and the last of them gives only the words still due, so
    a source's words add up to its rounded target.  The order depends on
    doc_id and seed, and on the text where rows share a doc_id, so reruns
    agree.  A null or empty text has size zero; a null source is a source of
    its own.  Rows without doc_id and repeated rows count like any other.
    """
    return _mix(docs, share, max_epochs, weights, seed)


def _mix(docs: DataFrame, share: float, max_epochs: float, weights: tuple[int, ...], seed: int, *keep: Column) -> DataFrame:
    """The mix with the columns of ``keep`` beside it."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sizes = written(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("mark"), *keep), "mixing")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = water_fill(repeating_weights(sources, weights), share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("whole", whole.cast("long"))
    sources = sources.withColumn("due", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))

    chance = F.xxhash64("doc_id", F.lit(seed))
    dealt = sizes.withColumn("chance", chance).withColumn("slice", F.pmod("chance", F.lit(SLICES)))
    slices = dealt.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("ahead", F.coalesce(F.sum("slice_size").over(ahead), F.lit(0)))
    slices = written(slices.join(sources, slices["source"].eqNullSafe(sources["source"])).select(
        slices["source"].alias("of"), F.col("slice").alias("part"), "ahead", "source_size", "target", "whole", "due"), "mixing")
    within = (Window.partitionBy("source", "slice").orderBy("chance", "doc_id", "size", "mark")
              .rowsBetween(Window.unboundedPreceding, -1))
    dealt = dealt.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    extra = F.greatest(F.lit(0), F.least("size", F.col("due") - F.col("ahead") - F.col("before")))
    joined = dealt.join(slices, dealt["source"].eqNullSafe(slices["of"]) & (dealt["slice"] == slices["part"]))
    return joined.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("whole") * F.col("size") + extra).alias("taken"), *sizes.columns[4:])


def mixed_documents(docs: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS,
                    weights: tuple[int, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """``docs`` with each document as many times as the mix takes it, and none that it leaves out.

    A last, partial repetition holds the words due from the start of the text,
    and its ``n_chars``, where there is one, is counted anew.
    """
    taken = _mix(docs, share, max_epochs, weights, seed, F.struct(*docs.columns).alias("row")).where("taken > 0")
    copies = taken.withColumn("left", F.explode(F.sequence(F.col("taken"), F.lit(1), -F.col("size"))))
    parts = F.split("row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")  # a word and the space before it
    partial = F.col("left") < F.col("size")
    start = F.array_join(F.slice(parts, F.lit(1), F.col("left").cast("int")), "")
    copies = copies.withColumn("mixed", F.when(partial, start).otherwise(F.col("row.text")))
    renewed = {"text": F.col("mixed")}
    if "n_chars" in docs.columns:
        renewed["n_chars"] = F.when(partial, F.length("mixed")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return copies.select(*[renewed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents, with the words that it takes of each."""
    return mix(documents(spark, folder))
