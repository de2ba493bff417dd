"""Draw documents that resemble a target collection, by importance weights and exact ranks.

Texts are described by hashed word features.  A feature that is more common in
the target than in the corpus adds to a document's weight, a rarer one takes
away from it.  Seeded noise is added to the weights, so that the highest
scores are a draw without replacement in proportion to the weights.  Scores
are ranked by regular sampling: runs that are sorted where they lie give
splitters, rows go to the segment between two splitters, each segment is
sorted on its own, and the sizes of the segments before it complete the ranks.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.llm.text import documents, pieces, texts, word_codes, written

FEATURE_WORDS = 1
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

# Segments of the ranking, and samples that place each splitter; both bound what the driver sees.
SEGMENTS = 1024
SAMPLES = 32

# Digits and small letters stay, capitals become small, other ASCII characters part words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                    for b in range(256))


def feature_buckets(values: list[bytes], feature_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many words and how many features each text has, and the buckets of all features in text order.

    Features are all runs of one to ``feature_words`` consecutive words,
    joined by a space; a feature's bucket is the CRC-32 of its UTF-8 bytes
    modulo ``buckets``.
    """
    split = [value.translate(_WORD_BYTES).split() for value in values]
    features, sizes = [], np.zeros(len(values), np.int64)
    for i, words in enumerate(split):
        before = len(features)
        features += words
        for n in range(2, feature_words + 1):
            features += [b" ".join(words[k:k + n]) for k in range(len(words) - n + 1)]
        sizes[i] = len(features) - before
    codes, distinct = word_codes(features)
    hashes = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)) % buckets
    return np.fromiter(map(len, split), np.int64, len(split)), sizes, hashes[codes]


def bucket_counts(docs: DataFrame, feature_words: int = FEATURE_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts in each bucket; every task sends one number a bucket."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for piece in pieces(batches):
            total += np.bincount(feature_buckets(piece.column("text").to_pylist(), feature_words, buckets)[2], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "features"])

    counts = texts(docs).mapInArrow(run, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    out = np.zeros(buckets, np.int64)
    for row in counts.collect():
        out[row["bucket"]] = row["features"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: its smoothed log ratio of shares, in thousandths, rounded down."""
    buckets, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, feature_words: int = FEATURE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the gains of all features of each text, added up."""

    def run(batches):
        for piece in pieces(batches):
            words, sizes, found = feature_buckets(piece.column("text").to_pylist(), feature_words, len(gains))
            sums = np.append(0, np.cumsum(gains[found]))
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(words), pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])],
                ["doc_id", "n_words", "n_features", "weight"])

    return texts(docs).mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def segment_of(scores: np.ndarray, ids: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """How many splitters, rows of (score, id) in ranking order, come at or before each row."""
    heights = -splitters[:, 0]
    first, out = np.searchsorted(heights, -scores, "left"), np.searchsorted(heights, -scores, "right")
    tied = np.flatnonzero(first < out)
    for start in np.unique(first[tied]).tolist():
        rows = tied[first[tied] == start]
        out[rows] = start + np.searchsorted(splitters[start:out[rows[0]], 1], ids[rows], "right")
    return out


def ranked(scored: DataFrame, percent: int = PERCENT, segments: int = SEGMENTS) -> DataFrame:
    """Add ``rank``: 1, 2, 3... for the highest scores, for ``percent`` of the rows that are ``eligible``.

    Ties go to the smaller doc_id, a missing one first.  Equal rows are ranked
    like any others.  ``scored`` has doc_id, score and eligible.
    """
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    runs = written(scored.sortWithinPartitions(F.col("eligible").desc(), *order)
                   .withColumn("place", F.monotonically_increasing_id()), "ranking")
    eligible = runs.where("eligible")
    total = eligible.count()
    drawn = percent * total // 100
    step = max(1, total // (segments * SAMPLES))
    run = F.shiftright("place", 33)
    sample = eligible.where(F.pmod(F.col("place") + F.xxhash64(run), F.lit(step)) == 0)
    lowest = np.iinfo(np.int64).min
    seen = sorted((-r["score"], lowest if r["doc_id"] is None else r["doc_id"]) for r in sample.select("score", "doc_id").collect())
    splitters = np.array([(-score, i) for score, i in seen[SAMPLES::SAMPLES]], np.int64).reshape(-1, 2)

    def deal(batches):
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), lowest).to_numpy()
            own = segment_of(batch.column("score").to_numpy(), ids, splitters)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int64())], [*batch.schema.names, "segment"])

    slim = eligible.drop("place", "eligible")
    dealt = written(slim.mapInArrow(deal, slim.withColumn("segment", F.lit(0).cast("long")).schema), "ranking")
    sizes = {r["segment"]: r["count"] for r in dealt.groupBy("segment").count().collect()}
    before = np.append(0, np.cumsum([sizes.get(i, 0) for i in range(len(splitters) + 1)]))
    last = int(np.searchsorted(before, drawn, "left"))  # segments from here on hold no drawn row
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    rank = place + F.element_at(F.split(F.lit(",".join(map(str, before))), ",").cast("array<long>"), F.col("segment").cast("int") + 1)
    top = dealt.where(F.col("segment") < last).withColumn("rank", rank.cast("long"))
    top = top.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = dealt.where(F.col("segment") >= last).drop("segment").unionByName(runs.where("not eligible").drop("place", "eligible"))
    return top.drop("segment").unionByName(rest.withColumn("rank", F.lit(None).cast("long")))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                     feature_words: int = FEATURE_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every document; ``rank`` is null for those not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn.
    Both tables need a ``text``.  A null or empty text has no features and
    weight zero.  The noise depends on doc_id and seed alone, so reruns agree;
    repeated rows get equal scores and ranks of their own, and rows without
    doc_id share one noise.  An empty target or corpus gives finite weights.
    """
    target = target.select(F.lit(0).alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(docs, feature_words, buckets), bucket_counts(target, feature_words, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(share)))
    scored = weighted(docs, gains, feature_words).withColumn("score", F.col("weight") + noise)
    return (ranked(scored.withColumn("eligible", F.col("n_words") >= min_words), percent)
            .select("doc_id", "n_features", "weight", "score", "rank"))


def resampled_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The drawn documents with all their columns; rows that share a doc_id come together."""
    drawn = importance_ranks(docs, target, percent).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn.withColumnRenamed("doc_id", "drawn_id"), F.col("drawn_id").eqNullSafe(docs["doc_id"].cast("long")),
                     "left_semi")


def document_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents resemble the benchmark texts most, with weight, score and rank."""
    target = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return importance_ranks(documents(spark, folder), target)
