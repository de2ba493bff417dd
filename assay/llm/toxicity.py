"""Severity of toxic language by cumulative-link ordinal regression.

One weight per text feature is shared by all severity grades; ordered
thresholds cut the weighted sum into grades.  The expected grade tells a
single insult from a page of them.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.text import WORDS_BYTES, documents, labels, pieces, split_words, texts, word_codes, written

# Most labelled documents that the model is fitted on, drawn by a hash of their id, and most features it keeps.
FIT_DOCUMENTS = 20_000
FEATURES = 400

# A feature must occur in so many of the drawn documents.
MIN_DOCUMENTS = 3
GRADES = 3

# Pull of the weights towards zero, as strong as so many documents.
RIDGE = 0.1

_MARKS = bytes(b for b in range(33, 127) if not bytes([b]).isalnum())


def word_features(word: bytes) -> tuple[bytes, ...]:
    """The bare lower-case word and its first four and five bytes, which catch compounds and endings."""
    bare = word.strip(_MARKS).lower()
    return (bare, *(bare[:n] + b"*" for n in (4, 5) if len(bare) > n)) if bare else ()


def _features_present(values: list[bytes], known) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text index, feature) pairs for the features that ``known`` maps to a number."""
    counts, words = split_words(values)
    codes, distinct = word_codes(words)
    found = [[known[f] for f in word_features(w) if f in known] for w in distinct]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    flat = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
    hits = np.flatnonzero(sizes[codes])
    take = sizes[codes[hits]]
    at = np.repeat((np.cumsum(sizes) - sizes)[codes[hits]] - (np.cumsum(take) - take), take) + np.arange(take.sum())
    owner = np.repeat(np.repeat(np.arange(len(values)), counts)[hits], take)
    return np.divmod(np.unique(owner * len(known) + flat[at]), max(len(known), 1))


class _Everything(dict):
    """Numbers features as they come."""

    def __contains__(self, key: object) -> bool:
        return True

    def __missing__(self, key: bytes) -> int:
        self[key] = len(self)
        return self[key]


def telling_features(marked: DataFrame, count: int = FEATURES, min_documents: int = MIN_DOCUMENTS) -> list[bytes]:
    """The features whose presence speaks most for ``toxic``, by the log-likelihood ratio over all rows."""

    def run(batches):
        for piece in pieces(batches):
            numbers = _Everything()
            toxic = piece.column("toxic").to_numpy(zero_copy_only=False)
            owner, feature = _features_present(piece.column("text").to_pylist(), numbers)
            every = np.bincount(feature, minlength=len(numbers))
            bad = np.bincount(feature, toxic[owner], minlength=len(numbers)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(list(numbers), pa.binary()), pa.array(every), pa.array(bad)],
                                             ["feature", "held", "bad"])

    totals = marked.agg(F.count("*").alias("documents"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic_documents")).first()
    n, t = (max(int(x), 1) for x in totals)
    held = marked.mapInArrow(run, "feature binary, held long, bad long").groupBy("feature").agg(
        F.sum("held").alias("held"), F.sum("bad").alias("bad")).where(F.col("held") >= min_documents)
    share = (F.col("bad") + 0.5) / (F.col("held") + 1.0)
    gain = F.col("held") * (share * F.log(share * n / t) + (1 - share) * F.log((1 - share) * n / max(n - t, 1)))
    return [bytes(r["feature"]) for r in held.where(share > t / n).orderBy(F.desc(gain), "feature").limit(count).collect()]


def fit_ordinal(present: tuple[np.ndarray, np.ndarray], grades: np.ndarray, features: int, levels: int,
                ridge: float = RIDGE, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds of P(grade > k) = logistic(weights of the features present - threshold k).

    Thresholds are a first one plus positive gaps, so they stay in order.
    Plain gradient steps with adaptive rates minimise the mean negative
    log-likelihood of the grades.
    """
    owner, feature = present
    n = len(grades)
    shares = np.clip([(grades > k).mean() for k in range(levels)], 1e-3, 1 - 1e-3)
    start = -np.log(shares / (1 - shares))
    pull = ridge / n
    values = np.concatenate([np.zeros(features), [start[0]], np.log(np.maximum(np.diff(start), 0.1))])
    first, second = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        gaps = np.exp(values[features + 1:])
        thresholds = values[features] + np.append(0, np.cumsum(gaps))
        score = np.bincount(owner, values[feature], minlength=n)
        above = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -500, 500)))
        edges = np.concatenate([np.ones((n, 1)), above, np.zeros((n, 1))], axis=1)
        slopes = edges * (1 - edges)
        likely = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-12)
        slope = np.zeros((n, levels + 2))  # of the log-likelihood by the argument of each edge
        slope[rows, grades] += slopes[rows, grades] / likely
        slope[rows, grades + 1] -= slopes[rows, grades + 1] / likely
        by_threshold = slope[:, 1:-1].sum(axis=0)
        gradient = np.concatenate([
            -np.bincount(feature, slope.sum(axis=1)[owner], minlength=features) / n + pull * values[:features],
            [by_threshold.sum() / n], gaps * np.cumsum(by_threshold[::-1])[::-1][1:] / n])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        values = values - 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return values[:features], values[features] + np.append(0, np.cumsum(np.exp(values[features + 1:])))


def severity_grades(toxic: np.ndarray, evidence: np.ndarray, grades: int) -> np.ndarray:
    """Grades for labels that only say toxic or not: 0, and for toxic texts the part of the evidence range they are in."""
    out = np.zeros(len(toxic), np.int64)
    bad = toxic > 0
    if bad.any():
        limits = np.quantile(evidence[bad], np.arange(1, grades) / grades)
        out[bad] = 1 + np.searchsorted(limits, evidence[bad], "left")
    return out


def score_severity(docs: DataFrame, marked: DataFrame, grades: int = GRADES, fit_documents: int = FIT_DOCUMENTS,
                   features: int = FEATURES) -> DataFrame:
    """(doc_id, severity, toxic): the expected grade, from 0 to ``grades``, and whether any grade above 0 is likelier.

    ``marked`` holds doc_id and ``toxic`` (0 or 1); null labels teach nothing.
    Toxic documents are graded by how many telling features they hold.  A null
    or empty text, or one without a known feature, gets the grade of the
    intercepts.  Without toxic examples nothing is toxic.
    """
    drawn = (marked.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents))
    source = texts(docs)
    # at most fit_documents ids go to every task, so no text moves to find them
    train = written(source.join(F.broadcast(drawn), "doc_id"), "toxicity")
    known = {f: i for i, f in enumerate(telling_features(train, features))}

    def gather(batches):
        for piece in pieces(batches, WORDS_BYTES):
            owner, feature = _features_present(piece.column("text").to_pylist(), known)
            cuts = np.cumsum(np.bincount(owner, minlength=len(piece)))[:-1]
            yield pa.RecordBatch.from_arrays([piece.column("toxic"), pa.array(np.split(feature, cuts), pa.list_(pa.int64()))],
                                             ["toxic", "found"])

    rows = train.mapInArrow(gather, "toxic int, found array<long>").toPandas()
    toxic = rows["toxic"].to_numpy(np.int64)
    if known and 0 < toxic.sum() < len(toxic):
        owner = np.repeat(np.arange(len(rows)), rows["found"].map(len))
        feature = np.concatenate([np.asarray(x, np.int64) for x in rows["found"]])
        evidence = np.bincount(owner, minlength=len(rows))
        weights, thresholds = fit_ordinal((owner, feature), severity_grades(toxic, evidence, grades), len(known), grades)
    else:
        weights, thresholds = np.zeros(len(known)), np.full(grades, 20.0 if not toxic.sum() else -20.0)

    def run(batches):
        for piece in pieces(batches, WORDS_BYTES):
            owner, feature = _features_present(piece.column("text").to_pylist(), known)
            score = np.bincount(owner, weights[feature], minlength=len(piece))
            above = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -500, 500)))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, 0] > 0.5)],
                                             ["doc_id", "severity", "toxic"])

    return source.mapInArrow(run, "doc_id long, severity double, toxic boolean")


def without_toxic(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """``docs`` without the toxic ones; rows without doc_id stay."""
    gone = score_severity(docs, marked).where("toxic and doc_id is not null").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document."""
    return score_severity(documents(spark, folder), labels(spark, folder))
