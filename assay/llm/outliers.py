"""Reject documents whose statistics lie far from those of their language and source.

Location and spread come from minimum-covariance-determinant estimates, which
junk can't pull towards itself.  From several starts, each step refits mean and
covariance on the three quarters of a group that lie nearest, which never
raises the determinant; the start that ends with the smallest one counts.
A source's estimate is then drawn towards that of its language, the more so the
fewer documents it has.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.statistics import document_counts
from assay.llm.text import documents, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Share of a group that its estimate rests on, and the steps that refit it.
CORE = 0.75
STEPS = 6
STARTS = 3

# Documents of a source in a language that weigh as much as all the language's.
HALF_WEIGHT = 100

# Share of a normal population inside the accepted distance.
ACCEPTED = 0.99999

# Least standard deviation of each transformed statistic; texts without a single symbol or repeated line are common,
# and a group of them must not make the first one an outlier.
FEATURES = {
    "f_length": ("log(greatest(word_chars, 1) / greatest(n_words, 1))", 0.15),
    "f_symbols": ("log1p(10.0 * n_symbols / greatest(n_words, 1))", 0.25),
    "f_lines": ("log1p(100.0 * n_dup_lines / greatest(n_words, 1))", 0.25),
    "f_repeats": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.12),
}


def chi_square_below(x: float, freedom: int) -> float:
    """Share of a chi-square distribution with an even number of degrees of freedom that lies below ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def chi_square_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_below(middle, freedom) < share else (low, middle)
    return high


def _distance(names: list[str]):
    """Squared Mahalanobis distance from the columns ``centre`` and ``inverse`` (row by row) of the same row."""
    apart = [F.col(n) - F.col("centre")[i] for i, n in enumerate(names)]
    return sum(a * b * F.col("inverse")[i * len(names) + j] for i, a in enumerate(apart) for j, b in enumerate(apart))


def _estimates(moments: DataFrame, names: list[str], floors: list[float], scale: float) -> DataFrame:
    """Centre, covariance, its inverse and determinant for each search, from means and mean products."""
    p = len(names)

    def run(frames):
        for frame in frames:
            mean = np.array(frame["means"].tolist()).reshape(-1, p)
            products = np.array(frame["products"].tolist()).reshape(-1, p, p)
            spread = scale * (products - mean[:, :, None] * mean[:, None, :]) + np.diag(np.square(floors))
            yield pd.DataFrame({"search": frame["search"], "centre": mean.tolist(),
                                "spread": spread.reshape(-1, p * p).tolist(),
                                "inverse": np.linalg.inv(spread).reshape(-1, p * p).tolist(), "determinant": np.linalg.det(spread)})

    return moments.mapInPandas(run, "search long, centre array<double>, spread array<double>, inverse array<double>, determinant double")


def robust_estimates(rows: DataFrame, features: dict[str, float], core: float = CORE, steps: int = STEPS) -> DataFrame:
    """(kin, centre, spread, determinant): minimum-covariance-determinant estimates of every group ``kin``.

    ``features`` names the columns and their least standard deviation.  All
    rows of a group count.  The search starts from medians and median
    deviations, from mean and covariance, and from the half of the group
    nearest to the medians in the sum of its deviations.  Sums and quantiles
    are pre-aggregated, so a group may hold any share of the rows.  Groups and
    their searches go by numbers, which are cheaper to join and sort than names.
    """
    names, floors = list(features), list(features.values())
    p = len(names)
    # the core of a normal population has a smaller covariance than the whole
    scale = core / chi_square_below(chi_square_quantile(core, p), p + 2)
    means = F.array(*[F.avg(n) for n in names]).alias("means")
    products = F.array(*[F.avg(F.col(a) * F.col(b)) for a in names for b in names]).alias("products")
    middle = [F.percentile_approx(n, 0.5) for n in names]
    # one row a group, written so that Spark knows how small it is and no join gathers a group in one task
    medians = written(rows.groupBy("kin").agg(F.array(*middle).alias("centre")).withColumn("group", F.monotonically_increasing_id()), "outliers")
    rows = written(rows.join(medians, "kin").select("group", *names), "outliers")
    apart = [F.abs(F.col(n) - F.col("centre")[i]) for i, n in enumerate(names)]
    deviations = rows.join(medians, "group").groupBy("group").agg(F.array(*[F.percentile_approx(x, 0.5) for x in apart]).alias("off"))
    off = written(medians.join(deviations, "group").select("group", "centre", "off"), "outliers")
    width = [F.pow(1.4826 * F.col("off")[i], 2) + floors[i] ** 2 for i in range(p)]
    inverse = F.array(*[1 / width[i] if i == j else F.lit(0.0) for i in range(p) for j in range(p)])
    summed = rows.join(off, "group").withColumn("sum", sum(x / F.sqrt(w) for x, w in zip(apart, width))).drop("centre", "off")
    half = written(summed.groupBy("group").agg(F.percentile_approx("sum", 0.5).alias("half")), "outliers")

    def search(start: int) -> Column:
        return (F.col("group") * STARTS + start).alias("search")

    def met(searches: DataFrame) -> DataFrame:
        """Every row with each search of its group."""
        return rows.join(searches.withColumn("group", F.expr(f"search div {STARTS}")), "group")

    others = rows.groupBy(search(1)).agg(means, products).unionByName(
        summed.join(half, "group").where("sum <= half").groupBy(search(2)).agg(means, products))
    estimate = written(off.select(search(0), "centre", inverse.alias("inverse")).unionByName(
        _estimates(others, names, floors, 1.0).select("search", "centre", "inverse")), "outliers")
    for _ in range(steps):
        far = met(estimate).select("search", _distance(names).alias("distance"))
        limits = far.groupBy("search").agg(F.percentile_approx("distance", core).alias("limit"))
        bounds = written(estimate.select("search", "centre", "inverse").join(limits, "search"), "outliers")
        near = met(bounds).where(_distance(names) <= F.col("limit"))
        estimate = written(_estimates(near.groupBy("search").agg(means, products), names, floors, scale), "outliers")
    best = F.min_by(F.struct("centre", "spread", "determinant"), F.struct("determinant", "search")).alias("best")
    found = estimate.groupBy(F.expr(f"search div {STARTS}").alias("group")).agg(best)
    return medians.select("group", "kin").join(found, "group").select("kin", "best.*")


def _drawn_together(pairs: DataFrame, p: int, half_weight: float) -> DataFrame:
    """(pair, centre, inverse): each source's estimate averaged with its language's, weighted by its number of documents."""

    def run(frames):
        for frame in frames:
            weight = (frame["count"] / (frame["count"] + half_weight)).to_numpy()[:, None]
            centre, spread = (weight * np.array(frame[own].tolist()).reshape(len(frame), -1)
                              + (1 - weight) * np.array(frame[whole].tolist()).reshape(len(frame), -1)
                              for own, whole in (("centre", "lang_centre"), ("spread", "lang_spread")))
            inverse = np.linalg.inv(spread.reshape(-1, p, p)).reshape(-1, p * p)
            yield pd.DataFrame({"pair": frame["pair"], "centre": centre.tolist(), "inverse": inverse.tolist()})

    return pairs.mapInPandas(run, "pair string, centre array<double>, inverse array<double>")


def judged(docs: DataFrame, min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT,
           accepted: float = ACCEPTED, half_weight: float = HALF_WEIGHT) -> DataFrame:
    """Counts of every document with ``base_failed``, ``distance`` and ``kept``.

    A document with fewer than ``min_words`` words, or more than the given
    percentage of them in repeated three-word windows, fails at once.  The
    others are kept within the distance that holds ``accepted`` of a normal
    population.  One formula serves groups of every size.  Null languages and
    sources form groups of their own; repeated rows count as often as they
    occur and get the same verdict.
    """
    counts = document_counts(docs.select("doc_id", "text", F.col("lang").alias("group_lang"), F.col("source").alias("group_source")),
                             "group_lang", "group_source")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    counts = written(counts.withColumn("base_failed", failed), "outliers")
    pair, lang = F.to_json(F.struct("group_lang", "group_source")), F.to_json(F.struct("group_lang"))
    features = {name: F.expr(text) for name, (text, _) in FEATURES.items()}
    # the marks keep a source's group apart from its language's
    kin = F.explode(F.array(F.concat(F.lit("s"), pair), F.concat(F.lit("l"), lang))).alias("kin")
    rows = counts.where("not base_failed").select(kin, *[e.alias(n) for n, e in features.items()])
    estimate = robust_estimates(rows, {name: floor for name, (_, floor) in FEATURES.items()})
    sizes = counts.where("not base_failed").groupBy(pair.alias("pair"), lang.alias("lang")).count()
    own = estimate.select(F.col("kin").alias("own"), "centre", "spread")
    whole = estimate.select(F.col("kin").alias("whole"), F.col("centre").alias("lang_centre"), F.col("spread").alias("lang_spread"))
    pairs = sizes.join(own, F.concat(F.lit("s"), "pair") == F.col("own")).join(whole, F.concat(F.lit("l"), "lang") == F.col("whole"))
    groups = written(_drawn_together(pairs.select("pair", "count", "centre", "spread", "lang_centre", "lang_spread"), len(FEATURES), half_weight),
                     "outliers")
    limit = chi_square_quantile(accepted, len(FEATURES))
    every = counts.withColumn("pair", pair).join(groups, "pair", "left").withColumns(features)
    distance = F.when(~F.col("base_failed"), _distance(list(FEATURES)))
    return every.withColumn("distance", distance).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(False))).select(
        *counts.columns, "distance", "kept")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of every document and whether the rules keep it."""
    return judged(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
