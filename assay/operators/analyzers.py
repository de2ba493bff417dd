"""Metrics (analyzers) and the analysis runner.

An :class:`Analyzer` is a small immutable description of one metric.  The
runner turns a list of them into as few Spark jobs as the metrics allow:

* scan metrics (counts, shares, extremes, moments, sketches) and data-type
  counts become one wide aggregation, written as SQL text, so they share a
  single scan;
* frequency metrics (distinct counts, distinctness, uniqueness, entropy) of
  all column sets share one ``groupBy(set, key).count()`` over an exploded
  input: one scan and one shuffle with map-side partial aggregation, so a hot
  key is pre-aggregated before it crosses the network;
* all mutual-information pairs share one grouping-sets aggregation, which
  yields joint and marginal frequencies in a single shuffle, with no join;
* histograms and KLL buckets have their own shapes.

Every value is a double.  Shares divide with ``try_divide`` so that empty
input gives null instead of an error under ANSI mode.  Text columns used by a
numeric metric are read with :func:`assay.functions.num`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from assay.functions.columns import column, column_type, sql_ref, sql_string
from assay.functions.patterns import REQUIRED_TEXT
from assay.functions.values import (BOOLEAN_VALUES, DECIMAL_LITERAL, FRACTIONAL, INTEGRAL, VALUE_CLASSES, num,
                                   value_class)

# The 23 metric names a job spec may use, case-sensitive.
METRIC_NAMES = (
    "Size", "Completeness", "Compliance", "PatternMatch", "MinLength", "MaxLength", "Minimum", "Maximum",
    "Mean", "Sum", "StandardDeviation", "CountDistinct", "Distinctness", "Uniqueness", "UniqueValueRatio",
    "Entropy", "MutualInformation", "Correlation", "ApproxCountDistinct", "ApproxQuantile", "DataType",
    "KLLSketch", "Histogram",
)

SCAN_KINDS = frozenset({
    "Size", "Completeness", "Compliance", "PatternMatch", "MinLength", "MaxLength", "Minimum", "Maximum",
    "Mean", "Sum", "StandardDeviation", "Correlation", "ApproxCountDistinct", "ApproxQuantile", "Share",
})
FREQUENCY_KINDS = frozenset({"CountDistinct", "Distinctness", "Uniqueness", "UniqueValueRatio", "Entropy"})

# Relative standard error target of the HyperLogLog sketches (2^14 registers, about 0.8%).
HLL_LG_K = 14
# Accuracy of percentile_approx: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10000
# Register count of KLL sketches: normalized rank error about 0.2%, a few tens of KB per sketch.
KLL_K = 2048
HISTOGRAM_TOP = 1000


@dataclass(frozen=True)
class Analyzer:
    """One metric.

    ``condition`` is the SQL predicate of Compliance, the regex of
    PatternMatch, or the operator of the internal ``Share`` kind that checks
    use; ``values`` carries a Share's allowed values or bounds; ``label`` is
    the instance of a Compliance metric.
    """

    name: str
    columns: tuple = ()
    condition: str | None = None
    quantile: float | None = None
    label: str | None = None
    values: tuple = ()

    @property
    def entity(self) -> str:
        if self.name == "Size":
            return "Dataset"
        return "Multicolumn" if len(self.columns) > 1 else "Column"

    @property
    def instance(self) -> str:
        if self.label is not None:
            return self.label
        return ",".join(self.columns) if self.columns else "*"

    @property
    def key(self) -> str:
        """A unique id: two regexes or quantiles on one column never collide."""
        parts = [self.instance]
        if self.condition is not None:
            parts.append(self.condition)
        if self.quantile is not None:
            parts.append(repr(float(self.quantile)))
        if self.values:
            parts.append("|".join(map(str, self.values)))
        return f"{self.name}({','.join(parts)})"


# Constructors named after the metrics.
def Size() -> Analyzer:
    return Analyzer("Size")


def Completeness(c: str) -> Analyzer:
    return Analyzer("Completeness", (c,))


def Compliance(label: str, predicate: str) -> Analyzer:
    return Analyzer("Compliance", (), condition=predicate, label=label)


def PatternMatch(c: str, pattern: str) -> Analyzer:
    return Analyzer("PatternMatch", (c,), condition=pattern)


def single(name: str, c: str) -> Analyzer:
    return Analyzer(name, (c,))


def multi(name: str, cols) -> Analyzer:
    return Analyzer(name, tuple(cols))


def ApproxQuantile(c: str, q: float) -> Analyzer:
    return Analyzer("ApproxQuantile", (c,), quantile=float(q))


# ---------------------------------------------------------------- expressions

def value_of(df: DataFrame, name: str) -> Column:
    return column(df, name)


def number_of(df: DataFrame, name: str) -> Column:
    """The column as a double; text is read with ``num`` (decimal literals only)."""
    c = column(df, name)
    dtype = column_type(df.schema, name)
    if dtype is None or isinstance(dtype, StringType):
        return num(c)
    return c.cast("double")


def _text(df: DataFrame, name: str) -> str:
    return f"CAST({sql_ref(df, name)} AS STRING)"


def number_sql(df: DataFrame, name: str) -> str:
    """SQL text of the column as a double; text is read as a decimal literal (``num``), else null."""
    dtype = column_type(df.schema, name)
    if dtype is not None and not isinstance(dtype, StringType):
        return f"CAST({sql_ref(df, name)} AS DOUBLE)"
    t = f"trim({_text(df, name)})"
    return f"(CASE WHEN {t} RLIKE {sql_string(DECIMAL_LITERAL)} THEN CAST({t} AS DOUBLE) END)"


def class_sql(df: DataFrame, name: str) -> str:
    """SQL text of the inferred value class (see :func:`assay.functions.values.value_class`)."""
    t = _text(df, name)
    return (f"(CASE WHEN {sql_ref(df, name)} IS NULL THEN 'Unknown' WHEN {t} RLIKE {sql_string(INTEGRAL)} "
            f"THEN 'Integral' WHEN {t} RLIKE {sql_string(FRACTIONAL)} THEN 'Fractional' "
            f"WHEN {t} IN ({', '.join(sql_string(v) for v in BOOLEAN_VALUES)}) THEN 'Boolean' ELSE 'String' END)")


def match_sql(df: DataFrame, name: str, pattern: str) -> str:
    """SQL text: the value holds a non-empty match of ``pattern`` (null for null text)."""
    t = _text(df, name)
    hit = f"(regexp_extract({t}, {sql_string(pattern)}, 0) <> '')"
    need = REQUIRED_TEXT.get(pattern)
    if need is None:
        return hit
    return f"(CASE WHEN instr({t}, {sql_string(need)}) > 0 THEN {hit} WHEN {t} IS NOT NULL THEN false END)"


def share_sql(df: DataFrame, a: Analyzer) -> tuple[str, str | None]:
    """Numerator and denominator predicates (None means all rows) of a Share, as SQL text."""
    op, cols = a.condition, a.columns
    ref = [sql_ref(df, c) for c in cols]
    if op == "all_present":
        return " AND ".join(f"{r} IS NOT NULL" for r in ref), None
    if op == "any_present":
        return " OR ".join(f"{r} IS NOT NULL" for r in ref), None
    if op in ("non_negative", "positive"):
        x = number_sql(df, cols[0])
        return f"({x} IS NULL OR {x} {'>=' if op == 'non_negative' else '>'} 0)", None
    if op in ("lt", "le", "gt", "ge"):
        sign = {"lt": "<", "le": "<=", "gt": ">", "ge": ">="}[op]
        return f"coalesce({number_sql(df, cols[0])} {sign} {number_sql(df, cols[1])}, false)", None
    if op == "in_set":
        allowed = ", ".join(sql_string(str(v)) for v in a.values) or "NULL"
        return f"({ref[0]} IS NULL OR {_text(df, cols[0])} IN ({allowed}))", None
    if op == "in_range":
        lo, hi, inc_lo, inc_hi = a.values
        x = number_sql(df, cols[0])
        ends = [f"{x} {sign}{'=' * inc} {float(end)!r}" for sign, inc, end in ((">", inc_lo, lo), ("<", inc_hi, hi)) if end is not None]
        return f"({x} IS NULL OR ({' AND '.join(ends) or 'true'}))", None
    if op == "type_share":
        (cls,) = a.values
        if cls == "Null":
            return f"{ref[0]} IS NULL", None
        k = class_sql(df, cols[0])
        if cls == "Numeric":
            return f"{k} IN ('Integral', 'Fractional')", f"{ref[0]} IS NOT NULL"
        return f"{k} = {sql_string(cls)}", f"{ref[0]} IS NOT NULL"
    raise ValueError(f"unknown share operator {op!r}")


def _ratio(p: str) -> str:
    return f"try_divide(CAST({p}_0 AS DOUBLE), {p}_1)"


def scan_state_sql(df: DataFrame, a: Analyzer, p: str) -> tuple[list[str], str]:
    """Aggregates of a scan metric as SQL text (aliased ``p_i``) and the value computed from them."""
    k = a.name
    c0 = a.columns[0] if a.columns else None
    if k == "Size":
        return [f"count(1) AS {p}_0"], f"CAST({p}_0 AS DOUBLE)"
    if k == "Completeness":
        return [f"count_if({sql_ref(df, c0)} IS NOT NULL) AS {p}_0", f"count(1) AS {p}_1"], _ratio(p)
    if k == "Compliance":
        return [f"count_if(coalesce(({a.condition}), false)) AS {p}_0", f"count(1) AS {p}_1"], _ratio(p)
    if k == "PatternMatch":
        return [f"count_if(coalesce({match_sql(df, c0, a.condition)}, false)) AS {p}_0",
                f"count(1) AS {p}_1"], _ratio(p)
    if k == "Share":
        numer, denom = share_sql(df, a)
        d = "count(1)" if denom is None else f"count_if({denom})"
        return [f"count_if(coalesce({numer}, false)) AS {p}_0", f"{d} AS {p}_1"], _ratio(p)
    if k in ("MinLength", "MaxLength"):
        fn = "min" if k == "MinLength" else "max"
        return [f"{fn}(length({_text(df, c0)})) AS {p}_0"], f"CAST({p}_0 AS DOUBLE)"
    if k in ("Minimum", "Maximum", "Sum"):
        fn = {"Minimum": "min", "Maximum": "max", "Sum": "sum"}[k]
        return [f"{fn}({number_sql(df, c0)}) AS {p}_0"], f"{p}_0"
    if k == "Mean":
        x = number_sql(df, c0)
        return [f"sum({x}) AS {p}_0", f"count({x}) AS {p}_1"], f"try_divide({p}_0, {p}_1)"
    if k == "StandardDeviation":
        return [f"stddev_pop({number_sql(df, c0)}) AS {p}_0"], f"{p}_0"
    if k == "Correlation":
        x, y = number_sql(df, a.columns[0]), number_sql(df, a.columns[1])
        return ([f"regr_sxy({y}, {x}) AS {p}_0", f"regr_sxx({y}, {x}) AS {p}_1", f"regr_syy({y}, {x}) AS {p}_2"],
                f"try_divide({p}_0, sqrt({p}_1 * {p}_2))")
    if k == "ApproxCountDistinct":
        return [f"hll_sketch_agg(concat('=', {_text(df, c0)}), {HLL_LG_K}) AS {p}_0"], f"CAST(hll_sketch_estimate({p}_0) AS DOUBLE)"
    if k == "ApproxQuantile":
        return ([f"percentile_approx({number_sql(df, c0)}, {float(a.quantile)!r}, {QUANTILE_ACCURACY}) AS {p}_0"],
                f"{p}_0")
    raise ValueError(f"not a scan metric: {k}")


def scan_state(df: DataFrame, a: Analyzer, p: str) -> tuple[list[Column], Column]:
    """The aggregates and value of :func:`scan_state_sql` as Columns."""
    parts, value = scan_state_sql(df, a, p)
    return [F.expr(x) for x in parts], F.expr(value)


def _metric_row_sql(a: Analyzer, value: str, name: str | None = None) -> str:
    return (f"named_struct('metric_key', {sql_string(a.key)}, 'entity', {sql_string(a.entity)}, "
            f"'instance', {sql_string(a.instance)}, 'name', {sql_string(name or a.name)}, "
            f"'value', CAST({value} AS DOUBLE))")


def _metric_row(a: Analyzer, value: Column, name: str | None = None) -> Column:
    return F.struct(F.lit(a.key).alias("metric_key"), F.lit(a.entity).alias("entity"),
                    F.lit(a.instance).alias("instance"), F.lit(name or a.name).alias("name"),
                    value.cast("double").alias("value"))


METRIC_COLUMNS = ["metric_key", "entity", "instance", "name", "value"]


def scan_metrics(df: DataFrame, analyzers, data_types=()) -> DataFrame:
    """All scan metrics in one aggregation, returned as one row per metric.

    ``data_types`` (DataType analyzers) ride along in the same aggregation as
    one count per value class, reported as ``DataType.ratio.<class>`` rows.
    The aggregation is written as SQL text, so a run with hundreds of metrics
    costs two planner calls rather than thousands of expression objects.
    """
    aggs, rows = ["count(1) AS rows_total"], []
    for i, a in enumerate(analyzers):
        parts, value = scan_state_sql(df, a, f"m{i}")
        aggs.extend(parts)
        rows.append(_metric_row_sql(a, value))
    for i, a in enumerate(data_types):
        k = class_sql(df, a.columns[0])
        for j, cls in enumerate(VALUE_CLASSES):
            aggs.append(f"count_if({k} = {sql_string(cls)}) AS t{i}_{j}")
            rows.append(_metric_row_sql(a, f"try_divide(CAST(t{i}_{j} AS DOUBLE), rows_total)",
                                        name=f"DataType.ratio.{cls}"))
    return df.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(rows)}))")


# ------------------------------------------------------------ frequency metrics

# Texts of more characters than this are grouped by their digest.
DIGEST_OVER = 64


def group_text(df: DataFrame, column: str) -> Column:
    """The value as text to group by.

    A long text becomes its SHA-256 digest after a mark, which is one
    character longer than any text kept whole, so the two never meet.
    """
    text = value_of(df, column).cast("string")
    return F.when(F.length(text) > DIGEST_OVER, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(text)


def frequencies(df: DataFrame, column_sets) -> DataFrame:
    """``(set, key, count)`` for every column set, from one exploded ``groupBy``.

    Rows where all columns of a set are null are left out of that set; null
    equals null inside a tuple.  Values are compared as text.
    """
    entries = [F.struct(F.lit(i).alias("set"),
                        F.array(*[group_text(df, c) for c in cols]).alias("key"))
               for i, cols in enumerate(column_sets)]
    exploded = df.select(F.inline(F.array(*entries)))
    present = exploded.where(F.exists("key", lambda x: x.isNotNull()))
    return present.groupBy("set", "key").agg(F.count(F.lit(1)).alias("count"))


def frequency_summary(freq: DataFrame, count_col: str = "count") -> DataFrame:
    """Per set: number of groups, total occurrences, singletons and sum of f·ln f."""
    f = F.col(count_col)
    return freq.groupBy("set").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(f).alias("total"),
        F.count_if(f == 1).alias("singles"),
        F.sum(f * F.ln(f)).alias("f_ln_f"),
    )


def frequency_value(kind: str, i: int) -> Column:
    """The value of a frequency metric from the pivoted summary columns of set ``i``."""
    groups = F.coalesce(F.col(f"groups{i}"), F.lit(0)).cast("double")
    total = F.coalesce(F.col(f"total{i}"), F.lit(0)).cast("double")
    singles = F.coalesce(F.col(f"singles{i}"), F.lit(0)).cast("double")
    if kind == "CountDistinct":
        return groups
    if kind == "Distinctness":
        return F.try_divide(groups, total)
    if kind == "Uniqueness":
        return F.try_divide(singles, total)
    if kind == "UniqueValueRatio":
        return F.try_divide(singles, groups)
    if kind == "Entropy":
        return F.when(total > 0, F.ln(total) - F.try_divide(F.col(f"f_ln_f{i}"), total))
    raise ValueError(kind)


def frequency_metrics(df: DataFrame, analyzers) -> DataFrame:
    sets = sorted({a.columns for a in analyzers})
    index = {cols: i for i, cols in enumerate(sets)}
    summary = frequency_summary(frequencies(df, sets))
    return _frequency_rows(summary, analyzers, index)


def _frequency_rows(summary: DataFrame, analyzers, index) -> DataFrame:
    """One row per analyzer, also for a column set with no present value (its set has no summary row)."""
    aggs = []
    for i in sorted(set(index.values())):
        here = F.col("set") == i
        aggs += [F.max(F.when(here, F.col(c))).alias(f"{c}{i}") for c in ("groups", "total", "singles", "f_ln_f")]
    pivoted = summary.agg(*aggs)
    rows = [_metric_row(a, frequency_value(a.name, index[a.columns])) for a in analyzers]
    return pivoted.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------- mutual information

def mutual_information_from_counts(pairs: DataFrame, weight: str | None = None) -> DataFrame:
    """Mutual information (natural log) of columns ``a`` and ``b`` for every ``pair`` id.

    ``pairs`` holds rows ``(pair, a, b)`` where at least one of ``a``, ``b``
    is non-null, or one row for each such combination with its count in the
    column ``weight``.  One grouping-sets aggregation gives, for all pairs at
    once, both marginals (with the count of rows that have both sides), the
    totals and, unless the rows come counted, the joint counts in a single
    shuffle; partial aggregation happens before it, so a hot value costs one
    row per task.  With f, fa, fb and M as usual:

        MI = (Σ f ln f − Σ_a g_a ln f_a − Σ_b g_b ln f_b) / M + (P / M) ln M

    where g_a counts rows with value a whose b is present and P counts rows
    with both present; half-null rows count in M and the marginals only.
    Returns ``(pair, value)``; value is null when M = 0.
    """
    w = F.lit(1).cast("long") if weight is None else F.col(weight)
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    g, n, shared = F.col("g"), F.col("n").cast("double"), F.col("shared")
    sets = [["pair", "a"], ["pair", "b"], ["pair"]]
    aggs = [F.sum("_w").alias("n"), F.sum(F.when(both, F.col("_w"))).alias("shared"), F.grouping_id().alias("g")]
    if weight is None:
        sets.append(["pair", "a", "b"])
        joint = F.when(g == 0, shared * F.ln(n))
    else:
        aggs.append(F.sum(F.when(both, F.col("_w") * F.ln("_w"))).alias("f_ln_f"))
        joint = F.when(g == 3, F.col("f_ln_f"))
    stats = pairs.withColumn("_w", w).groupingSets(sets, "pair", "a", "b").agg(*aggs).groupBy("pair").agg(
        F.max(F.when(g == 3, n)).alias("m"),
        F.max(F.when(g == 3, shared)).alias("p"),
        F.sum(joint).alias("sff"),
        F.sum(F.when(g == 1, shared * F.ln(n))).alias("sa"),
        F.sum(F.when(g == 2, shared * F.ln(n))).alias("sb"),
    )
    m = F.col("m")

    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0.0))

    value = F.when(m > 0, (z("sff") - z("sa") - z("sb")) / m + (z("p") / m) * F.ln(m))
    return stats.select("pair", value.alias("value"))


def mutual_information_pairs(df: DataFrame, pairs) -> DataFrame:
    """``(pair, a, b)`` rows for every column pair, keeping rows where one side is present."""
    entries = [F.struct(F.lit(i).alias("pair"), group_text(df, a).alias("a"), group_text(df, b).alias("b")) for i, (a, b) in enumerate(pairs)]
    exploded = df.select(F.inline(F.array(*entries)))
    return exploded.where(F.col("a").isNotNull() | F.col("b").isNotNull())


def mutual_information_rows(values: DataFrame, analyzers) -> DataFrame:
    """Metric rows from ``(pair, value)``, pair ``i`` being ``analyzers[i]``; a pair without rows is null."""
    pivoted = values.agg(*[F.max(F.when(F.col("pair") == i, F.col("value"))).alias(f"v{i}")
                           for i in range(len(analyzers))])
    return pivoted.select(F.inline(F.array(*[_metric_row(a, F.col(f"v{i}")) for i, a in enumerate(analyzers)])))


def mutual_information_metrics(df: DataFrame, analyzers) -> DataFrame:
    """Every mutual information metric from one exploded scan and one grouping-sets shuffle."""
    pairs = mutual_information_pairs(df, [a.columns for a in analyzers])
    return mutual_information_rows(mutual_information_from_counts(pairs), analyzers)


# --------------------------------------------------------------- distributions

def data_type_counts(df: DataFrame, columns) -> DataFrame:
    """``(instance, class, count, ratio)``: every value in exactly one class; ratio over all rows."""
    aggs, rows = ["count(1) AS n"], []
    for i, c in enumerate(columns):
        k = class_sql(df, c)
        for j, cls in enumerate(VALUE_CLASSES):
            aggs.append(f"count_if({k} = {sql_string(cls)}) AS c{i}_{j}")
            rows.append(f"named_struct('instance', {sql_string(c)}, 'class', {sql_string(cls)}, "
                        f"'count', c{i}_{j}, 'ratio', try_divide(CAST(c{i}_{j} AS DOUBLE), n))")
    return df.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(rows)}))")


def histogram(df: DataFrame, columns, top: int = HISTOGRAM_TOP) -> DataFrame:
    """``(instance, value, count, ratio, n_bins)``: the ``top`` largest bins of each column.

    Bins are exact text values plus a null bin.  The top-k window is limited
    per partition before its shuffle, so a column with billions of bins moves
    only ``top`` rows per partition; the bin totals come from a separate
    partial aggregation and are joined back by broadcast (one row per column).
    """
    entries = [F.struct(F.lit(c).alias("instance"), value_of(df, c).cast("string").alias("value"))
               for c in columns]
    bins = (df.select(F.inline(F.array(*entries)))
            .groupBy("instance", "value").agg(F.count(F.lit(1)).alias("count")))
    order = Window.partitionBy("instance").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    top_bins = bins.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= top).drop("_rank")
    totals = bins.groupBy("instance").agg(F.count(F.lit(1)).alias("n_bins"), F.sum("count").alias("_n"))
    out = top_bins.join(F.broadcast(totals), "instance")
    return out.select("instance", "value", "count",
                      F.try_divide(F.col("count").cast("double"), F.col("_n")).alias("ratio"), "n_bins")


def kll_buckets(df: DataFrame, c: str, buckets: int = 100) -> DataFrame:
    """``(bucket, low, high, count)``: equal-width buckets between the minimum and maximum."""
    return kll_bucket_table(df, [c], buckets).drop("instance")


def kll_bucket_table(df: DataFrame, columns, buckets: int = 100) -> DataFrame:
    """``(instance, bucket, low, high, count)`` for every column, from one scan.

    The scan builds, per column, a KLL sketch with the exact count, minimum
    and maximum; only that one row of bounded-size sketches reaches the
    driver.  Bucket counts are differences of the sketch's rank at each edge;
    edges are queried just below their value, so a value equal to an edge
    falls in the bucket that starts there.  Counts sum to the exact count.
    """
    import math

    spark = df.sparkSession
    schema = "instance string, bucket int, low double, high double, count bigint"
    aggs = []
    for i, c in enumerate(columns):
        x = number_of(df, c)
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.kll_sketch_agg_double(x, KLL_K).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    plans, sketches, probes = [], [], []
    for i, c in enumerate(columns):
        n = int(row[f"n{i}"] or 0)
        if n == 0:
            continue
        lo, hi = float(row[f"lo{i}"]), float(row[f"hi{i}"])
        w = (hi - lo) / buckets
        edges = [lo + b * w for b in range(buckets + 1)]
        below = [math.nextafter(e, -math.inf) for e in edges[1:buckets]]
        plans.append((c, n, lo, hi, edges))
        sketches.append(bytearray(row[f"s{i}"]))
        probes.append(below)
    if not plans:
        return spark.createDataFrame([], schema)
    one = spark.createDataFrame([tuple(sketches)], ", ".join(f"s{j} binary" for j in range(len(sketches))))
    ranks = one.select(*[F.kll_sketch_get_rank_double(f"s{j}", F.array(*[F.lit(v) for v in probe])).alias(f"r{j}")
                         for j, probe in enumerate(probes)]).first()
    rows = []
    for j, (c, n, lo, hi, edges) in enumerate(plans):
        cum = [0] + [min(max(int(round(n * r)), 0), n) for r in ranks[f"r{j}"]] + [n]
        for k in range(1, len(cum)):
            cum[k] = max(cum[k], cum[k - 1])
        rows += [(c, b, edges[b], edges[b + 1], cum[b + 1] - cum[b])
                 for b in range(buckets)]
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- the runner

def _by_column(analyzers, kind: str) -> dict:
    """Distribution analyzers of one kind, by their (single) column."""
    return {a.columns[0]: a for a in analyzers if a.name == kind}


def _key_of(table: dict) -> Column:
    """The metric key of a distribution row, looked up by its instance column."""
    pairs = [x for c, a in table.items() for x in (F.lit(c), F.lit(a.key))]
    return F.element_at(F.create_map(*pairs), F.col("instance"))


def run_analysis(df: DataFrame, analyzers) -> DataFrame:
    """``(metric_key, entity, instance, name, value)`` for every analyzer.

    Scan metrics and data-type counts share one aggregation, frequency
    metrics one shuffle, all mutual-information pairs one grouping-sets
    shuffle.  Data types, histograms and KLL buckets appear as
    ``DataType.ratio.<class>`` / ``Histogram.abs.<value>`` /
    ``KLLSketch.bucket.<b>`` metric rows.
    """
    unique = list(dict.fromkeys(analyzers))
    scan = [a for a in unique if a.name in SCAN_KINDS]
    freq = [a for a in unique if a.name in FREQUENCY_KINDS]
    mi = [a for a in unique if a.name == "MutualInformation"]
    parts = []
    types, hists, klls = (_by_column(unique, kind) for kind in ("DataType", "Histogram", "KLLSketch"))
    if scan or types:
        parts.append(scan_metrics(df, scan, list(types.values())))
    if freq:
        parts.append(frequency_metrics(df, freq))
    if mi:
        parts.append(mutual_information_metrics(df, mi))
    if hists:
        h = histogram(df, list(hists))
        label = F.coalesce(F.col("value"), F.lit("NullValue"))
        parts.append(h.select(_key_of(hists).alias("metric_key"), F.lit("Column").alias("entity"), "instance",
                              F.inline(F.array(
                                  F.struct(F.concat(F.lit("Histogram.abs."), label).alias("name"),
                                           F.col("count").cast("double").alias("value")),
                                  F.struct(F.concat(F.lit("Histogram.ratio."), label).alias("name"),
                                           F.col("ratio").alias("value"))))))
        bins = h.groupBy("instance").agg(F.max("n_bins").cast("double").alias("value"))
        parts.append(bins.select(_key_of(hists).alias("metric_key"), F.lit("Column").alias("entity"), "instance",
                                 F.lit("Histogram.bins").alias("name"), "value"))
    if klls:
        k = kll_bucket_table(df, list(klls))
        parts.append(k.select(_key_of(klls).alias("metric_key"), F.lit("Column").alias("entity"), "instance",
                              F.concat(F.lit("KLLSketch.bucket."), F.col("bucket").cast("string")).alias("name"),
                              F.col("count").cast("double").alias("value")))
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "metric_key string, entity string, instance string, name string, value double")
    return reduce(DataFrame.unionByName, [p.select(*METRIC_COLUMNS) for p in parts])


def metrics_table(metrics: DataFrame, ts: Column | None = None) -> DataFrame:
    """The successful metrics as stamped rows: ``entity, instance, name, value, ts``.

    An undefined metric (null value) is not a success and gives no row.  ``ts``
    defaults to the query's current timestamp, shared by all rows.
    """
    stamp = F.current_timestamp() if ts is None else ts
    return (metrics.where(F.col("value").isNotNull())
            .select("entity", "instance", "name", "value", stamp.alias("ts")))


def wide_values(metrics: DataFrame, keys) -> DataFrame:
    """One row with a column ``v{i}`` holding the value of metric key ``keys[i]``.

    A conditional aggregation over the (small) long metric table, so no join
    or cross product is needed to put the metrics side by side.
    """
    return metrics.agg(*[F.max(F.when(F.col("metric_key") == k, F.col("value"))).alias(f"v{i}")
                         for i, k in enumerate(keys)])
