"""Quality metrics of the landed ledger records (the ``envelopes`` table).

Each job measures a family of metrics over every landed record, repeats
and rows with null fields included, and returns one row per measured
instance.  Numeric payload leaves are text, so numeric metrics read them as
decimal literals (``num``): ``NaN``, empty text and ``1,250.00`` are not
numbers.  The ``*_SQL`` constants state the same results in plain SQL over a
view named ``envelopes``; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.values import DECIMAL_LITERAL
from assay.operators import analyzers as A
from assay.operators.profile import profile
from assay.session import work_path
from assay.sources.sinks import write_table
from assay.sources.tables import envelopes

COMPLETENESS_FIELDS = ("address", "transactionId", "contextId", "telemetry", "payload.transactionDate",
                       "payload.accountName", "payload.agreementNumber")
LENGTH_FIELDS = ("transactionId", "telemetry", "payload.agreementHolder", "payload.country", "payload.balance")
AMOUNT_FIELDS = ("payload.balance", "payload.fundPrice", "payload.finalPremiumAmount")
KEY_FIELDS = ("payload.agreementNumber", "address", "transactionId", "contextId")
TUPLE_FIELDS = KEY_FIELDS + ("address,contextId",)
CATEGORY_FIELDS = ("payload.accountName", "payload.currencyCode", "payload.objectClass")
HISTOGRAM_FIELDS = ("payload.accountName", "payload.currencyCode")
TYPE_FIELDS = ("payload.balance", "payload.status", "payload.autoRenew", "payload.fundPrice")
MI_PAIRS = (("transactionId", "address"), ("payload.accountName", "payload.currencyCode"))
CORRELATION_PAIRS = (("payload.basePremiumAmount", "payload.finalPremiumAmount"),
                     ("payload.basePremiumRate", "payload.basePremiumAmount"))
APPROX_DISTINCT_FIELDS = ("transactionId", "address", "contextId", "payload.agreementNumber")
QUANTILES = (0.5, 0.9, 0.99)
# Allowed currency codes of the ledger (exact text).
KNOWN_CURRENCIES = ("HKD", "SGD", "USD", "MYR", "THB")
PATTERNS = (("payload.agreementNumber", "^[0-9a-f]{8}$"), ("payload.currencyCode", "^[A-Z]{3}$"),
            ("payload.accountName", "PX_ACT_F"))


def num_sql(c: str) -> str:
    """``num`` as Spark SQL text, for predicates given as SQL."""
    return f"CASE WHEN trim({c}) RLIKE '{DECIMAL_LITERAL}' THEN CAST(trim({c}) AS DOUBLE) END"


# Business predicates of the compliance metric, by label.
COMPLIANCE_PREDICATES = (
    ("balance_non_negative", f"{num_sql('payload.balance')} >= 0"),
    ("status_created", "payload.status = '201'"),
    ("known_currency", "payload.currencyCode IN ('HKD', 'SGD', 'USD', 'MYR', 'THB')"),
)


def _fields(spec: str) -> tuple:
    return tuple(spec.split(","))


def _values(spark: SparkSession, folder: str, analyzers) -> DataFrame:
    return A.run_analysis(envelopes(spark, folder), analyzers)


def _instance_value(spark, folder, analyzers) -> DataFrame:
    return _values(spark, folder, analyzers).select("instance", "value")


def metric_size(spark: SparkSession, folder: str) -> DataFrame:
    """Number of landed records, repeats and null rows included."""
    return _instance_value(spark, folder, [A.Size()])


def metric_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of records in which each envelope or payload field is present."""
    return _instance_value(spark, folder, [A.Completeness(c) for c in COMPLETENESS_FIELDS])


def metric_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of records satisfying each named business predicate."""
    return _instance_value(spark, folder, [A.Compliance(label, sql) for label, sql in COMPLIANCE_PREDICATES])


def metric_pattern_match(spark: SparkSession, folder: str) -> DataFrame:
    """Share of records whose field holds a match of a regex."""
    out = _values(spark, folder, [A.PatternMatch(c, p) for c, p in PATTERNS])
    pattern_of = F.create_map(*[x for c, p in PATTERNS for x in (F.lit(f"PatternMatch({c},{p})"), F.lit(p))])
    return out.select("instance", F.element_at(pattern_of, F.col("metric_key")).alias("pattern"), "value")


def metric_min_length(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest non-null text of each field, in characters."""
    return _instance_value(spark, folder, [A.single("MinLength", c) for c in LENGTH_FIELDS])


def metric_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Longest non-null text of each field, in characters."""
    return _instance_value(spark, folder, [A.single("MaxLength", c) for c in LENGTH_FIELDS])


def metric_minimum(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest number of each amount field."""
    return _instance_value(spark, folder, [A.single("Minimum", c) for c in AMOUNT_FIELDS])


def metric_maximum(spark: SparkSession, folder: str) -> DataFrame:
    """Largest number of each amount field."""
    return _instance_value(spark, folder, [A.single("Maximum", c) for c in AMOUNT_FIELDS])


def metric_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each amount field."""
    return _instance_value(spark, folder, [A.single("Mean", c) for c in AMOUNT_FIELDS])


def metric_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of each amount field."""
    return _instance_value(spark, folder, [A.single("Sum", c) for c in AMOUNT_FIELDS])


def metric_standard_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Population standard deviation of each amount field."""
    return _instance_value(spark, folder, [A.single("StandardDeviation", c) for c in AMOUNT_FIELDS])


def metric_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct values of each key field."""
    return _instance_value(spark, folder, [A.single("CountDistinct", c) for c in KEY_FIELDS])


def metric_distinctness(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values over non-null occurrences, for fields and a field tuple."""
    return _instance_value(spark, folder, [A.multi("Distinctness", _fields(c)) for c in TUPLE_FIELDS])


def metric_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of non-null occurrences whose value occurs exactly once."""
    return _instance_value(spark, folder, [A.multi("Uniqueness", _fields(c)) for c in TUPLE_FIELDS])


def metric_unique_value_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of distinct values that occur exactly once."""
    return _instance_value(spark, folder, [A.single("UniqueValueRatio", c) for c in KEY_FIELDS])


def metric_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Shannon entropy (natural log) of each categorical field."""
    return _instance_value(spark, folder, [A.single("Entropy", c) for c in CATEGORY_FIELDS])


def metric_mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual information (natural log) between two fields."""
    return _instance_value(spark, folder, [A.multi("MutualInformation", p) for p in MI_PAIRS])


def metric_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between two amount fields read as numbers."""
    return _instance_value(spark, folder, [A.multi("Correlation", p) for p in CORRELATION_PAIRS])


def metric_approx_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct non-null values of each field."""
    return _instance_value(spark, folder, [A.single("ApproxCountDistinct", c) for c in APPROX_DISTINCT_FIELDS])


def metric_approx_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles 0.5, 0.9 and 0.99 of the numeric balance, within 1/10000 rank error."""
    df = envelopes(spark, folder)
    x = A.number_of(df, "payload.balance")
    q = df.agg(F.percentile_approx(x, list(QUANTILES), A.QUANTILE_ACCURACY).alias("qs"))
    rows = [F.struct(F.lit("payload.balance").alias("instance"), F.lit(float(p)).alias("quantile"),
                     F.col("qs")[i].alias("value")) for i, p in enumerate(QUANTILES)]
    return q.select(F.inline(F.array(*rows)))


def metric_data_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each inferred value class per field."""
    return A.data_type_counts(envelopes(spark, folder), TYPE_FIELDS)


def metric_kll_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric balance as 100 equal-width buckets, counted from a KLL sketch."""
    return A.kll_buckets(envelopes(spark, folder), "payload.balance")


def metric_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Top 1,000 value bins (null bin included) of categorical fields, with the bin totals."""
    return A.histogram(envelopes(spark, folder), HISTOGRAM_FIELDS)


def shipped_metrics(riders: bool = True) -> list:
    """The shipped job's metric list, plus the mean of the rider reference read as a number."""
    out = [A.Size(), A.Completeness("telemetry"), A.single("MaxLength", "transactionId"),
           A.multi("MutualInformation", ("transactionId", "address"))]
    if riders:
        out.append(A.single("Mean", "payload.riderRef"))
    return out


def suite_analysis(spark: SparkSession, folder: str, metrics_path: str | None = None) -> DataFrame:
    """The shipped metric list in one run, as stamped rows appended to the metrics table.

    The run's rows (one per successful metric, all with one time stamp) are
    materialised once, appended to the metrics table at ``metrics_path`` (a
    table shared by all runs under the work folder by default) and returned.
    """
    table = A.metrics_table(_values(spark, folder, shipped_metrics()))
    rows = spark.createDataFrame(table.collect(), table.schema)
    write_table(rows, metrics_path or work_path(spark, "metrics"), "parquet", "append")
    return rows


# ------------------------------------------------------------- reference SQL

_NUM_RE = DECIMAL_LITERAL


def _num(c: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({c}), '{_NUM_RE}') THEN CAST(trim({c}) AS DOUBLE) END)"


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


def _tuple_expr(spec: str) -> tuple[str, str]:
    cols = spec.split(",")
    present = " OR ".join(f"{c} IS NOT NULL" for c in cols)
    key = ", ".join(cols)
    return key, present


SIZE_SQL = "SELECT '*' AS instance, CAST(count(*) AS DOUBLE) AS value FROM envelopes"

COMPLETENESS_SQL = _union(
    f"SELECT '{c}' AS instance, CAST(count({c}) AS DOUBLE) / count(*) AS value FROM envelopes"
    for c in COMPLETENESS_FIELDS)

COMPLIANCE_SQL = _union([
    f"SELECT 'balance_non_negative' AS instance, CAST(count_if({_num('payload.balance')} >= 0) AS DOUBLE) / count(*)"
    " AS value FROM envelopes",
    "SELECT 'status_created', CAST(count_if(payload.status = '201') AS DOUBLE) / count(*) FROM envelopes",
    "SELECT 'known_currency', CAST(count_if(payload.currencyCode IN ('HKD','SGD','USD','MYR','THB')) AS DOUBLE)"
    " / count(*) FROM envelopes",
])

PATTERN_MATCH_SQL = _union(
    f"SELECT '{c}' AS instance, '{p}' AS pattern, "
    f"CAST(count_if(regexp_matches({c}, '{p}')) AS DOUBLE) / count(*) AS value FROM envelopes"
    for c, p in PATTERNS)

MIN_LENGTH_SQL = _union(f"SELECT '{c}' AS instance, CAST(min(length({c})) AS DOUBLE) AS value FROM envelopes"
                        for c in LENGTH_FIELDS)
MAX_LENGTH_SQL = _union(f"SELECT '{c}' AS instance, CAST(max(length({c})) AS DOUBLE) AS value FROM envelopes"
                        for c in LENGTH_FIELDS)
MINIMUM_SQL = _union(f"SELECT '{c}' AS instance, min({_num(c)}) AS value FROM envelopes" for c in AMOUNT_FIELDS)
MAXIMUM_SQL = _union(f"SELECT '{c}' AS instance, max({_num(c)}) AS value FROM envelopes" for c in AMOUNT_FIELDS)
MEAN_SQL = _union(f"SELECT '{c}' AS instance, avg({_num(c)}) AS value FROM envelopes" for c in AMOUNT_FIELDS)
SUM_SQL = _union(f"SELECT '{c}' AS instance, sum({_num(c)}) AS value FROM envelopes" for c in AMOUNT_FIELDS)
STANDARD_DEVIATION_SQL = _union(f"SELECT '{c}' AS instance, stddev_pop({_num(c)}) AS value FROM envelopes"
                                for c in AMOUNT_FIELDS)

COUNT_DISTINCT_SQL = _union(f"SELECT '{c}' AS instance, CAST(count(DISTINCT {c}) AS DOUBLE) AS value FROM envelopes"
                            for c in KEY_FIELDS)


def _freq_sql(spec: str, value: str) -> str:
    key, present = _tuple_expr(spec)
    return (f"SELECT '{spec}' AS instance, {value} AS value FROM "
            f"(SELECT count(*) AS f FROM envelopes WHERE {present} GROUP BY {key})")


DISTINCTNESS_SQL = _union(_freq_sql(c, "CAST(count(*) AS DOUBLE) / nullif(sum(f), 0)") for c in TUPLE_FIELDS)
UNIQUENESS_SQL = _union(_freq_sql(c, "CAST(count_if(f = 1) AS DOUBLE) / nullif(sum(f), 0)") for c in TUPLE_FIELDS)
UNIQUE_VALUE_RATIO_SQL = _union(_freq_sql(c, "CAST(count_if(f = 1) AS DOUBLE) / nullif(count(*), 0)")
                                for c in KEY_FIELDS)
ENTROPY_SQL = _union(
    f"SELECT '{c}' AS instance, -sum((f / m) * ln(f / m)) AS value FROM "
    f"(SELECT CAST(count(*) AS DOUBLE) AS f, sum(count(*)) OVER () AS m FROM envelopes WHERE {c} IS NOT NULL "
    f"GROUP BY {c})" for c in CATEGORY_FIELDS)


def _mi_sql(a: str, b: str) -> str:
    rows = f"(SELECT {a} AS a, {b} AS b FROM envelopes WHERE {a} IS NOT NULL OR {b} IS NOT NULL)"
    return (
        f"SELECT '{a},{b}' AS instance, coalesce(sum((j.f / t.m) * ln(j.f * t.m / (ma.fa * mb.fb))), 0) AS value "
        f"FROM (SELECT a, b, CAST(count(*) AS DOUBLE) AS f FROM {rows} WHERE a IS NOT NULL AND b IS NOT NULL "
        f"GROUP BY a, b) j "
        f"JOIN (SELECT a, CAST(count(*) AS DOUBLE) AS fa FROM {rows} WHERE a IS NOT NULL GROUP BY a) ma ON j.a = ma.a "
        f"JOIN (SELECT b, CAST(count(*) AS DOUBLE) AS fb FROM {rows} WHERE b IS NOT NULL GROUP BY b) mb ON j.b = mb.b "
        f"CROSS JOIN (SELECT CAST(count(*) AS DOUBLE) AS m FROM {rows}) t")


MUTUAL_INFORMATION_SQL = _union(_mi_sql(a, b) for a, b in MI_PAIRS)

CORRELATION_SQL = _union(
    f"SELECT '{a},{b}' AS instance, "
    f"CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) "
    f"END AS value FROM (SELECT {_num(a)} AS x, {_num(b)} AS y FROM envelopes)"
    for a, b in CORRELATION_PAIRS)

_CLASS_SQL = ("CASE WHEN {c} IS NULL THEN 'Unknown' WHEN regexp_matches({c}, '^[-+]?[0-9]+$') THEN 'Integral' "
              "WHEN regexp_matches({c}, '^[-+]?([0-9]+[.][0-9]*|[.][0-9]+)$') THEN 'Fractional' "
              "WHEN {c} IN ('true', 'false') THEN 'Boolean' ELSE 'String' END")

DATA_TYPE_SQL = _union(
    f"SELECT '{c}' AS instance, k.class, CAST(count_if({_CLASS_SQL.format(c=c)} = k.class) AS BIGINT) AS count, "
    f"CAST(count_if({_CLASS_SQL.format(c=c)} = k.class) AS DOUBLE) / count(*) AS ratio "
    f"FROM envelopes CROSS JOIN (VALUES ('Unknown'), ('Integral'), ('Fractional'), ('Boolean'), ('String')) k(class) "
    f"GROUP BY k.class" for c in TYPE_FIELDS)

HISTOGRAM_SQL = _union(
    f"SELECT instance, value, count, ratio, n_bins FROM ("
    f"SELECT '{c}' AS instance, {c} AS value, count(*) AS count, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () "
    f"AS ratio, count(*) OVER () AS n_bins, row_number() OVER (ORDER BY count(*) DESC, {c} ASC NULLS LAST) AS r "
    f"FROM envelopes GROUP BY {c}) WHERE r <= 1000" for c in HISTOGRAM_FIELDS)

SUITE_ANALYSIS_SQL = _union([
    "SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(count(*) AS DOUBLE) AS value FROM envelopes",
    "SELECT 'Column', 'telemetry', 'Completeness', CAST(count(telemetry) AS DOUBLE) / count(*) FROM envelopes",
    "SELECT 'Column', 'transactionId', 'MaxLength', CAST(max(length(transactionId)) AS DOUBLE) FROM envelopes",
    "SELECT 'Multicolumn', 'transactionId,address', 'MutualInformation', value FROM ("
    + _mi_sql("transactionId", "address") + ")",
])


def profile_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every text column of the landed records, payload leaves included."""
    return profile(envelopes(spark, folder))
