"""Declarative checks over the landed ledger records.

Each job evaluates one family of check forms over every landed record and
returns ``(constraint, value, status)``: the constraint's label, the metric it
asserts on and ``Success`` or ``Failure``.  The ``*_SQL`` constants state the
exact (non-sketch) results in plain SQL over a view named ``envelopes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assay.functions import patterns
from assay.operators import checks as C
from assay.plans.envelope_metrics import KNOWN_CURRENCIES, _num, _union
from assay.sources.tables import envelopes
from assay.sources.sinks import write_table
from assay.session import new_run_path

SHIPPED_CHECKS = (
    C.is_complete("telemetry"),
    C.has_size(100),
    C.has_distinctness(("telemetry",), 0, 5),
)

HAS_SIZE_CHECKS = (
    C.has_size(100),
    C.has_size(100000000, max_value=5, label="hasSize(100000000,max=5)"),
)

COMPLETENESS_CHECKS = (
    C.is_complete("telemetry"),
    C.has_completeness("contextId", 0.9, 1),
    C.are_complete(("address", "transactionId")),
    C.have_completeness(("payload.accountName", "payload.balance"), 0.5, 1),
    C.are_any_complete(("payload.accountName", "payload.agreementHolder")),
    C.have_any_completeness(("payload.coverageId", "payload.accountId"), 0.5, 1),
)

UNIQUENESS_CHECKS = (
    C.is_primary_key("source_file"),
    C.is_unique("transactionId"),
    C.has_distinctness(("transactionId",), 0.9, 1),
    C.has_uniqueness(("address", "contextId"), 0, 0.5),
    C.has_uniqueness(("transactionId",), 0.95, 1),
)

STATISTIC_CHECKS = (
    C.has_entropy("payload.accountName", 1, 3),
    C.has_mutual_information(("transactionId", "address"), 0, 20),
    C.has_min_length("transactionId", 127, 129),
    C.has_max_length("telemetry", 0, 10000),
    C.has_min("payload.balance", -1000000000, 0),
    C.has_max("payload.fundPrice", 0, 100),
    C.has_mean("payload.finalPremiumAmount", 0, 10000),
    C.has_sum("payload.fundPrice", 0, 1000000000000),
    C.has_standard_deviation("payload.balance", 0, 10000000),
    C.has_correlation(("payload.basePremiumAmount", "payload.finalPremiumAmount"), 0.5, 1),
)

APPROX_CHECKS = (
    C.has_approx_quantile("payload.balance", 0.5, 0, 5000),
    C.has_approx_count_distinct("transactionId", 1000, 1000000000),
)

PATTERN_CHECKS = (
    C.has_pattern("payload.agreementNumber", "^[0-9a-f]{8}$", 0.9, 1.1),
    C.contains_credit_card_number("payload.agreementHolder", 0, 0.1),
    C.contains_email("telemetry", 0, 0.1),
    C.contains_url("telemetry", 0, 0.1),
    C.contains_social_security_number("payload.agreementHolder", 0, 0.1),
)

DATA_TYPE_CHECKS = (
    C.has_data_type("payload.balance", "Fractional", 0.5, 1),
    C.has_data_type("payload.status", "Integral", 0.9, 1.1),
    C.has_data_type("payload.autoRenew", "Boolean", 0.9, 1.1),
    C.has_data_type("payload.fundPrice", "Numeric", 0.9, 1.1),
    C.has_data_type("payload.riderRef", "Null", 0.5, 1.1),
)

SIGN_CHECKS = (
    C.is_non_negative("payload.balance", 0.9, 1.1),
    C.is_positive("payload.finalPremiumAmount", 0.9, 1.1),
)

COMPARISON_CHECKS = (
    C.is_less_than("payload.basePremiumAmount", "payload.finalPremiumAmount", 0, 0.5),
    C.is_less_than_or_equal_to("payload.basePremiumRate", "payload.basePremiumAmount", 0, 0.5),
    C.is_greater_than("payload.faceAmount", "payload.basePremiumRate", 0, 0.5),
    C.is_greater_than_or_equal_to("payload.finalPremiumAmount", "payload.basePremiumAmount", 0, 0.5),
)

CONTAINED_IN_CHECKS = (
    C.is_contained_in("payload.currencyCode", KNOWN_CURRENCIES),
    C.is_contained_in("payload.currencyCode", KNOWN_CURRENCIES, 0.9, 1),
    C.is_contained_in_range("payload.taxRate", 0, 0.1, True, True),
)


def _evaluate(spark: SparkSession, folder: str, constraints) -> DataFrame:
    return C.evaluate(envelopes(spark, folder), list(constraints))


def shipped_spec_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The shipped job's checks: telemetry complete, >= 100 records, telemetry distinctness in (0, 5)."""
    return _evaluate(spark, folder, SHIPPED_CHECKS)


def check_has_size(spark: SparkSession, folder: str) -> DataFrame:
    """Record count reaches a minimum; a maximum parameter has no effect."""
    return _evaluate(spark, folder, HAS_SIZE_CHECKS)


def check_completeness_family(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of single fields and field sets: all present, share in a band, any present."""
    return _evaluate(spark, folder, COMPLETENESS_CHECKS)


def check_uniqueness_family(spark: SparkSession, folder: str) -> DataFrame:
    """Key, uniqueness and distinctness checks on fields and field tuples."""
    return _evaluate(spark, folder, UNIQUENESS_CHECKS)


def check_statistic_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Band checks on exact statistics (entropy, information, lengths, extremes, moments, correlation)."""
    return _evaluate(spark, folder, STATISTIC_CHECKS)


def check_approx_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Band checks on an approximate median and an approximate distinct count."""
    return _evaluate(spark, folder, APPROX_CHECKS)


def check_pattern_family(spark: SparkSession, folder: str) -> DataFrame:
    """Regex share and card number, e-mail, URL and SSN content checks."""
    return _evaluate(spark, folder, PATTERN_CHECKS)


def check_data_type_family(spark: SparkSession, folder: str) -> DataFrame:
    """Share of values of an inferred type, against bands."""
    return _evaluate(spark, folder, DATA_TYPE_CHECKS)


def check_sign_family(spark: SparkSession, folder: str) -> DataFrame:
    """Share of non-negative or positive amounts; a missing amount complies."""
    return _evaluate(spark, folder, SIGN_CHECKS)


def check_column_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """Share of records where one amount compares to another as required."""
    return _evaluate(spark, folder, COMPARISON_CHECKS)


def check_contained_in_family(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed-value and allowed-range checks."""
    return _evaluate(spark, folder, CONTAINED_IN_CHECKS)


def verification_report(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """The shipped check group's whole report, emitted and written only when the group fails.

    The report is at most one row per constraint, so it is materialised once
    and written under ``destination`` (a fresh run folder by default) only
    when some constraint failed.
    """
    report = C.verification_report(envelopes(spark, folder), list(SHIPPED_CHECKS), check="shipped", level="Error")
    rows = report.collect()
    failed = spark.createDataFrame(rows, report.schema).where("check_status != 'Success'")
    if any(r["check_status"] != "Success" for r in rows):
        write_table(failed, destination or new_run_path(spark, "verification_report"), "parquet", "overwrite")
    return failed


# ------------------------------------------------------------- reference SQL

def _check_sql(label: str, value: str, rule: str, source: str = "envelopes") -> str:
    return (f"SELECT '{label}' AS \"constraint\", v AS value, "
            f"CASE WHEN {rule} THEN 'Success' ELSE 'Failure' END AS status FROM (SELECT {value} AS v FROM {source})")


def _band(lo, hi) -> str:
    return f"v IS NOT NULL AND NOT isnan(v) AND v > {lo} AND v < {hi}"


_ONE = "v = 1"


def _share(pred: str) -> str:
    return f"CAST(count_if({pred}) AS DOUBLE) / count(*)"


def _freq(cols: str, value: str) -> str:
    present = " OR ".join(f"{c} IS NOT NULL" for c in cols.split(","))
    return f"(SELECT {value} FROM (SELECT count(*) AS f FROM envelopes WHERE {present} GROUP BY {cols}))"


_UNIQ = "CAST(count_if(f = 1) AS DOUBLE) / nullif(sum(f), 0)"
_DIST = "CAST(count(*) AS DOUBLE) / nullif(sum(f), 0)"

SHIPPED_SPEC_CHECKS_SQL = _union([
    _check_sql("isComplete(telemetry)", _share("telemetry IS NOT NULL"), _ONE),
    _check_sql("hasSize(100)", "CAST(count(*) AS DOUBLE)", "v >= 100"),
    _check_sql("hasDistinctness(telemetry,0,5)", _freq("telemetry", _DIST), _band(0, 5), "(SELECT 1)"),
])

CHECK_HAS_SIZE_SQL = _union([
    _check_sql("hasSize(100)", "CAST(count(*) AS DOUBLE)", "v >= 100"),
    _check_sql("hasSize(100000000,max=5)", "CAST(count(*) AS DOUBLE)", "v >= 100000000"),
])

CHECK_COMPLETENESS_FAMILY_SQL = _union([
    _check_sql("isComplete(telemetry)", _share("telemetry IS NOT NULL"), _ONE),
    _check_sql("hasCompleteness(contextId,0.9,1)", _share("contextId IS NOT NULL"), _band(0.9, 1)),
    _check_sql("areComplete(address,transactionId)", _share("address IS NOT NULL AND transactionId IS NOT NULL"),
               _ONE),
    _check_sql("haveCompleteness(payload.accountName,payload.balance,0.5,1)",
               _share("payload.accountName IS NOT NULL AND payload.balance IS NOT NULL"), _band(0.5, 1)),
    _check_sql("areAnyComplete(payload.accountName,payload.agreementHolder)",
               _share("payload.accountName IS NOT NULL OR payload.agreementHolder IS NOT NULL"), _ONE),
    _check_sql("haveAnyCompleteness(payload.coverageId,payload.accountId,0.5,1)",
               _share("payload.coverageId IS NOT NULL OR payload.accountId IS NOT NULL"), _band(0.5, 1)),
])

CHECK_UNIQUENESS_FAMILY_SQL = _union([
    _check_sql("isPrimaryKey(source_file)", _freq("source_file", _UNIQ), _ONE, "(SELECT 1)"),
    _check_sql("isUnique(transactionId)", _freq("transactionId", _UNIQ), _ONE, "(SELECT 1)"),
    _check_sql("hasDistinctness(transactionId,0.9,1)", _freq("transactionId", _DIST), _band(0.9, 1), "(SELECT 1)"),
    _check_sql("hasUniqueness(address,contextId,0,0.5)", _freq("address,contextId", _UNIQ), _band(0, 0.5),
               "(SELECT 1)"),
    _check_sql("hasUniqueness(transactionId,0.95,1)", _freq("transactionId", _UNIQ), _band(0.95, 1), "(SELECT 1)"),
])

_ENTROPY = ("(SELECT -sum((f / m) * ln(f / m)) FROM (SELECT CAST(count(*) AS DOUBLE) AS f, sum(count(*)) OVER () AS m "
            "FROM envelopes WHERE payload.accountName IS NOT NULL GROUP BY payload.accountName))")
_MI = ("(SELECT value FROM (SELECT coalesce(sum((j.f / t.m) * ln(j.f * t.m / (ma.fa * mb.fb))), 0) AS value FROM "
       "(SELECT transactionId AS a, address AS b, CAST(count(*) AS DOUBLE) AS f FROM envelopes "
       "WHERE transactionId IS NOT NULL AND address IS NOT NULL GROUP BY 1, 2) j "
       "JOIN (SELECT transactionId AS a, CAST(count(*) AS DOUBLE) AS fa FROM envelopes WHERE transactionId IS NOT NULL "
       "GROUP BY 1) ma ON j.a = ma.a "
       "JOIN (SELECT address AS b, CAST(count(*) AS DOUBLE) AS fb FROM envelopes WHERE address IS NOT NULL "
       "GROUP BY 1) mb ON j.b = mb.b "
       "CROSS JOIN (SELECT CAST(count(*) AS DOUBLE) AS m FROM envelopes "
       "WHERE transactionId IS NOT NULL OR address IS NOT NULL) t))")
_BAL, _FUND, _FINAL = _num("payload.balance"), _num("payload.fundPrice"), _num("payload.finalPremiumAmount")
_BASE, _RATE, _FACE = _num("payload.basePremiumAmount"), _num("payload.basePremiumRate"), _num("payload.faceAmount")

CHECK_STATISTIC_BANDS_SQL = _union([
    _check_sql("hasEntropy(payload.accountName,1,3)", _ENTROPY, _band(1, 3), "(SELECT 1)"),
    _check_sql("hasMutualInformation(transactionId,address,0,20)", _MI, _band(0, 20), "(SELECT 1)"),
    _check_sql("hasMinLength(transactionId,127,129)", "CAST(min(length(transactionId)) AS DOUBLE)", _band(127, 129)),
    _check_sql("hasMaxLength(telemetry,0,10000)", "CAST(max(length(telemetry)) AS DOUBLE)", _band(0, 10000)),
    _check_sql("hasMin(payload.balance,-1000000000,0)", f"min({_BAL})", _band(-1000000000, 0)),
    _check_sql("hasMax(payload.fundPrice,0,100)", f"max({_FUND})", _band(0, 100)),
    _check_sql("hasMean(payload.finalPremiumAmount,0,10000)", f"avg({_FINAL})", _band(0, 10000)),
    _check_sql("hasSum(payload.fundPrice,0,1000000000000)", f"sum({_FUND})", _band(0, 1000000000000)),
    _check_sql("hasStandardDeviation(payload.balance,0,10000000)", f"stddev_pop({_BAL})", _band(0, 10000000)),
    _check_sql("hasCorrelation(payload.basePremiumAmount,payload.finalPremiumAmount,0.5,1)",
               f"CASE WHEN regr_sxx({_FINAL}, {_BASE}) > 0 AND regr_syy({_FINAL}, {_BASE}) > 0 THEN "
               f"regr_sxy({_FINAL}, {_BASE}) / sqrt(regr_sxx({_FINAL}, {_BASE}) * regr_syy({_FINAL}, {_BASE})) END",
               _band(0.5, 1)),
])

CHECK_PATTERN_FAMILY_SQL = _union([
    _check_sql("hasPattern(payload.agreementNumber,^[0-9a-f]{8}$,0.9,1.1)",
               _share("regexp_matches(payload.agreementNumber, '^[0-9a-f]{8}$')"), _band(0.9, 1.1)),
    _check_sql("containsCreditCardNumber(payload.agreementHolder,0,0.1)",
               _share(f"regexp_matches(payload.agreementHolder, '{patterns.CREDIT_CARD}')"), _band(0, 0.1)),
    _check_sql("containsEmail(telemetry,0,0.1)", _share(f"regexp_matches(telemetry, '{patterns.EMAIL}')"),
               _band(0, 0.1)),
    _check_sql("containsURL(telemetry,0,0.1)", _share(f"regexp_matches(telemetry, '{patterns.URL}')"),
               _band(0, 0.1)),
    _check_sql("containsSocialSecurityNumber(payload.agreementHolder,0,0.1)",
               _share(f"regexp_matches(payload.agreementHolder, '{patterns.SSN}')"), _band(0, 0.1)),
])

_INT, _FRAC = "'^[-+]?[0-9]+$'", "'^[-+]?([0-9]+[.][0-9]*|[.][0-9]+)$'"

CHECK_DATA_TYPE_FAMILY_SQL = _union([
    _check_sql("hasDataType(payload.balance,Fractional,0.5,1)",
               f"CAST(count_if(NOT regexp_matches(payload.balance, {_INT}) AND regexp_matches(payload.balance, {_FRAC}))"
               " AS DOUBLE) / nullif(count(payload.balance), 0)", _band(0.5, 1)),
    _check_sql("hasDataType(payload.status,Integral,0.9,1.1)",
               f"CAST(count_if(regexp_matches(payload.status, {_INT})) AS DOUBLE) / nullif(count(payload.status), 0)",
               _band(0.9, 1.1)),
    _check_sql("hasDataType(payload.autoRenew,Boolean,0.9,1.1)",
               "CAST(count_if(payload.autoRenew IN ('true', 'false')) AS DOUBLE) / nullif(count(payload.autoRenew), 0)",
               _band(0.9, 1.1)),
    _check_sql("hasDataType(payload.fundPrice,Numeric,0.9,1.1)",
               f"CAST(count_if(regexp_matches(payload.fundPrice, {_INT}) OR regexp_matches(payload.fundPrice, {_FRAC}))"
               " AS DOUBLE) / nullif(count(payload.fundPrice), 0)", _band(0.9, 1.1)),
    _check_sql("hasDataType(payload.riderRef,Null,0.5,1.1)", _share("payload.riderRef IS NULL"), _band(0.5, 1.1)),
])

CHECK_SIGN_FAMILY_SQL = _union([
    _check_sql("isNonNegative(payload.balance,0.9,1.1)", _share(f"{_BAL} IS NULL OR {_BAL} >= 0"), _band(0.9, 1.1)),
    _check_sql("isPositive(payload.finalPremiumAmount,0.9,1.1)", _share(f"{_FINAL} IS NULL OR {_FINAL} > 0"),
               _band(0.9, 1.1)),
])

CHECK_COLUMN_COMPARISONS_SQL = _union([
    _check_sql("isLessThan(payload.basePremiumAmount,payload.finalPremiumAmount,0,0.5)",
               _share(f"{_BASE} < {_FINAL}"), _band(0, 0.5)),
    _check_sql("isLessThanOrEqualTo(payload.basePremiumRate,payload.basePremiumAmount,0,0.5)",
               _share(f"{_RATE} <= {_BASE}"), _band(0, 0.5)),
    _check_sql("isGreaterThan(payload.faceAmount,payload.basePremiumRate,0,0.5)",
               _share(f"{_FACE} > {_RATE}"), _band(0, 0.5)),
    _check_sql("isGreaterThanOrEqualTo(payload.finalPremiumAmount,payload.basePremiumAmount,0,0.5)",
               _share(f"{_FINAL} >= {_BASE}"), _band(0, 0.5)),
])

_CUR = "payload.currencyCode IS NULL OR payload.currencyCode IN ('HKD', 'SGD', 'USD', 'MYR', 'THB')"
_TAX = _num("payload.taxRate")

CHECK_CONTAINED_IN_FAMILY_SQL = _union([
    _check_sql("isContainedIn(payload.currencyCode,[HKD,SGD,USD,MYR,THB])", _share(_CUR), _ONE),
    _check_sql("isContainedIn(payload.currencyCode,[HKD,SGD,USD,MYR,THB],0.9,1)", _share(_CUR), _band(0.9, 1)),
    _check_sql("isContainedIn(payload.taxRate,0,0.1,true,true)", _share(f"{_TAX} IS NULL OR ({_TAX} >= 0 AND "
                                                                        f"{_TAX} <= 0.1)"), _ONE),
])
