"""Checks: assertions over metrics, evaluated together in one analysis.

A :class:`Constraint` pairs a metric with an assertion.  Bands exclude both
ends (``lo < v < hi``); a missing end is unbounded.  A null or NaN metric
fails every assertion.  All constraints of a group are measured by one
:func:`assay.operators.analyzers.run_analysis`, then put side by side with a
conditional aggregation and judged in a single projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.functions import patterns
from assay.operators.analyzers import Analyzer, ApproxQuantile, run_analysis, wide_values

# The check functions a job spec may use, case-sensitive.
CHECK_FUNCTIONS = (
    "hasSize", "isPrimaryKey", "isComplete", "hasCompleteness", "areComplete", "haveCompleteness",
    "areAnyComplete", "haveAnyCompleteness", "isUnique", "hasDistinctness", "hasUniqueness", "hasEntropy",
    "hasMutualInformation", "hasApproxQuantile", "hasMinLength", "hasMaxLength", "hasMin", "hasMax", "hasMean",
    "hasSum", "hasStandardDeviation", "hasApproxCountDistinct", "hasCorrelation", "hasPattern",
    "containsCreditCardNumber", "containsEmail", "containsURL", "containsSocialSecurityNumber", "hasDataType",
    "isNonNegative", "isPositive", "isLessThan", "isLessThanOrEqualTo", "isGreaterThan",
    "isGreaterThanOrEqualTo", "isContainedIn",
)

DATA_TYPE_CLASSES = ("Integral", "Fractional", "Numeric", "Boolean", "String", "Null")


def fmt(x) -> str:
    """Numbers in labels as written: 1 rather than 1.0."""
    if isinstance(x, bool):
        return str(x).lower()
    if isinstance(x, float) and x.is_integer() and abs(x) < 1e16:
        return str(int(x))
    return str(x)


@dataclass(frozen=True)
class Constraint:
    """``assertion`` is ``band`` (lo < v < hi), ``equals_one`` or ``at_least`` (v >= lo)."""

    label: str
    metric: Analyzer
    assertion: str
    lo: float | None = None
    hi: float | None = None

    def holds(self, v: Column) -> Column:
        ok = v.isNotNull() & ~F.isnan(v)
        if self.assertion == "equals_one":
            ok = ok & (v == F.lit(1.0))
        elif self.assertion == "at_least":
            ok = ok & (v >= F.lit(float(self.lo)))
        elif self.assertion == "band":
            if self.lo is not None:
                ok = ok & (v > F.lit(float(self.lo)))
            if self.hi is not None:
                ok = ok & (v < F.lit(float(self.hi)))
        else:
            raise ValueError(self.assertion)
        return F.coalesce(ok, F.lit(False))

    def holds_value(self, v: float | None) -> bool:
        """The same assertion on an already computed metric value."""
        if v is None or math.isnan(v):
            return False
        if self.assertion == "equals_one":
            return v == 1.0
        if self.assertion == "at_least":
            return v >= self.lo
        return (self.lo is None or v > self.lo) and (self.hi is None or v < self.hi)

    def requirement(self) -> str:
        if self.assertion == "equals_one":
            return "= 1"
        if self.assertion == "at_least":
            return f">= {fmt(self.lo)}"
        lo = "-inf" if self.lo is None else fmt(self.lo)
        hi = "+inf" if self.hi is None else fmt(self.hi)
        return f"in ({lo}, {hi})"


def _band(label, metric, lo, hi) -> Constraint:
    return Constraint(label, metric, "band", None if lo is None else float(lo), None if hi is None else float(hi))


def _b(lo, hi) -> str:
    return ",".join(fmt(x) for x in (lo, hi) if x is not None)


def _share(op: str, cols, values=()) -> Analyzer:
    return Analyzer("Share", tuple(cols), condition=op, values=tuple(values))


# ---- constructors, one per check form

def has_size(min_value, max_value=None, label=None) -> Constraint:
    """Row count >= min_value; a given max_value is accepted and ignored."""
    return Constraint(label or f"hasSize({fmt(min_value)})", Analyzer("Size"), "at_least", float(min_value))


def is_primary_key(c, label=None) -> Constraint:
    return Constraint(label or f"isPrimaryKey({c})", Analyzer("Uniqueness", (c,)), "equals_one")


def is_complete(c, label=None) -> Constraint:
    return Constraint(label or f"isComplete({c})", Analyzer("Completeness", (c,)), "equals_one")


def has_completeness(c, lo, hi, label=None) -> Constraint:
    return _band(label or f"hasCompleteness({c},{_b(lo, hi)})", Analyzer("Completeness", (c,)), lo, hi)


def are_complete(cols, label=None) -> Constraint:
    return Constraint(label or f"areComplete({','.join(cols)})", _share("all_present", cols), "equals_one")


def have_completeness(cols, lo, hi, label=None) -> Constraint:
    return _band(label or f"haveCompleteness({','.join(cols)},{_b(lo, hi)})", _share("all_present", cols), lo, hi)


def are_any_complete(cols, label=None) -> Constraint:
    return Constraint(label or f"areAnyComplete({','.join(cols)})", _share("any_present", cols), "equals_one")


def have_any_completeness(cols, lo, hi, label=None) -> Constraint:
    return _band(label or f"haveAnyCompleteness({','.join(cols)},{_b(lo, hi)})", _share("any_present", cols),
                 lo, hi)


def is_unique(c, label=None) -> Constraint:
    return Constraint(label or f"isUnique({c})", Analyzer("Uniqueness", (c,)), "equals_one")


def has_distinctness(cols, lo, hi, label=None) -> Constraint:
    cols = (cols,) if isinstance(cols, str) else tuple(cols)
    return _band(label or f"hasDistinctness({','.join(cols)},{_b(lo, hi)})", Analyzer("Distinctness", cols), lo, hi)


def has_uniqueness(cols, lo, hi, label=None) -> Constraint:
    cols = (cols,) if isinstance(cols, str) else tuple(cols)
    return _band(label or f"hasUniqueness({','.join(cols)},{_b(lo, hi)})", Analyzer("Uniqueness", cols), lo, hi)


def _stat(fn: str, metric: str):
    def build(c, lo, hi, label=None) -> Constraint:
        cols = (c,) if isinstance(c, str) else tuple(c)
        return _band(label or f"{fn}({','.join(cols)},{_b(lo, hi)})", Analyzer(metric, cols), lo, hi)
    build.__name__ = fn
    build.__doc__ = f"{metric} of the column(s) strictly inside (lo, hi)."
    return build


has_entropy = _stat("hasEntropy", "Entropy")
has_mutual_information = _stat("hasMutualInformation", "MutualInformation")
has_min_length = _stat("hasMinLength", "MinLength")
has_max_length = _stat("hasMaxLength", "MaxLength")
has_min = _stat("hasMin", "Minimum")
has_max = _stat("hasMax", "Maximum")
has_mean = _stat("hasMean", "Mean")
has_sum = _stat("hasSum", "Sum")
has_standard_deviation = _stat("hasStandardDeviation", "StandardDeviation")
has_approx_count_distinct = _stat("hasApproxCountDistinct", "ApproxCountDistinct")
has_correlation = _stat("hasCorrelation", "Correlation")


def has_approx_quantile(c, q, lo, hi, label=None) -> Constraint:
    return _band(label or f"hasApproxQuantile({c},{fmt(q)},{_b(lo, hi)})", ApproxQuantile(c, q), lo, hi)


def has_pattern(c, pattern, lo, hi, label=None) -> Constraint:
    return _band(label or f"hasPattern({c},{pattern},{_b(lo, hi)})", Analyzer("PatternMatch", (c,), condition=pattern),
                 lo, hi)


def _content(fn: str, pattern: str):
    def build(c, lo, hi, label=None) -> Constraint:
        return _band(label or f"{fn}({c},{_b(lo, hi)})", Analyzer("PatternMatch", (c,), condition=pattern), lo, hi)
    build.__name__ = fn
    build.__doc__ = f"Share of rows whose column holds a match of {fn}'s pattern, strictly inside (lo, hi)."
    return build


contains_credit_card_number = _content("containsCreditCardNumber", patterns.CREDIT_CARD)
contains_email = _content("containsEmail", patterns.EMAIL)
contains_url = _content("containsURL", patterns.URL)
contains_social_security_number = _content("containsSocialSecurityNumber", patterns.SSN)


def has_data_type(c, data_type, lo, hi, label=None) -> Constraint:
    """Share of non-null values of a class (Numeric = Integral + Fractional); Null is over all rows."""
    if data_type not in DATA_TYPE_CLASSES:
        raise ValueError(f"unknown data type {data_type!r}")
    return _band(label or f"hasDataType({c},{data_type},{_b(lo, hi)})", _share("type_share", (c,), (data_type,)),
                 lo, hi)


def is_non_negative(c, lo, hi, label=None) -> Constraint:
    return _band(label or f"isNonNegative({c},{_b(lo, hi)})", _share("non_negative", (c,)), lo, hi)


def is_positive(c, lo, hi, label=None) -> Constraint:
    return _band(label or f"isPositive({c},{_b(lo, hi)})", _share("positive", (c,)), lo, hi)


def _compare(fn: str, op: str):
    def build(a, b, lo, hi, label=None) -> Constraint:
        return _band(label or f"{fn}({a},{b},{_b(lo, hi)})", _share(op, (a, b)), lo, hi)
    build.__name__ = fn
    build.__doc__ = f"Share of rows where {fn} holds for the two columns (a null side fails), inside (lo, hi)."
    return build


is_less_than = _compare("isLessThan", "lt")
is_less_than_or_equal_to = _compare("isLessThanOrEqualTo", "le")
is_greater_than = _compare("isGreaterThan", "gt")
is_greater_than_or_equal_to = _compare("isGreaterThanOrEqualTo", "ge")


def is_contained_in(c, allowed, lo=None, hi=None, label=None) -> Constraint:
    """Every non-null value allowed, or (with a band) the allowed share inside (lo, hi)."""
    metric = _share("in_set", (c,), tuple(str(v) for v in allowed))
    listed = "[" + ",".join(map(str, allowed)) + "]"
    if lo is None and hi is None:
        return Constraint(label or f"isContainedIn({c},{listed})", metric, "equals_one")
    return _band(label or f"isContainedIn({c},{listed},{_b(lo, hi)})", metric, lo, hi)


def is_contained_in_range(c, lower, upper, include_lower=True, include_upper=True, label=None) -> Constraint:
    """Every non-null value inside [lower, upper]; a false flag makes that end strict, None leaves it open."""
    lower, upper = (None if end is None else float(end) for end in (lower, upper))
    metric = _share("in_range", (c,), (lower, upper, bool(include_lower), bool(include_upper)))
    text = f"isContainedIn({c},{fmt(lower)},{fmt(upper)},{fmt(bool(include_lower))},{fmt(bool(include_upper))})"
    return Constraint(label or text, metric, "equals_one")


# ---- evaluation

def _judged(df: DataFrame, constraints) -> tuple[DataFrame, list[Column]]:
    metrics = run_analysis(df, [c.metric for c in constraints])
    keys = list(dict.fromkeys(c.metric.key for c in constraints))
    index = {k: i for i, k in enumerate(keys)}
    wide = wide_values(metrics, keys)
    values = [F.col(f"v{index[c.metric.key]}") for c in constraints]
    return wide, values


def evaluate(df: DataFrame, constraints) -> DataFrame:
    """``(constraint, value, status)``, one row per constraint; status is Success or Failure."""
    wide, values = _judged(df, constraints)
    rows = [F.struct(F.lit(c.label).alias("constraint"), v.alias("value"),
                     F.when(c.holds(v), F.lit("Success")).otherwise(F.lit("Failure")).alias("status"))
            for c, v in zip(constraints, values)]
    return wide.select(F.inline(F.array(*rows)))


def verification_report(df: DataFrame, constraints, check: str, level: str = "Error") -> DataFrame:
    """The whole report of a check group: one row per constraint with the group's status.

    ``check_status`` is Success when every constraint holds, else the group's
    level.  Messages explain failures and are null on success.
    """
    wide, values = _judged(df, constraints)
    oks = [c.holds(v) for c, v in zip(constraints, values)]
    all_ok = oks[0]
    for ok in oks[1:]:
        all_ok = all_ok & ok
    group_status = F.when(all_ok, F.lit("Success")).otherwise(F.lit(level))
    rows = []
    for c, v, ok in zip(constraints, values, oks):
        message = F.when(~ok, F.concat(F.lit("Value "), F.coalesce(v.cast("string"), F.lit("null")),
                                       F.lit(f" does not meet the requirement {c.requirement()}")))
        rows.append(F.struct(
            F.lit(check).alias("check"), F.lit(level).alias("check_level"), group_status.alias("check_status"),
            F.lit(c.label).alias("constraint"),
            F.when(ok, F.lit("Success")).otherwise(F.lit("Failure")).alias("constraint_status"),
            message.alias("constraint_message"), v.alias("value")))
    return wide.select(F.inline(F.array(*rows)))


def failure_report(report: DataFrame) -> DataFrame:
    """The whole report when its group did not pass, else no rows."""
    return report.where(F.col("check_status") != F.lit("Success"))
