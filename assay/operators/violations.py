"""The records behind a failed check: each record with the checks it breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.functions.columns import sql_ref
from assay.operators import analyzers as A
from assay.operators.checks import Constraint


def _broken_sql(df: DataFrame, metric: A.Analyzer) -> str:
    """SQL text that is true for a row which lowers ``metric``, a share of rows."""
    if metric.name == "Completeness":
        return f"{sql_ref(df, metric.columns[0])} IS NULL"
    if metric.name == "Compliance":
        return f"NOT coalesce(({metric.condition}), false)"
    if metric.name == "PatternMatch":
        return f"NOT coalesce({A.match_sql(df, metric.columns[0], metric.condition)}, false)"
    if metric.name == "Share":
        complies, counted = A.share_sql(df, metric)
        return f"({counted or 'true'}) AND NOT coalesce(({complies}), false)"
    raise ValueError(f"{metric.name} says nothing about single records")


def record_violations(df: DataFrame, constraints: list[Constraint], key: Column) -> DataFrame:
    """(source_reference, broken): every row that breaks a check, with the labels of those checks in given order.

    Takes checks on shares of rows (completeness, compliance, patterns, signs,
    comparisons, allowed values, types) and on uniqueness.  The rows that list
    a check, over all rows it counts, are what its value lacks to 1.

    A value that must be unique and is not breaks the check for every row that
    holds it.  Values are counted first and only the repeated ones are joined
    back, so a value that a third of all rows hold is never gathered, and the
    join may split its rows over tasks.
    """
    unique = [c for c in constraints if c.metric.name == "Uniqueness"]
    sets = [c.metric.columns for c in unique]
    flags = [F.expr(_broken_sql(df, c.metric)).alias(f"broken{i}") for i, c in enumerate(constraints) if c not in unique]
    values = [F.array(*[A.group_text(df, name) for name in names]).alias(f"value{i}") for i, names in enumerate(sets)]
    rows = df.select(key.alias("source_reference"), *flags, *values)
    if unique:
        repeated = A.frequencies(df, sets).where("count > 1")
    for i in range(len(unique)):
        own = repeated.where(F.col("set") == i).select(F.col("key").alias(f"value{i}"), F.lit(True).alias(f"repeated{i}"))
        rows = rows.join(own, f"value{i}", "left")
    broken = [F.col(f"repeated{unique.index(c)}") if c in unique else F.col(f"broken{i}") for i, c in enumerate(constraints)]
    listed = F.array_compact(F.array(*[F.when(b, F.lit(c.label)) for b, c in zip(broken, constraints)]))
    return rows.select("source_reference", listed.alias("broken")).where(F.size("broken") > 0)
