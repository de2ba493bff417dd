"""Suggest checks that a table passes, from its own contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.functions.columns import sql_ref
from assay.operators import analyzers as A
from assay.operators.profile import profile, string_columns

MAX_VALUES = 20

# Distinct counts are estimates at first, within well under one per cent; columns this far from a limit are settled by them.
CLEARLY_REPEATED = 0.9
CLEARLY_MANY = 2 * MAX_VALUES

SUGGESTIONS = "column string, function string, arguments array<string>"


def suggest_checks(df: DataFrame, columns: list[str] | None = None, max_values: int = MAX_VALUES) -> DataFrame:
    """(column, function, arguments): checks that hold for all values of ``df``.

    Suggests ``isComplete``, ``isUnique``, ``hasDataType`` for typed text,
    ``isNonNegative`` for numbers and ``isContainedIn`` for up to
    ``max_values`` values of which one repeats.  A column without values gets
    no suggestion.

    Four scans, whatever the number of columns: profiles, signs, exact
    frequencies of columns that may be unique, and the values of columns that
    have few.  The driver gets a row for each column and short list of values.
    """
    columns = list(columns) if columns is not None else string_columns(df.schema)
    profiles = {r["column"]: r for r in profile(df, columns).collect()}
    signs = df.selectExpr("count(1) AS n", *[
        f"count_if({sql_ref(df, c)} IS NOT NULL AND coalesce({A.number_sql(df, c)} < 0, true)) AS s{i}" for i, c in enumerate(columns)]).first()
    filled = {c: round((profiles[c]["completeness"] or 0) * signs["n"]) for c in columns}

    maybe = [c for c in columns if filled[c] and profiles[c]["approx_distinct"] >= CLEARLY_REPEATED * filled[c]]
    unique = set()
    if maybe:
        summary = A.frequency_summary(A.frequencies(df, [(c,) for c in maybe]))
        unique = {maybe[r["set"]] for r in summary.collect() if r["singles"] == r["groups"]}

    few = [c for c in columns if filled[c] and c not in unique and profiles[c]["approx_distinct"] <= max(CLEARLY_MANY, 2 * max_values)]
    values: dict = {c: [] for c in few}
    if few:
        entries = [F.struct(F.lit(i).alias("at"), A.value_of(df, c).cast("string").alias("value")) for i, c in enumerate(few)]
        for r in df.select(F.inline(F.array(*entries))).where("value is not null").groupBy("at", "value").count().collect():
            values[few[r["at"]]].append(r["value"])

    rows = []
    for i, c in enumerate(columns):
        if not filled[c]:
            continue
        data_type = profiles[c]["data_type"]
        rows += [(c, "isComplete", None)] * (filled[c] == signs["n"]) + [(c, "isUnique", None)] * (c in unique)
        if data_type in ("Boolean", "Integral", "Fractional"):
            rows.append((c, "hasDataType", ["Numeric" if data_type == "Fractional" else data_type]))
        rows += [(c, "isNonNegative", None)] * (signs[f"s{i}"] == 0)
        if 0 < len(values.get(c, [])) <= max_values:
            rows.append((c, "isContainedIn", sorted(values[c])))
    return df.sparkSession.createDataFrame(rows, SUGGESTIONS)
