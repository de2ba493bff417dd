"""Job specs: expand, validate and run declarative quality jobs.

A job spec names a source, a list of metrics (analysers), a list of checks
and a destination.  Rules are expanded and validated with DataFrame
expressions over the spec table, so a bad rule is rejected with a reason
before any job starts.  Running specs groups them by source: all specs that
read the same source share one analysis (one scan, one frequency shuffle),
and each spec then picks its own metrics and checks from the shared result.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import (AnalysisException, ArithmeticException, ArrayIndexOutOfBoundsException, DateTimeException,
                            IllegalArgumentException, NumberFormatException, ParseException, SparkRuntimeException)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assay.functions.values import DECIMAL_LITERAL
from assay.operators import analyzers as A
from assay.operators import checks as C
from assay.operators import history as H
from assay.operators.profile import profile
from assay.operators.records import PAYLOAD_FIELDS
from assay.sources.files import read_landed
from assay.session import lenient_session, new_run_path
from assay.sources.sinks import normalize_mode, write_table
from assay.sources.tables import envelopes, job_specs

RULE_COLUMNS = ["spec_id", "kind", "position", "function", "column_name", "condition", "check_name", "params",
                "multiple_columns", "source_path", "source_format", "destination_path", "destination_format",
                "destination_mode"]
BOUND_KEYS = ("doubleValue", "minValue", "maxValue", "lowerBound", "upperBound")
RESULT_SCHEMA = "spec_id bigint, kind string, name string, instance string, value double, status string"
WRITE_THREADS = 8

# What Spark raises for a rule that it can't analyse or compute, as opposed to a failing cluster.
RULE_ERRORS = (AnalysisException, ArithmeticException, ArrayIndexOutOfBoundsException, DateTimeException,
               IllegalArgumentException, NumberFormatException, ParseException, SparkRuntimeException)

# Metrics and checks of two columns, and metrics of any number of them; all others but Size take one.
PAIRED = {"MutualInformation", "Correlation", "hasMutualInformation", "hasCorrelation", "isLessThan", "isLessThanOrEqualTo",
          "isGreaterThan", "isGreaterThanOrEqualTo"}


def explode_rules(specs: DataFrame) -> DataFrame:
    """One row per analyser and check of every spec, with the spec's source and destination.

    ``position`` is the rule's index in its list; null or empty lists and
    null elements give no rows.
    """
    common = [F.col("Source.Path").alias("source_path"), F.col("Source.Format").alias("source_format"),
              F.col("Destination.Path").alias("destination_path"),
              F.col("Destination.Format").alias("destination_format"),
              F.col("Destination.Mode").alias("destination_mode")]
    analysers = (specs.select("spec_id", F.posexplode("Rules.Analysers").alias("position", "r"), *common)
                 .where(F.col("r").isNotNull())
                 .select("spec_id", F.lit("analyser").alias("kind"), F.col("position").cast("int").alias("position"),
                         F.col("r.function").alias("function"), F.col("r.columnName").alias("column_name"),
                         F.col("r.condition").alias("condition"), F.lit(None).cast("string").alias("check_name"),
                         F.lit(None).cast("string").alias("params"),
                         F.lit(None).cast("string").alias("multiple_columns"), *[c for c in RULE_COLUMNS[9:]]))
    checks = (specs.select("spec_id", F.posexplode("Rules.Checks").alias("position", "r"), *common)
              .where(F.col("r").isNotNull())
              .select("spec_id", F.lit("check").alias("kind"), F.col("position").cast("int").alias("position"),
                      F.col("r.function").alias("function"), F.col("r.columnName").alias("column_name"),
                      F.lit(None).cast("string").alias("condition"), F.col("r.checkName").alias("check_name"),
                      F.col("r.params").alias("params"), F.col("r.multipleColumns").alias("multiple_columns"),
                      *[c for c in RULE_COLUMNS[9:]]))
    return analysers.unionByName(checks).select(*RULE_COLUMNS)


def column_names(schema: StructType) -> list[str]:
    """Names a rule may use: top-level fields and ``payload.<field>`` (exact case)."""
    names = list(schema.fieldNames())
    for f in schema.fields:
        if isinstance(f.dataType, StructType):
            names += [f"{f.name}.{g}" for g in f.dataType.fieldNames()]
    return names


def _json_list(c: Column) -> Column:
    return F.when(F.ltrim(c).startswith("["), F.from_json(c, "array<string>"))


def _named_columns() -> Column:
    """The columns a rule names: its column (or JSON list of columns) and its multiple columns."""
    fn, col, multi = F.col("function"), F.col("column_name"), F.col("multiple_columns")
    own = (F.when((F.col("kind") == "analyser") & (fn == "Compliance"), F.array().cast("array<string>"))
           .when(col.isNull(), F.array().cast("array<string>"))
           .otherwise(F.coalesce(_json_list(col), F.array(col))))
    extra = F.when((F.col("kind") == "check") & (fn != "isContainedIn") & multi.isNotNull(),
                   F.coalesce(_json_list(multi), F.array(multi))).otherwise(F.array().cast("array<string>"))
    return F.filter(F.concat(own, extra), lambda x: x.isNotNull())


def _is_number(c: Column) -> Column:
    return F.trim(c).rlike(DECIMAL_LITERAL)


def _bad_parameter() -> Column:
    params = F.from_json(F.col("params"), "map<string,string>", {"allowSingleQuotes": "false"})
    unparsable = F.col("params").isNotNull() & params.isNull()
    bad_bound = F.lit(False)
    for k in BOUND_KEYS:
        v = F.try_element_at(params, F.lit(k))
        bad_bound = bad_bound | F.coalesce(v.isNotNull() & ~_is_number(v), F.lit(False))

    def bad_quantile(v: Column) -> Column:
        number = F.when(_is_number(v), F.trim(v).cast("double"))
        return F.coalesce(number.isNull() | (number < 0) | (number > 1), F.lit(True))

    is_check = F.col("kind") == "check"
    analyser_bad = (F.col("function") == "ApproxQuantile") & bad_quantile(F.col("condition"))
    check_bad = (unparsable | bad_bound
                 | ((F.col("function") == "hasApproxQuantile")
                    & bad_quantile(F.try_element_at(params, F.lit("doubleValue")))))
    return F.when(is_check, check_bad).otherwise(analyser_bad)


def validate_rules(rules: DataFrame, schema: StructType) -> DataFrame:
    """``(spec_id, kind, position, function, status, reason)``: the first reason that applies, or accepted.

    Reasons in order: 'no source', 'unknown function' (names are
    case-sensitive), 'missing column' (against ``schema``), 'bad parameter'.
    """
    valid = F.array(*[F.lit(n) for n in column_names(schema)])
    known = F.when(F.col("kind") == "analyser", F.col("function").isin(*A.METRIC_NAMES)).otherwise(
        F.col("function").isin(*C.CHECK_FUNCTIONS))
    missing = F.exists(_named_columns(), lambda x: ~F.array_contains(valid, x))
    reason = (F.when(F.col("source_path").isNull(), F.lit("no source"))
              .when(~F.coalesce(known, F.lit(False)), F.lit("unknown function"))
              .when(missing, F.lit("missing column"))
              .when(_bad_parameter(), F.lit("bad parameter")))
    return rules.select("spec_id", "kind", "position", "function",
                        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
                        reason.alias("reason"))


# ------------------------------------------------------------ binding rules

def _cols(column_name: str | None, multiple: str | None = None) -> tuple:
    for text in (column_name, multiple):
        if text and text.strip().startswith("["):
            return tuple(json.loads(text))
    return (column_name,) if column_name else ()


def _check_columns(function: str, cols: tuple) -> tuple:
    """``cols``, if there are as many as ``function`` works on."""
    if not cols or not all(cols):
        raise ValueError(f"{function} names no column")
    if function in PAIRED and len(cols) != 2:
        raise ValueError(f"{function} takes two columns, not {len(cols)}")
    if function not in PAIRED and function in A.METRIC_NAMES and function not in A.FREQUENCY_KINDS and len(cols) != 1:
        raise ValueError(f"{function} takes one column, not {len(cols)}")
    return cols


def analyzer_from_rule(function: str, column_name: str | None, condition: str | None) -> A.Analyzer:
    """The metric that an accepted rule names; a ValueError says what it lacks."""
    if function == "Size":
        return A.Size()
    if function in ("Compliance", "PatternMatch") and not condition:
        raise ValueError(f"{function} has no condition")
    if function == "Compliance":
        return A.Compliance(column_name, condition)
    cols = _check_columns(function, _cols(column_name))
    if function == "PatternMatch":
        return A.PatternMatch(cols[0], condition)
    if function == "ApproxQuantile":
        return A.ApproxQuantile(cols[0], float(condition))
    return A.Analyzer(function, cols)


def constraint_from_rule(function: str, column_name: str | None, params: str | None,
                         multiple: str | None) -> C.Constraint:
    """The check that an accepted rule names; a ValueError says what it lacks."""
    p = json.loads(params) if params else {}
    lo = float(p["minValue"]) if p.get("minValue") not in (None, "") else None
    hi = float(p["maxValue"]) if p.get("maxValue") not in (None, "") else None
    col = column_name
    many = _cols(None, multiple) or _cols(column_name)
    if function == "hasSize":
        return C.has_size(lo if lo is not None else 0)
    _check_columns(function, many if function in PAIRED else _cols(column_name) or many)
    simple = {"isPrimaryKey": C.is_primary_key, "isComplete": C.is_complete, "isUnique": C.is_unique}
    if function in simple:
        return simple[function](col)
    if function == "hasCompleteness":
        return C.has_completeness(col, lo, hi)
    groups = {"areComplete": C.are_complete, "areAnyComplete": C.are_any_complete}
    if function in groups:
        return groups[function](many)
    banded_groups = {"haveCompleteness": C.have_completeness, "haveAnyCompleteness": C.have_any_completeness,
                     "hasDistinctness": C.has_distinctness, "hasUniqueness": C.has_uniqueness,
                     "hasMutualInformation": C.has_mutual_information, "hasCorrelation": C.has_correlation}
    if function in banded_groups:
        return banded_groups[function](many, lo, hi)
    stats = {"hasEntropy": C.has_entropy, "hasMinLength": C.has_min_length, "hasMaxLength": C.has_max_length,
             "hasMin": C.has_min, "hasMax": C.has_max, "hasMean": C.has_mean, "hasSum": C.has_sum,
             "hasStandardDeviation": C.has_standard_deviation, "hasApproxCountDistinct": C.has_approx_count_distinct,
             "containsCreditCardNumber": C.contains_credit_card_number, "containsEmail": C.contains_email,
             "containsURL": C.contains_url, "containsSocialSecurityNumber": C.contains_social_security_number,
             "isNonNegative": C.is_non_negative, "isPositive": C.is_positive}
    if function in stats:
        return stats[function](col, lo, hi)
    if function == "hasApproxQuantile":
        return C.has_approx_quantile(col, float(p["doubleValue"]), lo, hi)
    if function == "hasPattern":
        return C.has_pattern(col, p.get("pattern", ""), lo, hi)
    if function == "hasDataType":
        return C.has_data_type(col, p.get("DataType"), lo, hi)
    comparisons = {"isLessThan": C.is_less_than, "isLessThanOrEqualTo": C.is_less_than_or_equal_to,
                   "isGreaterThan": C.is_greater_than, "isGreaterThanOrEqualTo": C.is_greater_than_or_equal_to}
    if function in comparisons:
        return comparisons[function](many[0], many[1], lo, hi)
    if function == "isContainedIn":
        lower, upper = (None if p.get(k) is None else float(p[k]) for k in ("lowerBound", "upperBound"))
        if lower is not None or upper is not None:
            inc_lo, inc_hi = (str(p.get(k, "true")).strip().lower() != "false"
                              for k in ("includeLowerBound", "includeUpperBound"))
            return C.is_contained_in_range(col, lower, upper, inc_lo, inc_hi)
        values = json.loads(multiple) if multiple else []
        return C.is_contained_in(col, values, lo, hi)
    raise ValueError(f"unknown check {function!r}")


# ------------------------------------------------------------ running specs

def run_specs(spark: SparkSession, specs: DataFrame, load_source: Callable[[str, str], DataFrame],
              destination_root: str, history_path: str) -> DataFrame:
    """Run every spec: measure, check, write reports and metrics, save history.

    Only accepted rules run; a rejected one gives a row whose status says
    why, whether it was found before the run or could not be computed, and
    stops no other rule.  Specs reading the same source share one analysis.  Each spec writes ``checks`` (only when a check failed) and
    ``metrics`` under its destination, re-based under ``destination_root``,
    in its own format and save mode, and saves its metrics to the history
    under one run key tagged with the spec.  Returns one row per spec
    metric and check: ``(spec_id, kind, name, instance, value, status)``.

    Spec predicates are user SQL.  ``load_source`` should read in a
    :func:`~assay.session.lenient_session`, so that one malformed value makes
    its row non-compliant instead of failing the job.
    """
    rules = explode_rules(specs)
    # Bind every source once; sources that resolve to the same table share one analysis.
    bound: dict = {}
    for (path, fmt), group in _rules_by_source(rules).items():
        source = load_source(path, fmt)
        entry = bound.setdefault(id(source), (source, []))
        entry[1].extend(group)
    results = [_rejected(r, "no source") for r in rules.where("source_path is null").collect()]
    for source, group in bound.values():
        paths = sorted({r["source_path"] for r in group})
        validated = validate_rules(rules.where(F.col("source_path").isin(*paths)), source.schema)
        reasons = {(r["spec_id"], r["kind"], r["position"]): r["reason"] for r in validated.where("status = 'rejected'").collect()}
        refused = [(r, reasons.get((r["spec_id"], r["kind"], r["position"]))) for r in group]
        results += [_rejected(r, reason) for r, reason in refused if reason]
        results += _run_source(spark, source, [r for r, reason in refused if not reason], destination_root, history_path)
    return spark.createDataFrame(results, RESULT_SCHEMA)


def _rejected(rule, reason: str | Exception) -> tuple:
    """The result row of a rule that did not run."""
    lines = str(reason).strip().splitlines()
    return (rule["spec_id"], rule["kind"], rule["function"], rule["column_name"], None,
            f"Rejected: {lines[0] if lines else type(reason).__name__}")


def _measured(source: DataFrame, analyzers: list) -> tuple[dict, dict]:
    """Metric rows by metric key, and the error of each metric that can't be computed.

    All metrics share one analysis.  Only if that fails are they halved until
    the culprits stand alone, so one bad rule costs reruns but no other result.
    """
    metrics: dict = {}
    try:
        for r in A.run_analysis(source, analyzers).collect():
            metrics.setdefault(r["metric_key"], []).append(r)
        return metrics, {}
    except RULE_ERRORS as error:
        if len(analyzers) == 1:
            return {}, {analyzers[0].key: error}
    half = len(analyzers) // 2
    (metrics, errors), (more, others) = _measured(source, analyzers[:half]), _measured(source, analyzers[half:])
    return metrics | more, errors | others


def _rules_by_source(rules: DataFrame) -> dict:
    groups: dict = {}
    for r in rules.where(F.col("source_path").isNotNull()).collect():
        groups.setdefault((r["source_path"], r["source_format"]), []).append(r)
    return groups


def _run_source(spark, source: DataFrame, rules, destination_root: str, history_path: str) -> list:
    bound, out = [], []
    for r in rules:
        try:
            if r["kind"] == "analyser":
                bound.append((r, analyzer_from_rule(r["function"], r["column_name"], r["condition"]), None))
            else:
                check = constraint_from_rule(r["function"], r["column_name"], r["params"], r["multiple_columns"])
                bound.append((r, check.metric, check))
        except (ValueError, KeyError, IndexError, TypeError) as error:
            out.append(_rejected(r, error))
    if not bound:
        return out
    metrics, errors = _measured(source, list(dict.fromkeys(metric for _, metric, _ in bound)))
    out += [_rejected(r, errors[metric.key]) for r, metric, _ in bound if metric.key in errors]
    per_spec: dict = {}
    for r, metric, check in bound:
        if metric.key not in errors:
            entry = per_spec.setdefault(r["spec_id"], {"rule": r, "analyzers": [], "checks": []})
            entry["checks" if check else "analyzers"].append(check or metric)
    points, writes = [], []
    stamp = int(time.time() * 1000)
    for spec_id, e in per_spec.items():
        rule = e["rule"]
        rows = [(spec_id, "metric", m["name"], m["instance"], m["value"], None)
                for a in dict.fromkeys(e["analyzers"]) for m in metrics.get(a.key, []) if m["value"] is not None]
        checks = []
        for c in e["checks"]:
            found = metrics.get(c.metric.key)
            value = found[0]["value"] if found else None
            status = "Success" if c.holds_value(value) else "Failure"
            checks.append((spec_id, "check", c.label, c.metric.instance, value, status))
        out.extend(rows + checks)
        base = f"{destination_root}/{(rule['destination_path'] or f'spec_{spec_id}').lstrip('/')}"
        fmt, mode = rule["destination_format"] or "parquet", normalize_mode(rule["destination_mode"])
        if any(c[5] == "Failure" for c in checks):
            writes.append((spec_id, "check", f"{base}/checks", fmt, mode))
        if rows:
            writes.append((spec_id, "metric", f"{base}/metrics", fmt, mode))
        tags = {"spec_id": str(spec_id), "kind": "batch"}
        used = dict.fromkeys([a.key for a in e["analyzers"]] + [c.metric.key for c in e["checks"]])
        points += [(stamp, tags, m["entity"], m["instance"], m["name"], m["value"], key)
                   for key in used for m in metrics.get(key, []) if m["value"] is not None]
    results = spark.createDataFrame(out, RESULT_SCHEMA)
    # The per-spec outputs are small: submit their writes concurrently, those into one place one after another.
    places: dict = {}
    for write in writes:
        places.setdefault(write[2], []).append(write)

    def write_all(into: list) -> None:
        for spec_id, kind, path, fmt, mode in into:
            write_table(results.where((F.col("spec_id") == spec_id) & (F.col("kind") == kind)), path, fmt, mode)

    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        for done in [pool.submit(write_all, into) for into in places.values()]:
            done.result()
    if points:
        H.save_points(spark.createDataFrame(points, "dataset_date bigint, tags map<string,string>, entity string, "
                                                    "instance string, name string, value double, metric_key string"),
                      history_path)
    return out


# The declared schema of job-spec files: a JSON array of specs, each with rules, source and destination.
SPEC_FILE_SCHEMA = ("spec_id bigint, spec_name string, "
                    "Rules struct<Analysers:array<struct<function:string,columnName:string,condition:string>>,"
                    "Checks:array<struct<checkName:string,function:string,columnName:string,params:string,"
                    "multipleColumns:string>>>, Source struct<Path:string,Format:string>, "
                    "Destination struct<Path:string,Format:string,Mode:string>")


def read_spec_file(spark: SparkSession, path: str) -> DataFrame:
    """Job specs from JSON files (an array of specs per file) with a declared schema.

    Nested ``params`` objects and ``multipleColumns``/``columnName`` arrays
    are kept as JSON text, as the rule binders expect.
    """
    specs = spark.read.schema(SPEC_FILE_SCHEMA).option("multiLine", "true").json(path)
    # a spec without an id gets one from its content, so that specs keep separate outputs
    return specs.withColumn("spec_id", F.coalesce("spec_id", F.xxhash64(F.to_json(F.struct(*specs.columns)))))


def run_spec_file(spark: SparkSession, spec_path: str, destination_root: str, history_path: str,
                  source_options: dict | None = None) -> DataFrame:
    """Run every spec of a spec file against the files its ``Source`` names, with a profile per source.

    Sources are read with the declared landing schema; the profile of each
    source is written under ``<destination_root>/profiles``.
    """
    loaded: dict = {}
    session = lenient_session(spark)

    def load(path: str, fmt: str) -> DataFrame:
        key = (path, fmt)
        if key not in loaded:
            loaded[key] = read_landed(session, path, (fmt or "json").strip().lower(), options=source_options)
        return loaded[key]

    results = run_specs(spark, read_spec_file(spark, spec_path), load, destination_root, history_path)
    for i, ((path, fmt), source) in enumerate(loaded.items()):
        write_table(profile(source).withColumn("source_path", F.lit(path)),
                    f"{destination_root}/profiles/source={i}", "parquet", "overwrite")
    return results


# ------------------------------------------------------------ named jobs

def explode_spec_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule of every job spec, one row each, with the spec's source and destination."""
    return explode_rules(job_specs(spark, folder))


def spec_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule accepted or rejected (with the reason) against the landed record schema."""
    return validate_rules(explode_rules(job_specs(spark, folder)), envelopes(spark, folder).schema)


def spec_quality_run(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Run every job spec end to end over the landed records, writing reports and history.

    Every spec's source is bound to the folder's landed records, whose profile
    is written beside the reports.
    """
    root = destination or new_run_path(spark, "spec_quality_run")
    table = envelopes(lenient_session(spark), folder)
    write_table(profile(table), f"{root}/out/profile", "parquet", "overwrite")
    return run_specs(spark, job_specs(spark, folder), lambda path, fmt: table, f"{root}/out", f"{root}/history")


# ------------------------------------------------------------- reference SQL

_SPEC_COMMON = ("Source.Path AS source_path, Source.Format AS source_format, Destination.Path AS destination_path, "
                "Destination.Format AS destination_format, Destination.Mode AS destination_mode")

EXPLODE_SPEC_RULES_SQL = (
    "SELECT spec_id, 'analyser' AS kind, CAST(pos - 1 AS INTEGER) AS position, r.function AS function, "
    "r.columnName AS column_name, r.condition AS condition, CAST(NULL AS VARCHAR) AS check_name, "
    "CAST(NULL AS VARCHAR) AS params, CAST(NULL AS VARCHAR) AS multiple_columns, source_path, source_format, "
    "destination_path, destination_format, destination_mode FROM ("
    f"SELECT spec_id, {_SPEC_COMMON}, unnest(Rules.Analysers) AS r, "
    "unnest(generate_series(1, len(Rules.Analysers))) AS pos FROM job_specs WHERE len(Rules.Analysers) > 0) "
    "WHERE r IS NOT NULL "
    "UNION ALL "
    "SELECT spec_id, 'check', CAST(pos - 1 AS INTEGER), r.function, r.columnName, CAST(NULL AS VARCHAR), "
    "r.checkName, r.params, r.multipleColumns, source_path, source_format, destination_path, destination_format, "
    f"destination_mode FROM (SELECT spec_id, {_SPEC_COMMON}, unnest(Rules.Checks) AS r, "
    "unnest(generate_series(1, len(Rules.Checks))) AS pos FROM job_specs WHERE len(Rules.Checks) > 0) "
    "WHERE r IS NOT NULL")


def _validation_sql(valid_names) -> str:
    names = ", ".join(f"'{n}'" for n in valid_names)
    metrics = ", ".join(f"'{n}'" for n in A.METRIC_NAMES)
    checks = ", ".join(f"'{n}'" for n in C.CHECK_FUNCTIONS)
    dec = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"

    def as_list(c: str) -> str:
        return (f"CASE WHEN ltrim({c}) LIKE '[%' THEN from_json({c}, '[\"VARCHAR\"]') "
                f"ELSE [{c}] END")

    def bad_number(v: str) -> str:
        return f"({v} IS NOT NULL AND NOT regexp_matches(trim({v}), {dec}))"

    def bad_quantile(v: str) -> str:
        return (f"({v} IS NULL OR NOT regexp_matches(trim({v}), {dec}) "
                f"OR TRY_CAST(trim({v}) AS DOUBLE) < 0 OR TRY_CAST(trim({v}) AS DOUBLE) > 1)")

    bounds = " OR ".join(bad_number(f"json_extract_string(params, '$.{k}')") for k in BOUND_KEYS)
    return (
        "SELECT spec_id, kind, position, function, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END "
        "AS status, reason FROM (SELECT *, CASE "
        "WHEN source_path IS NULL THEN 'no source' "
        f"WHEN function IS NULL OR NOT (CASE WHEN kind = 'analyser' THEN function IN ({metrics}) "
        f"ELSE function IN ({checks}) END) THEN 'unknown function' "
        f"WHEN len(list_filter(named, lambda x: x IS NOT NULL AND NOT list_contains([{names}], x))) > 0 "
        "THEN 'missing column' "
        f"WHEN kind = 'analyser' AND function = 'ApproxQuantile' AND {bad_quantile('condition')} THEN 'bad parameter' "
        "WHEN kind = 'check' AND params IS NOT NULL AND NOT (json_valid(params) AND json_type(params) = 'OBJECT') "
        "THEN 'bad parameter' "
        f"WHEN kind = 'check' AND params IS NOT NULL AND ({bounds}) THEN 'bad parameter' "
        "WHEN kind = 'check' AND function = 'hasApproxQuantile' AND "
        f"{bad_quantile(chr(40) + 'CASE WHEN json_valid(params) THEN json_extract_string(params, ' + chr(39) + '$.doubleValue' + chr(39) + ') END' + chr(41))} "
        "THEN 'bad parameter' END AS reason FROM ("
        "SELECT *, list_concat("
        f"CASE WHEN (kind = 'analyser' AND function = 'Compliance') OR column_name IS NULL THEN [] "
        f"ELSE {as_list('column_name')} END, "
        f"CASE WHEN kind = 'check' AND function <> 'isContainedIn' AND multiple_columns IS NOT NULL "
        f"THEN {as_list('multiple_columns')} ELSE [] END) AS named "
        f"FROM ({EXPLODE_SPEC_RULES_SQL})))")


# Columns of the landed records that rules may name: the envelope fields and every payload field.
_ENVELOPE_NAMES = (["source_file", "ingested_at", "address", "transactionId", "payload", "contextId", "telemetry"]
                   + [f"payload.{f}" for f in PAYLOAD_FIELDS])

SPEC_VALIDATION_SQL = _validation_sql(_ENVELOPE_NAMES)
