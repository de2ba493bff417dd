"""Jobs over raw landed file bodies: records out, unusable files quarantined.

Every landed file appears exactly once: either as its records in
``parse_raw_files`` or with a reason in ``quarantine_raw_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.operators.checks import evaluate
from assay.plans.envelope_checks import SHIPPED_CHECKS
from assay.sources import raw_json
from assay.sources.files import read_landed, start_table
from assay.sources.sinks import write_table
from assay.sources.tables import raw_files


def parse_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bodies read as whole-file JSON with the declared envelope fields, one row per record."""
    return raw_json.records_of(raw_json.parse_bodies(raw_files(spark, folder)))


def quarantine_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that yield no record, with the reason (empty or malformed)."""
    return raw_json.quarantined(raw_json.parse_bodies(raw_files(spark, folder)))


def batch_landing_checks(spark: SparkSession, landing: str, results: str) -> DataFrame:
    """The shipped checks over all files of a landing folder, read as one batch.

    ``results`` is the path of a new result table, which is started empty and
    then gets the outcome as batch 0.
    """
    outcome = evaluate(read_landed(spark, landing), SHIPPED_CHECKS)
    start_table(outcome, results)
    write_table(outcome.withColumn("batchID", F.lit(0).cast("long")), results)
    return spark.read.parquet(results)


# Reference SQL: which files give no record, by the same three document forms.
_BODY = "regexp_replace(body, '^\\x{FEFF}', '')"
_LINES = f"list_filter(string_split({_BODY}, chr(10)), lambda l: trim(l, ' ' || chr(9) || chr(13)) <> '')"
_WHOLE_TYPE = f"CASE WHEN json_valid({_BODY}) THEN json_type({_BODY}) END"
_WHOLE_OK = (f"({_WHOLE_TYPE} = 'OBJECT' OR ({_WHOLE_TYPE} = 'ARRAY' AND "
             f"len(list_filter(CASE WHEN json_valid({_BODY}) THEN CAST(json_extract({_BODY}, '$[*]') AS JSON[]) END, "
             "lambda e: json_type(e) = 'OBJECT')) > 0))")
_LINES_OK = (f"(NOT json_valid({_BODY}) AND len({_LINES}) >= 2 AND "
             f"len(list_filter({_LINES}, lambda l: coalesce(CASE WHEN json_valid(l) THEN json_type(l) END, '') "
             "<> 'OBJECT')) = 0)")

QUARANTINE_RAW_FILES_SQL = (
    "SELECT source_file, modified_at, CASE WHEN body IS NULL OR regexp_matches(" + _BODY + ", '^\\s*$') "
    "THEN 'empty' ELSE 'malformed' END AS issue FROM raw_files "
    f"WHERE body IS NULL OR NOT coalesce({_WHOLE_OK} OR {_LINES_OK}, false)")


def _field(name: str) -> str:
    kind = f"json_type(r, '$.{name}')"
    return (f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(r, '$.{name}') "
            f"WHEN {kind} IS NULL OR {kind} = 'NULL' THEN NULL "
            f"ELSE CAST(json_extract(r, '$.{name}') AS VARCHAR) END AS {name}")


PARSE_RAW_FILES_SQL = (
    "WITH b AS (SELECT source_file, " + _BODY + " AS t, body FROM raw_files), "
    "docs AS ("
    f"SELECT source_file, 0 AS position, t AS r FROM b WHERE {_WHOLE_TYPE.replace(_BODY, 't')} = 'OBJECT' "
    "UNION ALL SELECT source_file, pos - 1, e FROM (SELECT source_file, "
    "unnest(CAST(json_extract(t, '$[*]') AS JSON[])) AS e, unnest(generate_series(1, CAST(json_array_length(t) AS BIGINT))) AS pos "
    f"FROM b WHERE {_WHOLE_TYPE.replace(_BODY, 't')} = 'ARRAY') WHERE json_type(e) = 'OBJECT' "
    "UNION ALL SELECT source_file, pos - 1, l FROM (SELECT source_file, "
    f"unnest({_LINES.replace(_BODY, 't')}) AS l, unnest(generate_series(1, len({_LINES.replace(_BODY, 't')}))) "
    f"AS pos FROM b WHERE {_LINES_OK.replace(_BODY, 't')})) "
    "SELECT source_file, CAST(position AS INTEGER) AS position, "
    + ", ".join(_field(c) for c in ("address", "transactionId", "contextId", "telemetry")) + " FROM docs")
