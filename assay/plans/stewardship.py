"""Jobs for those who look after the ledger's data: what to repair, what is missing, what has changed.

Each takes ``(spark, folder)`` and reads the folder's landed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assay.functions.compare import comparable
from assay.operators import checks as C
from assay.operators import things as T
from assay.operators.drift import weekly_drift
from assay.operators.replays import reconcile
from assay.operators.suggest import suggest_checks as suggested
from assay.operators.violations import record_violations as violations
from assay.plans.envelope_metrics import KNOWN_CURRENCIES, _num
from assay.operators.records import PAYLOAD_FIELDS
from assay.plans.records import ENTITY_ROUTING_SQL, _strict
from assay.session import new_run_path
from assay.sources.landed_fields import landed_fields
from assay.sources.sinks import write_table
from assay.sources.tables import envelopes, raw_files, read_table

# The checks whose breaking records are listed for repair.
REPAIR_CHECKS = [
    C.is_complete("telemetry"),
    C.is_unique("transactionId"),
    C.has_pattern("payload.agreementNumber", "^[0-9a-f]{8}$", 0.9, 1.1, label="hasPattern(payload.agreementNumber)"),
    C.is_non_negative("payload.balance", 0.9, 1.1, label="isNonNegative(payload.balance)"),
    C.is_contained_in("payload.currencyCode", KNOWN_CURRENCIES, label="isContainedIn(payload.currencyCode)"),
]

# Coded fields whose mix of values is watched.
DRIFT_FIELDS = ("payload.objectClass", "payload.accountName", "payload.currencyCode", "payload.country", "payload.status")


def record_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records that make a check fail, each with the checks it breaks."""
    return violations(envelopes(spark, folder), REPAIR_CHECKS, F.col("source_file"))


def entity_current_state(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """The newest state of every agreement, component, coverage and account, however often and late it landed.

    Under ``destination`` (a fresh run folder by default) the states are
    saved for the next run to build on, and records that name no thing are
    kept aside.
    """
    root = destination or new_run_path(spark, "entity_current_state")
    records = T.identified(envelopes(spark, folder))
    write_table(records.where("not named").drop("named"), f"{root}/unnamed", "parquet", "errorifexists")
    write_table(T.newest(T.landings(records)), f"{root}/states", "parquet", "errorifexists")
    return T.current_state(spark.read.parquet(f"{root}/states"))


def entity_history(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Every state that each agreement, component, coverage and account has had, with the period it held.

    Records that name no thing or have no stamp are kept aside under ``destination``.
    """
    table = envelopes(spark, folder)
    payload = StructType([f for f in table.schema["payload"].dataType.fields if f.name != "sysAudit"])
    fields = F.struct(*[comparable(F.col("payload").getField(f.name), f.dataType).alias(f.name) for f in payload.fields])
    records = T.identified(table, F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256).alias("content"))
    usable = F.col("named") & F.col("stamp").isNotNull()
    aside = f"{destination or new_run_path(spark, 'entity_history')}/aside"
    write_table(records.where(~usable).drop("content"), aside, "parquet", "errorifexists")
    return T.states_over_time(records.where(usable))


def replay_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every replayed record beside the one it repeats: new, lost, changed or the same."""
    return reconcile(read_table(spark, folder, "replays"), envelopes(spark, folder))


def landed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the landed files, with its types and whether the declared schema knows it."""
    return landed_fields(raw_files(spark, folder), envelopes(spark, folder).schema)


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Components, coverages and accounts whose parent record never landed."""
    return T.orphans(T.identified(envelopes(spark, folder)))


def weekly_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the mix of values in each coded field moved since the week before."""
    return weekly_drift(envelopes(spark, folder), DRIFT_FIELDS)


def suggest_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Checks that the landed records pass, as a start for a job spec."""
    return suggested(envelopes(spark, folder))


# ------------------------------------------------------------- reference SQL

_CURRENCIES = ", ".join(f"'{c}'" for c in KNOWN_CURRENCIES)

RECORD_VIOLATIONS_SQL = (
    "SELECT source_reference, broken FROM (SELECT source_file AS source_reference, list_filter(["
    "CASE WHEN telemetry IS NULL THEN 'isComplete(telemetry)' END, "
    "CASE WHEN transactionId IS NOT NULL AND count(*) OVER (PARTITION BY transactionId) > 1 THEN 'isUnique(transactionId)' END, "
    "CASE WHEN NOT coalesce(regexp_matches(payload.agreementNumber, '^[0-9a-f]{8}$'), false) "
    "THEN 'hasPattern(payload.agreementNumber)' END, "
    f"CASE WHEN {_num('payload.balance')} < 0 THEN 'isNonNegative(payload.balance)' END, "
    f"CASE WHEN payload.currencyCode NOT IN ({_CURRENCIES}) THEN 'isContainedIn(payload.currencyCode)' END"
    "], lambda x: x IS NOT NULL) AS broken FROM envelopes) WHERE len(broken) > 0")

_IDENTIFIED = (
    "(SELECT e.entity, e.source_reference, v.ingested_at, v.payload.agreementNumber AS agreement_number, "
    "v.payload.agreementComponentId AS agreement_component_id, v.payload.coverageId AS coverage_id, "
    f"v.payload.accountId AS account_id, {_strict('v.payload.sysAudit.sysTxDateStamp')} AS stamp "
    f"FROM ({ENTITY_ROUTING_SQL}) e JOIN envelopes v ON v.source_file = e.source_reference WHERE e.entity <> 'quarantine')")

_ACCOUNT = "entity LIKE 'holding_account%'"

ENTITY_CURRENT_STATE_SQL = (
    "SELECT entity, agreement_number, component, coverage, account, source_reference, landings, "
    "timezone('UTC', first_landed), timezone('UTC', last_landed) FROM (SELECT *, count(*) OVER thing AS landings, "
    "min(ingested_at) OVER thing AS first_landed, max(ingested_at) OVER thing AS last_landed, row_number() OVER "
    "(PARTITION BY entity, agreement_number, component, coverage, account "
    "ORDER BY stamp DESC NULLS LAST, ingested_at DESC, source_reference DESC) AS place FROM (SELECT *, "
    "CASE WHEN entity <> 'agreement' THEN agreement_component_id END AS component, "
    f"CASE WHEN entity = 'coverage' OR {_ACCOUNT} THEN coverage_id END AS coverage, "
    f"CASE WHEN {_ACCOUNT} THEN account_id END AS account FROM {_IDENTIFIED}) WHERE CASE entity WHEN 'agreement' THEN true "
    "WHEN 'agreement_component' THEN component IS NOT NULL WHEN 'coverage' THEN coverage IS NOT NULL ELSE account IS NOT NULL END "
    "WINDOW thing AS (PARTITION BY entity, agreement_number, component, coverage, account)) WHERE place = 1")

ORPHAN_RECORDS_SQL = (
    f"WITH r AS {_IDENTIFIED}, c AS (SELECT *, CASE WHEN entity = 'agreement_component' THEN 'agreement' WHEN entity = 'coverage' "
    "THEN 'agreement_component' WHEN coverage_id IS NOT NULL THEN 'coverage' WHEN agreement_component_id IS NOT NULL "
    "THEN 'agreement_component' ELSE 'agreement' END AS parent FROM r WHERE entity <> 'agreement') "
    "SELECT source_reference, entity, parent FROM c WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.entity = c.parent "
    "AND r.agreement_number = c.agreement_number AND (c.parent = 'agreement' OR r.agreement_component_id = c.agreement_component_id) "
    "AND (c.parent <> 'coverage' OR r.coverage_id = c.coverage_id))")

_WEEK = "CAST(date_trunc('week', timezone('UTC', ingested_at)) AS DATE)"
_FIELD_VALUES = " UNION ALL ".join(f"SELECT '{f}' AS field, {_WEEK} AS week, {f} AS value FROM envelopes" for f in DRIFT_FIELDS)

WEEKLY_VALUE_DRIFT_SQL = (
    f"WITH v AS ({_FIELD_VALUES}), w AS (SELECT field, week, count(*) AS records, lag(week) OVER (PARTITION BY field ORDER BY week) "
    "AS before FROM v GROUP BY field, week), s AS (SELECT v.field, v.week, v.value, count(*) / any_value(w.records) AS share FROM v "
    "JOIN w ON v.field = w.field AND v.week = w.week GROUP BY v.field, v.week, v.value), pairs AS ("
    "SELECT w.field, w.week, s.value, s.share AS now, 0 AS earlier FROM w JOIN s ON s.field = w.field AND s.week = w.week UNION ALL "
    "SELECT w.field, w.week, s.value, 0, s.share FROM w JOIN s ON s.field = w.field AND s.week = w.before), moved AS ("
    "SELECT field, week, value, abs(sum(now) - sum(earlier)) AS change FROM pairs GROUP BY field, week, value) "
    "SELECT w.field, w.week, w.records, CASE WHEN w.before IS NOT NULL THEN max(change) END FROM w JOIN moved "
    "ON moved.field = w.field AND moved.week = w.week GROUP BY w.field, w.week, w.records, w.before")


def _fixed(side: str, field: str) -> str:
    """A payload field with its maps as sorted entries."""
    value = f"{side}.{field}"
    if field == "underwritingParameters":
        return f"list_sort(map_entries({value}))"
    if field == "investmentOptions":
        return (f"CASE WHEN {value} IS NOT NULL THEN {{'a': list_sort(map_entries({value}.allocation)), 'b': {value}.amount, "
                f"'c': {value}.objectClass, 'd': {value}.type}} END")
    return value


_CONTENT = "{" + ", ".join(f"'{f}': {_fixed('v.payload', f)}" for f in PAYLOAD_FIELDS if f != "sysAudit") + "}"

ENTITY_HISTORY_SQL = (
    "WITH n AS (SELECT r.entity, r.agreement_number, CASE WHEN entity <> 'agreement' THEN agreement_component_id END AS component, "
    f"CASE WHEN entity = 'coverage' OR {_ACCOUNT} THEN coverage_id END AS coverage, CASE WHEN {_ACCOUNT} THEN account_id END AS account, "
    f"r.stamp, r.ingested_at, r.source_reference, {_CONTENT} AS content FROM {_IDENTIFIED} r JOIN envelopes v "
    "ON v.source_file = r.source_reference WHERE r.stamp IS NOT NULL), "
    "l AS (SELECT * FROM n WHERE CASE entity WHEN 'agreement' THEN true WHEN 'agreement_component' THEN component IS NOT NULL "
    "WHEN 'coverage' THEN coverage IS NOT NULL ELSE account IS NOT NULL END QUALIFY row_number() OVER (PARTITION BY entity, "
    "agreement_number, component, coverage, account, stamp ORDER BY ingested_at DESC, source_reference DESC) = 1), "
    "b AS (SELECT * FROM (SELECT *, row_number() OVER thing AS place, lag(content) OVER thing AS before FROM l WINDOW thing AS "
    "(PARTITION BY entity, agreement_number, component, coverage, account ORDER BY stamp)) WHERE place = 1 OR content IS DISTINCT FROM before) "
    "SELECT entity, agreement_number, component, coverage, account, stamp, lead(stamp) OVER (PARTITION BY entity, agreement_number, "
    "component, coverage, account ORDER BY stamp), source_reference FROM b")

_CHANGED = ", ".join(f"CASE WHEN {_fixed('r.payload', f)} IS DISTINCT FROM {_fixed('o.payload', f)} THEN '{f}' END" for f in sorted(PAYLOAD_FIELDS))

REPLAY_RECONCILIATION_SQL = (
    "SELECT source_reference, original, CASE WHEN original IS NULL THEN 'new' WHEN lost THEN 'lost' WHEN len(changed) > 0 THEN 'changed' "
    "ELSE 'same' END AS outcome, changed FROM (SELECT r.source_file AS source_reference, o.source_file AS original, "
    "r.payload IS NULL AND o.payload IS NOT NULL AS lost, CASE WHEN o.source_file IS NOT NULL THEN "
    f"list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed FROM replays r LEFT JOIN envelopes o "
    "ON o.transactionId = r.transactionId AND o.ingested_at <= r.ingested_at "
    "QUALIFY row_number() OVER (PARTITION BY r.source_file ORDER BY o.ingested_at DESC NULLS LAST, o.source_file DESC) = 1)")
