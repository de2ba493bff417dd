"""Jobs that reshape landed ledger records into normalized and per-entity tables.

All of them are narrow projections and filters over the ``envelopes`` table
(no shuffle); the routing job writes every entity table and the quarantine
in one partitioned write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.operators import entities as E
from assay.operators import records as R
from assay.plans.envelope_metrics import _num, _union
from assay.session import new_run_path
from assay.sources.tables import envelopes


def _routed(spark: SparkSession, folder: str) -> DataFrame:
    return E.route(R.normalize(envelopes(spark, folder)))


def normalize_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each landed record: lifted, renamed, strictly dated, with its source file."""
    return R.normalize(envelopes(spark, folder))


def entity_routing(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Route every record to one entity table or quarantine, and write all of them.

    The tables are written once, partitioned by entity, under ``destination``
    (a fresh run folder by default); the result lists each record's entity
    and issue, read back from what was written.
    """
    path = E.write_routed(_routed(spark, folder), destination or new_run_path(spark, "entity_routing"))
    return spark.read.parquet(path).select("source_reference", "entity", "issue")


def entity_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """The agreement entity table."""
    return E.entity_table(_routed(spark, folder), "agreement")


def entity_agreement_component(spark: SparkSession, folder: str) -> DataFrame:
    """The agreement component entity table."""
    return E.entity_table(_routed(spark, folder), "agreement_component")


def entity_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The coverage entity table, with its derived row-id, status-list and parameter columns."""
    return E.entity_table(_routed(spark, folder), "coverage")


def entity_holding_account(spark: SparkSession, folder: str) -> DataFrame:
    """Holding accounts other than paid-to-date and fund accounts."""
    return E.entity_table(_routed(spark, folder), "holding_account")


def entity_holding_account_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Paid-to-date holding accounts."""
    return E.entity_table(_routed(spark, folder), "holding_account_paid")


def entity_holding_account_fund(spark: SparkSession, folder: str) -> DataFrame:
    """Fund holding accounts, with their pending transactions."""
    return E.entity_table(_routed(spark, folder), "holding_account_fund")


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records no entity accepts, with their issues and the original payload."""
    return E.quarantine_table(_routed(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records counted per issue and record class.

    A daily glance at what the router rejects and why, without scanning the
    quarantine table row by row.
    """
    rejected = E.quarantine_table(_routed(spark, folder))
    return rejected.groupBy("issue", "object_class").agg(F.count(F.lit(1)).alias("records"))


def entity_drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage and account entity rows without their configured drop sets, from one scan.

    Tables of different shapes are returned together as
    ``(entity, source_reference, kept_columns, record)`` where ``record`` is
    the kept columns as JSON text.
    """
    routed = _routed(spark, folder).where(F.col("entity").isin(*E.DROP_COLUMNS))
    kept = {name: [c for c in E.ENTITY_BY_NAME[name].columns if c not in E.DROP_COLUMNS[name]]
            for name in E.DROP_COLUMNS}
    names = record = None
    for name, cols in kept.items():
        entity = E.ENTITY_BY_NAME[name]
        here = F.col("entity") == name
        listed = F.array(*[F.lit(c) for c in cols])
        text = F.to_json(F.struct(*[E.entity_column(routed, entity, c) for c in cols]))
        names = F.when(here, listed) if names is None else names.when(here, listed)
        record = F.when(here, text) if record is None else record.when(here, text)
    return routed.select("entity", "source_reference", names.alias("kept_columns"), record.alias("record"))


def filter_known_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose class is one of the six configured entity class names."""
    return E.known_classes(envelopes(spark, folder))


def explode_pending_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pending transaction of each record."""
    return R.explode_pending_transactions(envelopes(spark, folder))


def explode_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per contact of each record."""
    return R.explode_contacts(envelopes(spark, folder))


def explode_premium_modifiers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per base-premium modifier of each record."""
    return R.explode_premium_modifiers(envelopes(spark, folder))


def explode_fund_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fund allocation in each record's investment options."""
    return R.explode_fund_allocations(envelopes(spark, folder))


def parse_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Holding-account balances split by account kind into typed values."""
    return R.parse_balances(envelopes(spark, folder))


def compact_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry validity, compact JSON text and lengths before and after."""
    return R.compact_telemetry(envelopes(spark, folder))


# ------------------------------------------------------------- reference SQL

_KNOWN = ", ".join(f"'{c}'" for c in E.KNOWN_CLASSES)
_COVERAGE = ", ".join(f"'{c}'" for c in E.COVERAGE_CLASSES)

FILTER_KNOWN_CLASSES_SQL = (f"SELECT source_file AS source_reference, payload.objectClass AS object_class "
                            f"FROM envelopes WHERE payload.objectClass IN ({_KNOWN})")

_ISSUE = ("nullif(concat_ws('; ', "
          f"CASE WHEN payload.objectClass IS NULL OR payload.objectClass NOT IN ({_KNOWN}) THEN 'unknown class' END, "
          "CASE WHEN payload.agreementNumber IS NULL THEN 'missing agreement_number' END, "
          f"CASE WHEN payload.objectClass = '{E.HOLDING_ACCOUNT_CLASS}' AND payload.accountName IS NULL "
          "THEN 'missing account_name' END), '')")

ENTITY_ROUTING_SQL = (
    f"SELECT source_file AS source_reference, CASE WHEN {_ISSUE} IS NOT NULL THEN 'quarantine' "
    f"WHEN payload.objectClass = '{E.AGREEMENT_CLASS}' THEN 'agreement' "
    f"WHEN payload.objectClass = '{E.COMPONENT_CLASS}' THEN 'agreement_component' "
    f"WHEN payload.objectClass IN ({_COVERAGE}) THEN 'coverage' "
    f"WHEN payload.accountName = '{E.PAID_TO_DATE_ACCOUNT}' THEN 'holding_account_paid' "
    f"WHEN payload.accountName = '{E.FUND_ACCOUNT}' THEN 'holding_account_fund' "
    f"ELSE 'holding_account' END AS entity, {_ISSUE} AS issue FROM envelopes")

EXPLODE_PREMIUM_MODIFIERS_SQL = (
    "SELECT source_reference, CAST(pos - 1 AS INTEGER) AS position, agreement_number, coverage_id, "
    "m.premiumModifierName AS name, " + _num("m.premiumModifierPerc") + " AS perc, "
    + _num("m.premiumModifierExcess") + " AS excess FROM ("
    "SELECT source_file AS source_reference, payload.agreementNumber AS agreement_number, "
    "payload.coverageId AS coverage_id, unnest(payload.basePremiumModifiers) AS m, "
    "unnest(generate_series(1, len(payload.basePremiumModifiers))) AS pos FROM envelopes "
    "WHERE len(payload.basePremiumModifiers) > 0)")

EXPLODE_FUND_ALLOCATIONS_SQL = (
    "SELECT source_reference, e.key AS fund_id, agreement_number, coverage_id, CAST(e.value AS DOUBLE) AS allocation, "
    "amount, option_type FROM (SELECT source_file AS source_reference, payload.agreementNumber AS agreement_number, "
    "payload.coverageId AS coverage_id, " + _num("payload.investmentOptions.amount") + " AS amount, "
    "payload.investmentOptions.type AS option_type, unnest(map_entries(payload.investmentOptions.allocation)) AS e "
    "FROM envelopes WHERE cardinality(payload.investmentOptions.allocation) > 0)")

QUARANTINE_KEYS_SQL = _union([
    f"SELECT source_file AS source_reference, payload.objectClass AS object_class, payload.accountName AS account_name, "
    f"{_ISSUE} AS issue FROM envelopes WHERE {_ISSUE} IS NOT NULL"])

_STRICT_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}[+-][0-9]{4}$"


def _strict(c: str) -> str:
    return (f"timezone('UTC', CASE WHEN regexp_matches({c}, '{_STRICT_SHAPE}') "
            f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g%z') END)")


EXPLODE_PENDING_TRANSACTIONS_SQL = (
    "SELECT source_reference, CAST(pos - 1 AS INTEGER) AS position, agreement_number, account_id, "
    "t.type AS type, t.sourceAccountId AS source_account_id, " + _num("t.amount") + " AS amount, "
    + _num("t.units") + " AS units, " + _strict("t.date") + " AS date FROM ("
    "SELECT source_file AS source_reference, payload.agreementNumber AS agreement_number, "
    "payload.accountId AS account_id, unnest(payload.pendingTransactions) AS t, "
    "unnest(generate_series(1, len(payload.pendingTransactions))) AS pos FROM envelopes "
    "WHERE len(payload.pendingTransactions) > 0)")

EXPLODE_CONTACTS_SQL = (
    "SELECT source_reference, CAST(pos - 1 AS INTEGER) AS position, agreement_number, agreement_component_id, "
    "coverage_id, c.contactId AS contact_id, c.crmId AS crm_id, c.contactType AS contact_type, c.gender AS gender, "
    + _strict("c.dateOfBirth") + " AS date_of_birth FROM ("
    "SELECT source_file AS source_reference, payload.agreementNumber AS agreement_number, "
    "payload.agreementComponentId AS agreement_component_id, payload.coverageId AS coverage_id, "
    "unnest(payload.contacts.contact) AS c, unnest(generate_series(1, len(payload.contacts.contact))) AS pos "
    "FROM envelopes WHERE len(payload.contacts.contact) > 0)")

COMPACT_TELEMETRY_SQL = (
    "SELECT source_file, valid, compact AS telemetry_compact, CAST(length(telemetry) AS INTEGER) AS length_before, "
    "CAST(length(compact) AS INTEGER) AS length_after FROM (SELECT source_file, telemetry, valid, "
    "CASE WHEN valid THEN regexp_replace(telemetry, '(\"(?:[^\"\\\\]|\\\\.)*\")|\\s+', '\\1', 'g') END "
    "AS compact FROM (SELECT source_file, telemetry, CASE WHEN telemetry IS NOT NULL THEN "
    "json_valid(telemetry) AND regexp_matches(telemetry, '^\\s*[{]') END AS valid FROM envelopes))")

_DEC = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_ISO = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _decimal(c: str) -> str:
    return f"TRY_CAST(CASE WHEN regexp_matches(trim({c}), '{_DEC}') THEN trim({c}) END AS DECIMAL(38,19))"


_PAID = "regexp_replace(b, '\\[UTC\\]$', '')"

_UNITS = "json_extract_string(b, '$.units')"
_ALLOCATION = "json_extract_string(b, '$.allocation')"

PARSE_BALANCES_SQL = (
    "SELECT source_reference, account_name, kind, amount, units, allocation, paid_to, "
    "CASE kind WHEN 'amount' THEN amount IS NOT NULL WHEN 'fund' THEN units IS NOT NULL OR allocation IS NOT NULL "
    "ELSE paid_to IS NOT NULL END AS parsed FROM ("
    "SELECT source_reference, account_name, kind, "
    f"CASE WHEN kind = 'amount' THEN {_decimal('b')} END AS amount, "
    f"CASE WHEN kind = 'fund' AND json_valid(b) THEN {_decimal(_UNITS)} END AS units, "
    f"CASE WHEN kind = 'fund' AND json_valid(b) THEN {_num(_ALLOCATION)} END AS allocation, "
    f"CASE WHEN kind = 'paid_to_date' AND regexp_matches({_PAID}, '{_ISO}') "
    f"THEN timezone('UTC', TRY_CAST({_PAID} AS TIMESTAMPTZ)) END AS paid_to FROM ("
    "SELECT source_file AS source_reference, payload.accountName AS account_name, payload.balance AS b, "
    "CASE WHEN payload.accountName = 'PX_ACT_FUND' THEN 'fund' WHEN payload.accountName = 'PX_ACT_PAIDTODATE' "
    "THEN 'paid_to_date' ELSE 'amount' END AS kind FROM envelopes "
    "WHERE payload.objectClass = 'ins.core.models.HoldingAccount' AND payload.balance IS NOT NULL))")

QUARANTINE_SUMMARY_SQL = (
    f"SELECT issue, object_class, count(*) AS records FROM (SELECT {_ISSUE} AS issue, "
    "payload.objectClass AS object_class FROM envelopes) WHERE issue IS NOT NULL GROUP BY issue, object_class")
