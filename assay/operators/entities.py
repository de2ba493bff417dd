"""Entity routing: send every normalized record to one entity table or to quarantine.

One generic router, configured with the entity definitions below, assigns
each row an ``entity`` and, for rejected rows, an ``issue``.  Writing the
routed rows partitioned by ``entity`` produces every entity table and the
quarantine table in a single scan and a single write; each entity table is
then a partition-pruned projection of that layout, and the row counts of
all outputs add up to the input by construction.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Record classes, exactly as they are spelled in landed records.
AGREEMENT_CLASS = "ins.core.models.Agreement"
COMPONENT_CLASS = "ins.core.models.AgreementComponent"
HOLDING_ACCOUNT_CLASS = "ins.core.models.HoldingAccount"
COVERAGE_CLASSES = ("ins.core.models.Coverage", "ins.tech.model.Coverage", "ins.models.Coverage")
KNOWN_CLASSES = (AGREEMENT_CLASS, COMPONENT_CLASS, HOLDING_ACCOUNT_CLASS) + COVERAGE_CLASSES
PAID_TO_DATE_ACCOUNT = "PX_ACT_PAIDTODATE"
FUND_ACCOUNT = "PX_ACT_FUND"

AUDIT_COLUMNS = ("sysAudit_object_class", "sysAudit_sys_endpoint_method", "sysAudit_sys_endpoint_uri",
                 "sysAudit_sys_endpoint_version", "sysAudit_sys_tx_date_stamp", "sysAudit_sys_request_reference")

QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = ("source_reference", "object_class", "account_name", "issue", "payload")


@dataclass(frozen=True)
class Entity:
    """An entity table: which rows it takes and which columns it keeps, in order.

    ``derived`` names output columns computed from other normalized columns.
    """

    name: str
    classes: tuple
    columns: tuple
    account_names: tuple = ()
    exclude_account_names: tuple = ()
    derived: dict = field(default_factory=dict)


_ACCOUNT_BASE = ("source_reference", "object_class", "agreement_number", "agreement_component_id", "coverage_id",
                 "account_id", "account_name", "balance")

ENTITIES = (
    Entity("agreement", (AGREEMENT_CLASS,),
           ("source_reference", "agreement_holder", "agreement_number", "agreement_status", "country",
            "inception_date", "issue_date", "object_class") + AUDIT_COLUMNS + ("payload",)),
    Entity("agreement_component", (COMPONENT_CLASS,),
           ("source_reference", "object_class", "agreement_number", "agreement_component_id",
            "agreement_component_status", "country", "inception_date", "issue_date") + AUDIT_COLUMNS + ("payload",)),
    Entity("coverage", COVERAGE_CLASSES,
           ("source_reference", "agreement_number", "agreement_component_id", "coverage_id", "asset", "auto_renew",
            "base_premium_amount", "base_premium_rate", "base_premium_rate_table_row_id", "billing_method",
            "billing_mode", "coverage_statuses", "effective_end_date", "face_amount", "final_premium_amount",
            "inception_date", "issue_date", "is_rider", "rider_ref", "no_claim_discount_applied",
            "no_claim_discount_rate", "tax_rate", "underwriting_parameters_json", "object_class")
           + AUDIT_COLUMNS + ("payload",),
           derived={"base_premium_rate_table_row_id": "basePremiumRateTableRowID",
                    "coverage_statuses": "coverageStatuses",
                    "underwriting_parameters_json": "underwriting_parameters"}),
    Entity("holding_account_paid", (HOLDING_ACCOUNT_CLASS,),
           _ACCOUNT_BASE + ("transaction_date", "transaction_type", "wallet_address") + AUDIT_COLUMNS + ("payload",),
           account_names=(PAID_TO_DATE_ACCOUNT,)),
    Entity("holding_account_fund", (HOLDING_ACCOUNT_CLASS,),
           _ACCOUNT_BASE + ("currency_code", "fund_id", "fund_price", "transaction_date", "transaction_type",
                            "transaction_value", "wallet_address", "source_account", "pendingTransactions")
           + AUDIT_COLUMNS + ("payload",),
           account_names=(FUND_ACCOUNT,), derived={"source_account": "sourceAccount"}),
    Entity("holding_account", (HOLDING_ACCOUNT_CLASS,),
           _ACCOUNT_BASE + ("currency_code", "fund_id", "fund_price", "transaction_date", "transaction_type",
                            "transaction_value", "wallet_address", "source_account") + AUDIT_COLUMNS + ("payload",),
           exclude_account_names=(PAID_TO_DATE_ACCOUNT, FUND_ACCOUNT), derived={"source_account": "sourceAccount"}),
)
ENTITY_BY_NAME = {e.name: e for e in ENTITIES}

# Column sets removed from entity outputs before they are published.
DROP_COLUMNS = {
    "coverage": ("tax_rate", "base_premium_rate_table_row_id", "asset_object_class", "no_claim_discount_applied",
                 "is_rider", "rider_ref", "no_claim_discount_rate"),
    "holding_account_fund": ("pendingTransactions", "status"),
    "holding_account": ("currency_code", "fund_id", "fund_price", "coverage_id", "agreement_component_id"),
}


def issue_text(object_class: Column, agreement_number: Column, account_name: Column) -> Column:
    """Reasons a record is rejected, in a fixed order and joined by '; '; null when none applies."""
    unknown = F.when(object_class.isNull() | ~object_class.isin(*KNOWN_CLASSES), F.lit("unknown class"))
    no_agreement = F.when(agreement_number.isNull(), F.lit("missing agreement_number"))
    no_account = F.when((object_class == HOLDING_ACCOUNT_CLASS) & account_name.isNull(), F.lit("missing account_name"))
    joined = F.concat_ws("; ", unknown, no_agreement, no_account)
    return F.when(joined != "", joined)


def entity_of(object_class: Column, account_name: Column) -> Column:
    """The entity of an accepted record, by class and account kind."""
    return (F.when(object_class == AGREEMENT_CLASS, F.lit("agreement"))
            .when(object_class == COMPONENT_CLASS, F.lit("agreement_component"))
            .when(object_class.isin(*COVERAGE_CLASSES), F.lit("coverage"))
            .when(account_name == PAID_TO_DATE_ACCOUNT, F.lit("holding_account_paid"))
            .when(account_name == FUND_ACCOUNT, F.lit("holding_account_fund"))
            .otherwise(F.lit("holding_account")))


def route(normalized: DataFrame) -> DataFrame:
    """The normalized rows with ``entity`` and ``issue`` columns (no shuffle)."""
    cls, agr, acct = F.col("object_class"), F.col("agreement_number"), F.col("account_name")
    issue = issue_text(cls, agr, acct)
    return normalized.withColumn("issue", issue).withColumn(
        "entity", F.when(F.col("issue").isNotNull(), F.lit(QUARANTINE)).otherwise(entity_of(cls, acct)))


def entity_column(routed: DataFrame, entity: Entity, name: str) -> Column:
    """One output column of an entity table: a normalized column, a derived one, or null when absent."""
    source = entity.derived.get(name, name)
    if source not in routed.columns:
        return F.lit(None).cast("string").alias(name)
    if source == name:
        return F.col(name)
    if name == "underwriting_parameters_json":
        return F.when(F.col(source).isNotNull(), F.to_json(F.col(source))).alias(name)
    return F.col(source).alias(name)


def entity_table(routed: DataFrame, name: str) -> DataFrame:
    """The rows routed to ``name``, with that entity's columns in order."""
    entity = ENTITY_BY_NAME[name]
    return routed.where(F.col("entity") == name).select(*[entity_column(routed, entity, c) for c in entity.columns])


def quarantine_table(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("entity") == QUARANTINE).select(*QUARANTINE_COLUMNS)


def known_classes(df: DataFrame) -> DataFrame:
    """Records whose class is one of the configured entity classes (exact text)."""
    cls = F.col("payload.objectClass")
    return df.where(cls.isin(*KNOWN_CLASSES)).select(F.col("source_file").alias("source_reference"),
                                                     cls.alias("object_class"))


def drop_configured_columns(table: DataFrame, name: str) -> DataFrame:
    """An entity table without its configured drop set; absent names are skipped."""
    return table.drop(*DROP_COLUMNS.get(name, ()))


def write_routed(routed: DataFrame, path: str) -> str:
    """Write all entity tables and the quarantine in one pass, one folder per entity.

    The write is partitioned by ``entity`` with dynamic overwrite, so a rerun
    replaces only the entities it holds.  Rows are clustered by entity
    inside each task, so every task writes few files.
    """
    (routed.sortWithinPartitions("entity").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("entity").parquet(path))
    return path
