"""Record normalisation: flatten landed envelopes into snake-case rows.

All steps are projections (no shuffle).  ``normalize`` lifts the payload and
its audit struct, renames fields, parses the five date fields strictly and
keeps the original payload as JSON text, so a row can always be traced back
to what landed.  The explode helpers turn nested lists and maps of a record
into child rows keyed by the record's source file and position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assay.functions.values import decimal_or_null, num, strict_timestamp
from assay.operators.entities import FUND_ACCOUNT, HOLDING_ACCOUNT_CLASS, PAID_TO_DATE_ACCOUNT

# Payload fields in the declared order of the ledger record schema.
PAYLOAD_FIELDS = (
    "objectClass", "objectId", "id", "status", "agreementHolder", "agreementNumber", "agreementStatus",
    "agreementComponentId", "agreementComponentStatus", "country", "coverageId", "issueDate", "inceptionDate",
    "effectiveEndDate", "transactionDate", "autoRenew", "isRider", "riderRef", "noClaimDiscountRate",
    "noClaimDiscountApplied", "billingMethod", "billingMode", "basePremiumAmount", "basePremiumRate",
    "basePremiumRateTableRowID", "faceAmount", "finalPremiumAmount", "taxRate", "asset", "accountId",
    "accountName", "balance", "currencyCode", "transactionType", "transactionValue", "fundId", "fundPrice",
    "walletAddress", "underwritingParameters", "basePremiumModifiers", "investmentOptions", "coverageStatuses",
    "sourceAccount", "contacts", "pendingTransactions", "sysAudit",
)

# camelCase payload fields and their snake_case output names; unlisted fields keep their names.
SNAKE_CASE_NAMES = {
    "agreementHolder": "agreement_holder",
    "agreementNumber": "agreement_number",
    "agreementStatus": "agreement_status",
    "agreementComponentId": "agreement_component_id",
    "agreementComponentStatus": "agreement_component_status",
    "walletAddress": "wallet_address",
    "transactionType": "transaction_type",
    "transactionDate": "transaction_date",
    "transactionValue": "transaction_value",
    "accountName": "account_name",
    "accountId": "account_id",
    "currencyCode": "currency_code",
    "fundId": "fund_id",
    "fundPrice": "fund_price",
    "coverageId": "coverage_id",
    "autoRenew": "auto_renew",
    "basePremiumRate": "base_premium_rate",
    "basePremiumAmount": "base_premium_amount",
    "billingMethod": "billing_method",
    "billingMode": "billing_mode",
    "effectiveEndDate": "effective_end_date",
    "finalPremiumAmount": "final_premium_amount",
    "inceptionDate": "inception_date",
    "issueDate": "issue_date",
    "faceAmount": "face_amount",
    "noClaimDiscountApplied": "no_claim_discount_applied",
    "taxRate": "tax_rate",
    "isRider": "is_rider",
    "riderRef": "rider_ref",
    "noClaimDiscountRate": "no_claim_discount_rate",
    "underwritingParameters": "underwriting_parameters",
}

# Audit struct fields and their lifted names.
AUDIT_NAMES = {
    "objectClass": "sysAudit_object_class",
    "sysEndPointMethod": "sysAudit_sys_endpoint_method",
    "sysEndPointURI": "sysAudit_sys_endpoint_uri",
    "sysEndPointVersion": "sysAudit_sys_endpoint_version",
    "sysRequestReference": "sysAudit_sys_request_reference",
    "sysTxDateStamp": "sysAudit_sys_tx_date_stamp",
}

# Text dates parsed strictly into timestamps (output names).
DATE_COLUMNS = ("issue_date", "inception_date", "effective_end_date", "transaction_date",
                "sysAudit_sys_tx_date_stamp")


def _payload_fields(df: DataFrame, payload: str) -> list[str]:
    dtype = df.schema[payload].dataType
    present = dtype.fieldNames() if isinstance(dtype, StructType) else []
    ordered = [f for f in PAYLOAD_FIELDS if f in present]
    return ordered + [f for f in present if f not in PAYLOAD_FIELDS]


def normalize(df: DataFrame, source_col: str = "source_file", payload: str = "payload") -> DataFrame:
    """One flat row per input row; the envelope's other columns are dropped.

    ``source_reference`` is the landing file name, ``object_class`` the
    record class, audit fields become ``sysAudit_*`` and the five date fields
    are strictly parsed.  ``payload`` keeps the original payload as JSON text
    (null when the payload is null).
    """
    p = F.col(payload)
    out = [F.col(source_col).alias("source_reference")]
    fields = _payload_fields(df, payload)
    audit = None
    for f in fields:
        if f == "sysAudit":
            audit = df.schema[payload].dataType["sysAudit"].dataType
            continue
        name = "object_class" if f == "objectClass" else SNAKE_CASE_NAMES.get(f, f)
        value = p.getField(f)
        out.append((strict_timestamp(value) if name in DATE_COLUMNS else value).alias(name))
    if audit is not None:
        for f in audit.fieldNames():
            name = AUDIT_NAMES.get(f, f"sysAudit_{f}")
            value = p.getField("sysAudit").getField(f)
            out.append((strict_timestamp(value) if name in DATE_COLUMNS else value).alias(name))
    out.append(F.to_json(p).alias("payload"))
    return df.select(*out)


def with_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Add the base name of each row's input file, read from the scan's file metadata."""
    return df.withColumn(name, F.col("_metadata.file_name"))


# ------------------------------------------------------------ child records

def explode_records(df: DataFrame, array_col: str, keep=()) -> DataFrame:
    """One row per element of an array of structs, one column per struct field.

    Null or empty arrays give no rows; ``keep`` columns are carried along.
    """
    return df.select(*keep, F.inline(F.col(array_col)))


def explode_pending_transactions(df: DataFrame) -> DataFrame:
    """One row per pending transaction of a record, amounts as numbers, dates strict."""
    p = F.col("payload")
    rows = df.select(F.col("source_file").alias("source_reference"),
                     p.agreementNumber.alias("agreement_number"), p.accountId.alias("account_id"),
                     F.posexplode(p.pendingTransactions).alias("position", "t"))
    t = F.col("t")
    return rows.select("source_reference", F.col("position").cast("int").alias("position"), "agreement_number",
                       "account_id", t.type.alias("type"), t.sourceAccountId.alias("source_account_id"),
                       num(t.amount).alias("amount"), num(t.units).alias("units"),
                       strict_timestamp(t.date).alias("date"))


def explode_contacts(df: DataFrame) -> DataFrame:
    """One row per contact of a record, date of birth parsed strictly."""
    p = F.col("payload")
    rows = df.select(F.col("source_file").alias("source_reference"),
                     p.agreementNumber.alias("agreement_number"),
                     p.agreementComponentId.alias("agreement_component_id"), p.coverageId.alias("coverage_id"),
                     F.posexplode(p.contacts.contact).alias("position", "c"))
    c = F.col("c")
    return rows.select("source_reference", F.col("position").cast("int").alias("position"), "agreement_number",
                       "agreement_component_id", "coverage_id", c.contactId.alias("contact_id"),
                       c.crmId.alias("crm_id"), c.contactType.alias("contact_type"), c.gender.alias("gender"),
                       strict_timestamp(c.dateOfBirth).alias("date_of_birth"))


def explode_premium_modifiers(df: DataFrame) -> DataFrame:
    """One row per base-premium modifier, percentage and excess as numbers."""
    p = F.col("payload")
    rows = df.select(F.col("source_file").alias("source_reference"),
                     p.agreementNumber.alias("agreement_number"), p.coverageId.alias("coverage_id"),
                     F.posexplode(p.basePremiumModifiers).alias("position", "m"))
    m = F.col("m")
    return rows.select("source_reference", F.col("position").cast("int").alias("position"), "agreement_number",
                       "coverage_id", m.premiumModifierName.alias("name"), num(m.premiumModifierPerc).alias("perc"),
                       num(m.premiumModifierExcess).alias("excess"))


def explode_fund_allocations(df: DataFrame) -> DataFrame:
    """One row per fund in a record's investment options, with the option's amount and type."""
    p = F.col("payload")
    o = p.investmentOptions
    rows = df.select(F.col("source_file").alias("source_reference"),
                     p.agreementNumber.alias("agreement_number"), p.coverageId.alias("coverage_id"),
                     num(o.amount).alias("amount"), o.type.alias("option_type"),
                     F.explode(o.allocation).alias("fund_id", "allocation"))
    return rows.select("source_reference", "fund_id", "agreement_number", "coverage_id",
                       F.col("allocation").cast("double").alias("allocation"), "amount", "option_type")


# ---------------------------------------------------------------- balances


# An ISO-8601 instant: date, time, optional fraction and a Z or numeric offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def paid_to_instant(c: Column) -> Column:
    """A paid-to-date balance such as ``2027-01-14T10:29:52Z[UTC]`` as a timestamp, else null."""
    t = F.regexp_replace(c, r"\[UTC\]$", "")
    return F.when(t.rlike(ISO_INSTANT), t.try_cast("timestamp"))


def _is_kind(k: str) -> Column:
    return F.col("kind") == F.lit(k)


def parse_balances(df: DataFrame) -> DataFrame:
    """Split holding-account balances by account kind into typed values.

    ``amount`` for cash accounts (exact decimal), ``units`` and
    ``allocation`` from the JSON text of fund accounts, ``paid_to`` for
    paid-to-date accounts.  ``parsed`` says whether the kind's value came out.
    """
    p = F.col("payload")
    name = p.accountName
    kind = (F.when(name == FUND_ACCOUNT, F.lit("fund"))
            .when(name == PAID_TO_DATE_ACCOUNT, F.lit("paid_to_date"))
            .otherwise(F.lit("amount")))
    rows = (df.where((p.objectClass == HOLDING_ACCOUNT_CLASS) & p.balance.isNotNull())
            .select(F.col("source_file").alias("source_reference"), name.alias("account_name"),
                    kind.alias("kind"), p.balance.alias("balance")))
    b = F.col("balance")
    fund = F.from_json(F.when(F.col("kind") == "fund", b), "allocation string, units string")
    out = rows.select(
        "source_reference", "account_name", "kind",
        F.when(_is_kind("amount"), decimal_or_null(b)).alias("amount"),
        decimal_or_null(fund.units).alias("units"),
        num(fund.allocation).alias("allocation"),
        F.when(_is_kind("paid_to_date"), paid_to_instant(b)).alias("paid_to"),
    )
    parsed = (F.when(_is_kind("amount"), F.col("amount").isNotNull())
              .when(_is_kind("fund"), F.col("units").isNotNull() | F.col("allocation").isNotNull())
              .otherwise(F.col("paid_to").isNotNull()))
    return out.withColumn("parsed", parsed)


# --------------------------------------------------------------- telemetry

# JSON string literals (kept) or runs of whitespace (dropped); possessive
# quantifiers keep the match linear on long texts.
JSON_WHITESPACE = r'("(?:[^"\\]++|\\.)*+")|\s+'


# JSON string literals (each becomes one placeholder character) for the structural check.
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def _closes_once(brackets: Column) -> Column:
    """True when a text of brackets returns to depth zero exactly once: one top-level value."""
    chars = F.filter(F.split(brackets, ""), lambda ch: ch != "")
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closed"))

    def step(acc: Column, ch: Column) -> Column:
        opens = ch.isin("{", "[")
        shuts = ch.isin("}", "]")
        return F.struct((acc["depth"] + F.when(opens, 1).when(shuts, -1).otherwise(0)).alias("depth"),
                        (acc["closed"] + F.when(shuts & (acc["depth"] == 1), 1).otherwise(0)).alias("closed"))

    return F.aggregate(chars, start, step)["closed"] == 1


def compact_json_object(c: Column) -> tuple[Column, Column]:
    """(valid, compact): whether the text is one complete JSON object, and its compact form.

    The parser accepts a valid value followed by more text, so validity also
    asks the text's skeleton (strings as one character, no whitespace) to
    start with ``{``, end with ``}`` and close its outer brackets only once.
    Compacting removes whitespace outside strings only, so key order, string
    contents and number spellings stay as they landed.
    """
    skeleton = F.regexp_replace(F.regexp_replace(c, JSON_STRING, "s"), r"\s+", "")
    brackets = F.regexp_replace(skeleton, r"[^{}\[\]]", "")
    valid = F.when(c.isNotNull(),
                   F.try_parse_json(c).isNotNull() & skeleton.startswith("{") & skeleton.endswith("}")
                   & _closes_once(brackets))
    compact = F.when(valid, F.regexp_replace(c, JSON_WHITESPACE, "$1"))
    return valid, compact


def compact_telemetry(df: DataFrame) -> DataFrame:
    """Per record: whether telemetry is a complete JSON object, its compact text and both lengths."""
    valid, compact = compact_json_object(F.col("telemetry"))
    rows = df.select("source_file", F.col("telemetry"), valid.alias("valid"), compact.alias("telemetry_compact"))
    return rows.select("source_file", "valid", "telemetry_compact",
                       F.length("telemetry").cast("int").alias("length_before"),
                       F.length("telemetry_compact").cast("int").alias("length_after"))
