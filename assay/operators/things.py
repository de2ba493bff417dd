"""The things that ledger records describe: agreements, their components, coverages and accounts.

A record names its thing by identifiers.  Things land again and again, late
and out of order; the operators here keep their newest state and find records
whose parent never landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay.functions.values import strict_timestamp
from assay.operators import entities as E

IDENTIFIERS = ("agreement_number", "agreement_component_id", "coverage_id", "account_id")

# How many identifiers name a thing of each entity; accounts may lack those between the first and the last.
DEPTH = {"agreement": 1, "agreement_component": 2, "coverage": 3}
PARENTS = ("agreement", "agreement_component", "coverage")

_FIELDS = {"agreement_number": "agreementNumber", "agreement_component_id": "agreementComponentId",
           "coverage_id": "coverageId", "account_id": "accountId"}


def identified(df: DataFrame, *keep: Column) -> DataFrame:
    """Accepted records with ``entity``, identifiers, audit stamp, landing time and file; quarantined ones are left out.

    Reads no more fields of the landed records than that.  Identifiers that an entity
    doesn't use are null; ``named`` tells whether the last one it uses is there.
    The columns of ``keep`` are carried along.
    """
    p = F.col("payload")
    issue = E.issue_text(p.getField("objectClass"), p.getField("agreementNumber"), p.getField("accountName"))
    rows = df.where(issue.isNull()).select(
        F.col("source_file").alias("source_reference"), "ingested_at",
        strict_timestamp(p.getField("sysAudit").getField("sysTxDateStamp")).alias("stamp"),
        E.entity_of(p.getField("objectClass"), p.getField("accountName")).alias("entity"),
        *[p.getField(field).alias(name) for name, field in _FIELDS.items()], *keep)
    depth = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in DEPTH.items() for x in pair]), F.col("entity")), F.lit(len(IDENTIFIERS)))
    own = [F.when(depth > i, F.col(name)).alias(name) for i, name in enumerate(IDENTIFIERS)]
    others = [c for c in rows.columns if c not in IDENTIFIERS]
    return rows.select(*others, F.element_at(F.array(*IDENTIFIERS), depth).isNotNull().alias("named"), *own)


def landings(records: DataFrame) -> DataFrame:
    """One state for each identified record: what :func:`newest` combines."""
    return records.where("named").select(
        "entity", *IDENTIFIERS, F.struct("stamp", "ingested_at", "source_reference").alias("newest"), F.lit(1).cast("long").alias("landings"),
        F.col("ingested_at").alias("first_landed"), F.col("ingested_at").alias("last_landed"))


def newest(states: DataFrame) -> DataFrame:
    """One state for each thing, from states of single records or of earlier runs in any order and grouping.

    The newest record has the latest audit stamp (none is oldest), then the
    latest landing, then the greatest file name.  All parts of a state are
    maxima, minima or sums, so saved states and later landings combine to what
    one run over everything gives, and a much-landed thing is reduced in every
    task before rows move.
    """
    return states.groupBy("entity", *IDENTIFIERS).agg(
        F.max("newest").alias("newest"), F.sum("landings").alias("landings"), F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"))


def current_state(states: DataFrame) -> DataFrame:
    """The states with the file of each thing's newest record."""
    return states.select("entity", *IDENTIFIERS, F.col("newest.source_reference").alias("source_reference"), "landings",
                         "first_landed", "last_landed")


def states_over_time(records: DataFrame, content: str = "content") -> DataFrame:
    """(entity, identifiers, valid_from, valid_to, source_reference): every state of each thing with the time it held.

    ``records`` are named ones with a stamp, and ``content`` is equal for equal
    payloads.  Of records with one stamp the last landed counts.  A state
    begins where the content differs from that at the stamp before, so a
    repeat begins none and a state that comes back begins anew.  Only digests,
    stamps and file names are put in order, repeated landings once.
    """
    thing = ["entity", *IDENTIFIERS]
    last = records.groupBy(*thing, "stamp").agg(F.max(F.struct("ingested_at", "source_reference", content)).alias("last"))
    by_stamp = Window.partitionBy(*thing).orderBy("stamp")
    before = F.lag(F.col("last")[content]).over(by_stamp)
    begun = last.withColumn("begins", ~F.col("last")[content].eqNullSafe(before)).where("begins")
    return begun.select(*thing, F.col("stamp").alias("valid_from"), F.lead("stamp").over(by_stamp).alias("valid_to"),
                        F.col("last.source_reference").alias("source_reference"))


def orphans(records: DataFrame) -> DataFrame:
    """(source_reference, entity, parent): records whose direct parent is nowhere among ``records``.

    A component belongs to an agreement and a coverage to a component.  An
    account belongs to the lowest of coverage, component and agreement that it
    names.  Keys compare exactly and a missing part matches nothing.  Only the
    distinct parent keys are joined, so a parent that landed often costs one row.
    """
    number, component, coverage = IDENTIFIERS[:3]
    parent = (F.when(F.col("entity") == "agreement_component", "agreement").when(F.col("entity") == "coverage", "agreement_component")
              .when(F.col(coverage).isNotNull(), "coverage").when(F.col(component).isNotNull(), "agreement_component")
              .otherwise("agreement"))

    def keys(level: str) -> list:
        """The parts of a parent key; parts below the parent's own are empty on both sides."""
        depth = F.element_at(F.create_map(*[F.lit(x) for pair in DEPTH.items() for x in pair]), F.col(level))
        return [F.when(depth > i, F.col(name)).otherwise("").alias(f"key{i}") for i, name in enumerate(IDENTIFIERS[:3])]

    parents = records.where(F.col("entity").isin(*PARENTS)).withColumn("parent", F.col("entity"))
    parents = parents.select("parent", *keys("parent")).distinct()
    children = records.where("entity != 'agreement'").withColumn("parent", parent)
    children = children.select("source_reference", "entity", "parent", *keys("parent"))
    return children.join(parents, ["parent", "key0", "key1", "key2"], "left_anti").select("source_reference", "entity", "parent")
