"""Landing health of the ledger feed: repeated landings and landing delays.

Both jobs aggregate with map-side partial aggregation only, so a record
landed many times or a day with five times the usual volume costs no more
than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.values import strict_timestamp, utc_date
from assay.sources.tables import envelopes

# A record counts as late when it lands more than this long after its audit time stamp.
LATE_AFTER_SECONDS = 86_400


def duplicates(df: DataFrame) -> DataFrame:
    """Transactions landed in more than one file, with copies, distinct payloads and the landing span.

    ``distinct_payloads`` above 1 means the copies disagree, which makes the
    repeat a conflict rather than a harmless re-delivery.
    """
    payload_hash = F.when(F.col("payload").isNotNull(), F.xxhash64(F.to_json("payload")))
    return (df.where(F.col("transactionId").isNotNull())
            .groupBy("transactionId")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(payload_hash).alias("distinct_payloads"),
                 F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("copies") > 1))


def delays(df: DataFrame) -> DataFrame:
    """Per landing day: records, records with a valid audit time stamp, mean and largest delay, late records.

    The delay is ``ingested_at`` minus the strictly parsed
    ``payload.sysAudit.sysTxDateStamp``, in seconds.
    """
    stamp = strict_timestamp(F.col("payload.sysAudit.sysTxDateStamp"))
    delay = F.unix_micros("ingested_at") / 1e6 - F.unix_micros(stamp) / 1e6
    rows = df.select(utc_date(F.col("ingested_at")).alias("day"), delay.alias("delay"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"), F.count("delay").alias("stamped"),
        F.avg("delay").alias("mean_delay_seconds"), F.max("delay").alias("max_delay_seconds"),
        F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late_records"))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions landed more than once in the folder's landed records."""
    return duplicates(envelopes(spark, folder))


def landing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Landing delays per day over the folder's landed records."""
    return delays(envelopes(spark, folder))


DUPLICATE_LANDINGS_SQL = (
    "SELECT transactionId, count(*) AS copies, count(DISTINCT payload) AS distinct_payloads, "
    "timezone('UTC', min(ingested_at)) AS first_ingested_at, timezone('UTC', max(ingested_at)) AS last_ingested_at "
    "FROM envelopes "
    "WHERE transactionId IS NOT NULL GROUP BY transactionId HAVING count(*) > 1")

_STAMP = "payload.sysAudit.sysTxDateStamp"
_STRICT_STAMP = (f"CASE WHEN regexp_matches({_STAMP}, "
                 "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}[+-][0-9]{4}$') "
                 f"THEN try_strptime({_STAMP}, '%Y-%m-%dT%H:%M:%S.%g%z') END")

LANDING_DELAY_SQL = (
    "SELECT day, count(*) AS records, count(delay) AS stamped, avg(delay) AS mean_delay_seconds, "
    f"max(delay) AS max_delay_seconds, count_if(coalesce(delay > {LATE_AFTER_SECONDS}, false)) AS late_records "
    "FROM (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, "
    f"epoch_us(ingested_at) / 1e6 - epoch_us({_STRICT_STAMP}) / 1e6 AS delay FROM envelopes) GROUP BY day")
