"""Batch readers of landing folders: the same files a stream reads, as a static table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.streaming.landing import LANDED_ENVELOPE_SCHEMA


def read_landed(spark: SparkSession, path: str, fmt: str = "json", schema: str = LANDED_ENVELOPE_SCHEMA,
                options: dict | None = None) -> DataFrame:
    """Files of a folder read with a declared schema (no inference), with their base name as ``source_file``.

    JSON is read as whole-file documents (``multiLine``), so a pretty-printed
    envelope or a top-level array of envelopes gives one row per record.
    Other formats (csv, parquet, orc) pass through with the given options.
    """
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "json":
        reader = reader.option("multiLine", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path).withColumn("source_file", F.col("_metadata.file_name"))


def start_table(like: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Start a result table at a new ``path``: empty, with the columns of ``like`` plus ``batchID``.

    Readers find the table before the first batch is in.  An existing table
    is never emptied: the write fails, and a fresh run takes a fresh path.
    """
    (like.limit(0).withColumn("batchID", F.lit(None).cast("long"))
     .write.format(fmt).mode("errorifexists").save(path))
    return path


def reset_table(spark: SparkSession, name: str, schema: str, path: str) -> str:
    """Drop the result table ``name`` and create it anew: empty, with the columns of ``schema`` after a ``batchID``.

    Its rows lie at ``path``, which must be new.  Dropping takes the old table
    out of the catalog and leaves its files, so a reader that has begun on them
    can finish.  Only tables made this way are reset: for one that owns its
    files, dropping would delete them, and that is refused.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is no result table with files of its own place; it is not dropped")
        spark.sql(f"DROP TABLE {name}")
    spark.createDataFrame([], f"batchID bigint, {schema}").write.option("path", path).saveAsTable(name)
    return name
