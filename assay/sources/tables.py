"""Read the landed tables of a data folder, one parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Session setting: how many partitions every table read is dealt into.  Unset, a table keeps the splits of its files.
READ_PARTITIONS = "spark.assay.read.partitions"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan.

    Parquet is not split inside a row group, so where tables come in few
    large row groups and per-row work is heavy, set ``READ_PARTITIONS``.
    """
    table = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(READ_PARTITIONS, None)
    return table.repartition(int(partitions)) if partitions else table


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "envelopes")


def raw_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_files")


def metric_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_history")


def job_specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_specs")
