"""Result sinks: write a DataFrame in a format and save mode named by a job spec."""

from __future__ import annotations

from pyspark.sql import DataFrame

SAVE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")


def normalize_mode(mode: str | None, default: str = "append") -> str:
    """Save modes are accepted in any case and with surrounding spaces."""
    m = (mode or default).strip().lower()
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    return m


def write_table(df: DataFrame, path: str, fmt: str | None = "parquet", mode: str | None = "append",
                partition_by=None) -> str:
    """Write ``df`` to ``path``; partitioned writes replace only the partitions they hold."""
    writer = df.write.format((fmt or "parquet").strip().lower()).mode(normalize_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return path
