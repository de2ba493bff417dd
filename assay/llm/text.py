"""Shared helpers: document columns, bounded Arrow pieces, words and written intermediate tables.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, which is how ``bytes.split()`` cuts UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.session import new_run_path

# Most text bytes a Python worker handles at once; a longer single text is handled alone.
PIECE_BYTES = 8 << 20

# Text bytes that are cut into words at once where texts are handled one by one: words take many times the memory of their text.
WORDS_BYTES = 1 << 20

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def texts(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """``doc_id`` and the whole text as UTF-8 bytes (null: empty), plus the named columns."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), *keep)


def _cuts(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Start and stop of runs of neighbours with at most ``limit`` in all, or one of them."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, stop
        start = stop


def pieces(batches: Iterable[pa.RecordBatch], limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds at most ``limit`` bytes of ``text``, or one text."""
    for batch in batches:
        for start, stop in _cuts(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), limit):
            yield batch.slice(start, stop - start)


def slices(values: list[bytes], limit: int) -> Iterator[tuple[int, int]]:
    """Start and stop of slices of ``values`` with at most ``limit`` bytes each, or one value."""
    return _cuts(np.fromiter(map(len, values), np.int64, len(values)), limit)


def split_words(values: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """How many words each text has, and all words in order."""
    split = [value.split() for value in values]
    return np.fromiter(map(len, split), np.int64, len(split)), list(chain.from_iterable(split))


def word_codes(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """A number for each word, equal for equal words, and the distinct words by number."""
    encoded = pa.array(words, pa.large_binary()).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_pylist()


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a reread of shared files, not a
    recomputation, and later joins know the table's real size.
    """
    path = new_run_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
