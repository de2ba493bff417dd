"""Remove word passages that an earlier document already holds.

Windows of a fixed number of words are compared exactly across all documents:
each travels inside a packed run of windows to the bucket of its minimiser,
where sorting brings equal windows together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.llm import windows
from assay.llm.text import WORDS_BYTES, documents, pieces, slices, split_words, word_codes

WINDOW_WORDS = 13
GRAM_WORDS = 3


def _grams(codes: np.ndarray, distinct: list[bytes], window: int) -> np.ndarray:
    """Hashes of the grams from each word on."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[codes]
    return windows.gram_hashes(hashes, GRAM_WORDS) if window >= GRAM_WORDS else windows.mix(hashes)


def _pack(window: int):
    width = window - GRAM_WORDS + 1 if window >= GRAM_WORDS else window

    def runs_of(values: list[bytes], order: windows.GramOrder) -> tuple | None:
        """Text index, place in the text, words, minimiser and string of every run."""
        counts, words = split_words(values)
        if len(words) < window:
            return None
        which, first, last, lowest = windows.runs(order(_grams(*word_codes(words), window)), width, counts, window)
        line = b" ".join(words)
        at = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=at[1:])
        strings = [line[a:b] for a, b in zip(at[first].tolist(), (at[last + window] - 1).tolist())]
        return which, first - (np.cumsum(counts) - counts)[which], last - first + window, lowest, strings

    def run(ids: np.ndarray, values: list[bytes], buckets: int, order: windows.GramOrder) -> pa.RecordBatch | None:
        found, strings = [], []
        for start, stop in slices(values, WORDS_BYTES):
            own = runs_of(values[start:stop], order)
            if own is not None:
                found.append((ids[start:stop][own[0]], *own[1:4]))
                strings += own[4]
        if not strings:
            return None
        return windows.pack_runs(*(np.concatenate(x) for x in zip(*found)), strings, buckets, same_text_counts=False)

    return run


def _resolve(window: int):
    def run(table: pa.Table) -> pa.Table:
        (s_docs, s_starts, s_sizes), (docs, starts, minimisers, strings) = windows.unpack_runs(table)
        found = [(s_docs, s_starts, s_starts + s_sizes)]
        if len(docs):
            order = np.argsort(docs, kind="stable")
            docs, starts, minimisers = docs[order], starts[order], minimisers[order]
            strings = [strings[i] for i in order.tolist()]
            first = windows.first_places(strings)
            whole = docs[first] < docs
            again = np.flatnonzero(whole)
            sizes = np.fromiter((strings[i].count(b" ") + 1 for i in again.tolist()), np.int64, len(again))
            found.append((docs[again], starts[again], starts[again] + sizes))
            rest = np.flatnonzero(~whole)
            lengths = np.fromiter((len(strings[i]) for i in rest.tolist()), np.int64, len(rest))
            for group in windows.minimiser_groups(minimisers[rest], lengths, np.zeros(len(rest), bool)):
                own = rest[group]
                counts, words = split_words([strings[i] for i in own.tolist()])
                ranks = windows.window_order(word_codes(words)[0], window)
                room = counts - window + 1
                which = np.repeat(np.arange(len(own)), room)
                inside = np.arange(len(which)) - np.repeat(np.cumsum(room) - room, room)
                ranks = ranks[inside + (np.cumsum(counts) - counts)[which]]
                doc = docs[own][which]
                lowest = np.full(ranks.max() + 1, np.iinfo(np.int64).max)
                np.minimum.at(lowest, ranks, doc)
                hit = lowest[ranks] < doc
                found.append(windows.joined_hits(doc, starts[own][which] + inside, which, hit, window))
        return windows.spans(*(np.concatenate(x) for x in zip(*found)))

    return run


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, start, stop): word spans covered by a window that also starts in a smaller doc_id.

    Windows are judged on the texts as given.  A text with fewer words than a
    window, null or empty, has none.  Repeats inside one document don't count.
    """

    def grams_of(value: bytes) -> np.ndarray:
        return _grams(*word_codes(value.split()), window)

    return windows.repeated_spans(docs, grams_of, _pack(window), _resolve(window))


def _cut(window: int, docs: DataFrame, row: Column) -> DataFrame:
    """What is left of every text, beside the struct ``row`` of its document."""

    def run(batches):
        for piece in pieces(batches, WORDS_BYTES):
            counts, words = split_words(piece.column("text").to_pylist())
            gone = windows.covered(counts, *windows.span_arrays(piece.column("spans")))
            kept, start = [], 0
            removed = np.zeros(len(counts), np.int64)
            for i, n in enumerate(counts.tolist()):
                mask, own = gone[start:start + n], words[start:start + n]
                removed[i] = mask.sum()
                kept.append(b" ".join([own[k] for k in np.flatnonzero(~mask).tolist()] if removed[i] else own))
                start += n
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), pa.array(kept, pa.binary()), pa.array(counts), pa.array(removed)],
                ["row", "kept", "n_words", "n_removed"])

    joined = windows.with_spans(docs, repeated_passages(docs, window), row.alias("row"))
    schema = T.StructType([joined.schema["row"], T.StructField("kept", T.BinaryType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(run, schema)


def without_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, kept, n_words, n_removed): the kept words of every text, joined by one space.

    A row without doc_id is kept whole.  Rows that share a doc_id share their spans.
    """
    return _cut(window, docs, F.struct("doc_id")).select("row.doc_id", "kept", "n_words", "n_removed")


def shortened_documents(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; a text that loses nothing stays as it is.

    ``n_chars``, where there is one, is counted anew.
    """
    cut = _cut(window, docs, F.struct(*docs.columns))
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("row.text"))
    out = cut.withColumn("left", text)
    renewed = {"text": F.col("left"), "n_chars": F.when(F.col("n_removed") > 0, F.length("left")).otherwise(F.col("row.n_chars"))
               if "n_chars" in docs.columns else None}
    return out.select(*[renewed[c].alias(c) if c in renewed else F.col(f"row.`{c}`") for c in docs.columns])


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is kept."""
    return without_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
