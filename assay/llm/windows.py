"""Exchange of packed runs of windows, so that equal windows meet in one bucket.

A sequence (words or bytes) has one window of fixed length at every start.
The minimiser of a window is the smallest hash among the short grams inside
it.  Neighbouring windows mostly share their minimiser, and such a run of
windows is sent as one packed string to the bucket that the minimiser names.
Equal windows have equal minimisers, so each bucket sees every copy of its
windows.  Repeats of a whole string inside one piece of the input are settled
there, and only its first copy travels, so a passage that a third of all
documents share reaches its bucket once per piece and not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.llm.text import pieces, texts

RUNS = ("bucket long, settled boolean, docs binary, starts binary, sizes binary, minimisers binary, strings binary")
SPANS = "doc_id long, start long, stop long"

# Text bytes whose windows share a bucket, on average, and values that are sorted at once inside one.
BUCKET_BYTES = 12 << 20
GROUP_VALUES = 512 << 10

# Documents looked at for grams that many texts share, the share of them that makes a gram frequent, and the bits of a
# gram's hash that tell grams apart for this.
SAMPLE_DOCUMENTS = 2000
FREQUENT_SHARE = 0.003
SLOT_BITS = 24

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that order says nothing about content."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _MIX


def gram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` values from each position on; ``length`` is a power of two or three."""
    out = values.astype(np.uint64, copy=False)
    if length == 3:
        return mix(out[:-2] * _MIX + out[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + out[2:])
    span, factor = 1, np.uint64(0x100000001B3)
    while span < length:
        out = out[:-span] * factor + out[span:]
        span, factor = 2 * span, np.uint64(int(factor) ** 2 % (1 << 64))
    return mix(out)


def _slots(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(64 - SLOT_BITS)


def frequent_slots(docs: DataFrame, grams_of: Callable[[bytes], np.ndarray], documents: int) -> list[int]:
    """Slots of grams that many texts hold, from a sample that one task can hold.

    The result only balances buckets: any list gives the same windows.
    """

    def run(batches):
        seen, total = np.zeros(1 << SLOT_BITS, np.int32), 0
        for piece in pieces(batches):
            for value in piece.column("text").to_pylist():
                seen[_slots(grams_of(value))] += 1  # once for each text
                total += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen >= max(4, FREQUENT_SHARE * total)))], ["slot"])

    sample = docs if documents <= SAMPLE_DOCUMENTS else docs.sample(SAMPLE_DOCUMENTS / documents, seed=1)
    return [r["slot"] for r in texts(sample).repartition(1).mapInArrow(run, "slot long").collect()]


class GramOrder:
    """Puts frequent grams last, so that a line which many texts share names the bucket of no mixed window."""

    def __init__(self, slots: list[int]):
        self.last = np.zeros(1 << SLOT_BITS, np.uint8)
        self.last[slots] = 1

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(1)) | (self.last[_slots(grams)].astype(np.uint64) << np.uint64(63))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs(grams: np.ndarray, width: int, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: text index, first start, last start and minimiser.

    ``counts`` holds the length of each text in the sequence; no window
    crosses from one text into the next.
    """
    ends = np.cumsum(counts)
    room = np.maximum(counts - window + 1, 0)
    which = np.repeat(np.arange(len(counts)), room)
    if not len(which):
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    before = np.cumsum(room) - room
    starts = np.arange(len(which)) + (ends - counts - before)[which]
    lowest = sliding_min(grams, width)[starts]
    new = np.flatnonzero(np.concatenate([[True], (lowest[1:] != lowest[:-1]) | (which[1:] != which[:-1])]))
    last = np.append(new[1:], len(which)) - 1
    return which[new], starts[new], starts[last], lowest[new]


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in RUNS.split(", ")]
    kinds = [pa.int64(), pa.bool_()] + [pa.binary()] * 5
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)


def first_places(strings: list[bytes]) -> np.ndarray:
    """For each string the place where the same one comes first."""
    seen: dict[bytes, int] = {}
    return np.fromiter(map(seen.setdefault, strings, range(len(strings))), np.int64, len(strings))


def pack_runs(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, minimisers: np.ndarray, strings: list[bytes],
              buckets: int, same_text_counts: bool) -> pa.RecordBatch:
    """One row per bucket with the runs of one piece, and one row of spans that need no bucket.

    Runs come in order of document and start.  A string seen before in the
    piece is settled if an earlier document holds it, or, where
    ``same_text_counts``, the same document at an earlier start.
    """
    first = first_places(strings)
    settled = docs[first] < docs
    if same_text_counts:
        settled |= (docs[first] == docs) & (starts[first] < starts)
    rows, compress = [], zstandard.ZstdCompressor(level=3).compress
    if settled.any():
        rows.append((int(docs[settled][0] % buckets), True, compress(docs[settled].tobytes()),
                     compress(starts[settled].tobytes()), sizes[settled].astype(np.int32).tobytes(), b"", b""))
    left = np.flatnonzero(~settled)
    bucket = (minimisers[left] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    left, bucket = left[order], bucket[order]
    cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(left) else []
    for a, b in zip(cuts, np.append(cuts[1:], len(left))):
        own = left[a:b]
        body = [strings[i] for i in own.tolist()]
        lengths = np.fromiter(map(len, body), np.int32, len(body))
        rows.append((int(bucket[a]), False, compress(docs[own].tobytes()), compress(starts[own].tobytes()), lengths.tobytes(),
                     (minimisers[own] >> np.uint64(32)).astype(np.uint32).tobytes(), compress(b"".join(body))))
    return _packed(rows) if rows else None


def unpack_runs(table: pa.Table) -> tuple[tuple, tuple]:
    """The settled spans of a bucket, and its open runs with their strings."""
    settled, docs, starts, sizes, minimisers, strings = [[], [], []], [], [], [], [], []
    expand = zstandard.ZstdDecompressor().decompress
    columns = [table.column(c) for c in ("settled", "docs", "starts", "sizes", "minimisers", "strings")]
    for i in range(len(table)):  # one row at a time, so that no second copy of the bucket is held
        row = [c[i].as_py() for c in columns]
        d, s = np.frombuffer(expand(row[1]), np.int64), np.frombuffer(expand(row[2]), np.int64)
        n = np.frombuffer(row[3], np.int32)
        if row[0]:
            for kept, x in zip(settled, (d, s, n)):
                kept.append(x)
            continue
        docs.append(d), starts.append(s), sizes.append(n), minimisers.append(np.frombuffer(row[4], np.uint32))
        body, ends = expand(row[5]), np.cumsum(n)
        strings += [body[a:b] for a, b in zip((ends - n).tolist(), ends.tolist())]
    joined = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return (tuple(joined(x, np.int64) for x in settled),
            (joined(docs, np.int64), joined(starts, np.int64), joined(minimisers, np.uint32), strings))


def window_order(values: np.ndarray, length: int) -> np.ndarray:
    """The rank of the ``length`` values from each position on among all of them, equal for equal ones.

    Prefix doubling: ranks of length n at two distances give those of length
    2n, and the last step overlaps the two.
    """
    ranks = np.unique(values, return_inverse=True)[1].astype(np.int64)
    span = 1
    while span < length:
        step = min(span, length - span)
        if len(ranks) <= step:
            return ranks[:0]
        pairs = (ranks[:-step] << np.int64(32)) | ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
        span += step
    return ranks


def minimiser_groups(minimisers: np.ndarray, sizes: np.ndarray, alone: np.ndarray) -> Iterator[np.ndarray]:
    """Runs that may share windows, in groups of limited size that share none with each other.

    Runs of one minimiser stay together and in order; a minimiser with one run
    only matters if that run may repeat itself (``alone``).
    """
    _, kind, times = np.unique(minimisers, return_inverse=True, return_counts=True)
    left = np.flatnonzero((times[kind] > 1) | alone)
    left = left[np.argsort(kind[left], kind="stable")]
    group, total = [], 0
    new = np.flatnonzero(np.diff(kind[left], prepend=-1))
    for own in np.split(left, new[1:]) if len(left) else []:
        size = int(sizes[own].sum())
        if group and total + size > GROUP_VALUES:
            yield np.concatenate(group)
            group, total = [], 0
        group.append(own)
        total += size
    if group:
        yield np.concatenate(group)


def spans(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": pa.array(docs, pa.int64()), "start": pa.array(starts, pa.int64()),
                     "stop": pa.array(stops, pa.int64())})


def joined_hits(docs: np.ndarray, starts: np.ndarray, which: np.ndarray, hit: np.ndarray, window: int) -> tuple:
    """Document, start and stop of the spans that the windows marked in ``hit`` cover; neighbours of a run form one."""
    at = np.flatnonzero(hit)
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(which[at], prepend=-1) != 0))
    final = at[np.append(new[1:], len(at)) - 1] if len(at) else at
    return docs[at[new]], starts[at[new]], starts[final] + window


def repeated_spans(docs: DataFrame, grams_of: Callable, pack: Callable, resolve: Callable) -> DataFrame:
    """Spans (doc_id, start, stop) of each document that repeat something earlier.

    ``grams_of(text)`` gives the hashes of a text's grams, ``pack(doc_ids,
    texts, buckets, order)`` turns one piece of the input into a batch of packed
    runs, ``resolve(table)`` turns one bucket into spans.  The number of
    buckets follows the size of the input.
    """
    total, documents = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    buckets = max(1, -(-total // BUCKET_BYTES))
    frequent = frequent_slots(docs, grams_of, documents)

    def run(batches):
        order_of = GramOrder(frequent)
        for piece in pieces(batches, 4 << 20):
            ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            values = piece.column("text").to_pylist()
            found = pack(ids[order], [values[i] for i in order.tolist()], buckets, order_of)
            if found is not None:
                yield found

    packed = texts(docs.where("doc_id is not null and text is not null")).mapInArrow(run, RUNS)
    return packed.groupBy("bucket").applyInArrow(resolve, SPANS)


def covered(counts: np.ndarray, which: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """For all texts in one row: true where a span of its text lies; spans are clipped to the text."""
    base = np.cumsum(counts) - counts
    edges = np.zeros(int(counts.sum()) + 1, np.int32)
    np.add.at(edges, base[which] + np.minimum(starts, counts[which]), 1)
    np.add.at(edges, base[which] + np.minimum(stops, counts[which]), -1)
    return np.cumsum(edges)[:-1] > 0


def with_spans(docs: DataFrame, found: DataFrame, *keep: str | Column) -> DataFrame:
    """Each document with the list of its spans, as ``spans`` (null: none)."""
    listed = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return texts(docs, *keep).join(listed, "doc_id", "left")


def span_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row index, start and stop of all listed spans of a batch."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = lists.flatten()
    return (np.repeat(np.arange(len(lists)), sizes), flat.field("start").to_numpy(zero_copy_only=False),
            flat.field("stop").to_numpy(zero_copy_only=False))
