"""Remove byte strings that already occur earlier in the corpus, keeping the first copy.

The texts are never put into one suffix array.  Runs of windows that share a
minimiser meet in one bucket; there a suffix array over the distinct runs
gives each position its longest previous factor: the longer of its matches
with the previous and the next smaller position in suffix order.  Where that
reaches the minimum length, the later copy goes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm import windows
from assay.llm.text import documents, pieces

MIN_BYTES = 100
GRAM_BYTES = 16


def _words_of_eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    out = np.zeros(max(len(data) - 7, 0), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | data[i:i + len(out)]
    return out


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Suffix order of ``data`` cut at ``length`` bytes: equal strings of that length have equal ranks."""
    if length < 8:
        return windows.window_order(data, length)
    ranks = np.unique(_words_of_eight(data), return_inverse=True)[1].astype(np.int64)
    span = 8
    while span < length:
        step = min(span, length - span)
        if len(ranks) <= step:
            return ranks[:0]
        ranks = np.unique((ranks[:-step] << np.int64(32)) | ranks[step:], return_inverse=True)[1].astype(np.int64)
        span += step
    return ranks


def smaller_neighbours(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in suffix order, the nearest places before and after it that hold a smaller position.

    -1 and ``len(order)`` stand for none.  All places jump at once over
    places already known to hold larger positions, until nothing changes.
    """
    n = len(order)
    before, after = np.arange(-1, n - 1), np.arange(1, n + 1)
    for near, end in ((before, -1), (after, n)):
        left = np.arange(n)
        while len(left):
            left = left[near[left] != end]
            left = left[order[near[left]] > order[left]]
            near[left] = near[near[left]]
    return before, after


def previous_factors(ranks: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Longest previous factor of each of ``positions``, told apart only at ``length``: that length, or zero.

    ``ranks`` holds the suffix rank of each of the positions, which ascend.
    """
    suffixes = np.argsort(ranks, kind="stable")
    before, after = smaller_neighbours(positions[suffixes])
    padded = np.concatenate([ranks[suffixes], [-1]])  # index -1 and n both meet the pad
    matched = (padded[before] == padded[:-1]) | (padded[after] == padded[:-1])
    out = np.zeros(len(ranks), np.int64)
    out[suffixes] = np.where(matched, length, 0)
    return out


def _periodic(run: bytes, length: int, gram: int) -> bool:
    """False if no two windows of the run can be equal: a gram that all of them hold does not come again."""
    room = len(run) - length + 1
    return room > length - gram + 1 or run.find(run[room - 1:room - 1 + gram], room) >= 0


def _grams(text: bytes, gram: int) -> np.ndarray:
    """Hashes of the grams from each byte on."""
    return windows.gram_hashes(np.frombuffer(text, np.uint8), gram) if len(text) >= gram else np.zeros(0, np.uint64)


def _pack(length: int, gram: int):
    def run(ids: np.ndarray, values: list[bytes], buckets: int, order: windows.GramOrder) -> pa.RecordBatch | None:
        counts = np.fromiter(map(len, values), np.int64, len(values))
        body = b"".join(values)
        if len(body) < length:
            return None
        which, first, last, lowest = windows.runs(order(_grams(body, gram)), length - gram + 1, counts, length)
        strings = [body[a:b] for a, b in zip(first.tolist(), (last + length).tolist())]
        inside = first - (np.cumsum(counts) - counts)[which]
        return windows.pack_runs(ids[which], inside, last - first + length, lowest, strings, buckets,
                                 same_text_counts=True)

    return run


def _resolve(length: int, gram: int):
    def run(table: pa.Table) -> pa.Table:
        (s_docs, s_starts, s_sizes), (docs, starts, minimisers, strings) = windows.unpack_runs(table)
        found = [(s_docs, s_starts, s_starts + s_sizes)]
        if len(docs):
            order = np.lexsort((starts, docs))
            docs, starts, minimisers = docs[order], starts[order], minimisers[order]
            strings = [strings[i] for i in order.tolist()]
            sizes = np.fromiter(map(len, strings), np.int64, len(strings))
            seen: dict[bytes, int] = {}
            first = np.fromiter(map(seen.setdefault, strings, range(len(strings))), np.int64, len(strings))
            again = (docs[first] != docs) | (starts[first] != starts)
            found.append((docs[again], starts[again], (starts + sizes)[again]))
            rest = np.flatnonzero(~again & (first == np.arange(len(first))))
            periodic = np.fromiter((_periodic(strings[i], length, gram) for i in rest.tolist()), bool, len(rest))
            for group in windows.minimiser_groups(minimisers[rest], sizes[rest], periodic):
                own = rest[group]
                data = np.frombuffer(b"".join([strings[i] for i in own.tolist()]), np.uint8)
                room = sizes[own] - length + 1
                which = np.repeat(np.arange(len(own)), room)
                inside = np.arange(len(which)) - np.repeat(np.cumsum(room) - room, room)
                positions = inside + (np.cumsum(sizes[own]) - sizes[own])[which]
                factors = previous_factors(suffix_ranks(data, length)[positions], positions, length)
                found.append(windows.joined_hits(docs[own][which], starts[own][which] + inside, which, factors >= length, length))
        return windows.spans(*(np.concatenate(x) for x in zip(*found)))

    return run


def repeated_bytes(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """(doc_id, start, stop): byte spans covered by a string of ``length`` bytes that also starts earlier.

    Earlier is a smaller doc_id, or the same document at an earlier start;
    overlapping copies count.  Matches never cross documents, and strings are
    judged on the texts as given.  A text shorter than ``length``, null or
    empty, has none.
    """
    gram = 1 << max(0, min(GRAM_BYTES, length).bit_length() - 1)
    return windows.repeated_spans(docs, lambda text: _grams(text, gram), _pack(length, gram), _resolve(length, gram))


def without_repeated_bytes(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans): what is left of every text, as bytes.

    Cuts may fall inside a character.  A row without doc_id is kept whole.
    Rows that share a doc_id share their spans.
    """

    def run(batches):
        for piece in pieces(batches):
            values = piece.column("text").to_pylist()
            counts = np.fromiter(map(len, values), np.int64, len(values))
            gone = windows.covered(counts, *windows.span_arrays(piece.column("spans")))
            kept, removed, cuts, start = [], [], [], 0
            for value, n in zip(values, counts.tolist()):
                edges = np.flatnonzero(np.diff(gone[start:start + n], prepend=False, append=False)).reshape(-1, 2)
                bounds = [0, *edges.ravel().tolist(), n]
                kept.append(b"".join([value[a:b] for a, b in zip(bounds[::2], bounds[1::2])]))
                removed.append(int((edges[:, 1] - edges[:, 0]).sum()))
                cuts.append(len(edges))
                start += n
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(kept, pa.binary()), pa.array(counts), pa.array(removed, pa.int64()), pa.array(cuts, pa.int64())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = windows.with_spans(docs, repeated_bytes(docs, length))
    return joined.mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document repeat earlier text, with a digest of what is kept."""
    return without_repeated_bytes(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
