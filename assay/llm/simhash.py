"""Near-duplicate documents by SimHash fingerprints and a byte-position index.

Two 64-bit fingerprints that differ in at most ``d`` bits differ in at most
``d`` of their eight bytes, so at least ``8 - d`` bytes are equal at the same
position.  Posting lists are keyed by position triples and their byte values,
and long lists by further positions up to the number that is sure to be equal;
within a list the shared positional bytes of a pair are tallied, pairs below
the guaranteed minimum are passed over, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.components import components
from assay.llm.text import WORDS_BYTES, documents, pieces, split_words, texts, written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Entries from which on a posting list is split by one more byte position.
SPLIT_LIST = 50_000


def fingerprints(values: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text as an unsigned 64-bit number; zero for a text without words."""
    counts, words = split_words([value.lower() for value in values])
    line = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    ends = np.cumsum(counts)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    full = np.flatnonzero(shingles)
    out = np.zeros(len(values), np.uint64)
    if not len(full):
        return out
    before = np.concatenate([[0], np.cumsum(shingles[full])])
    first = np.repeat((ends - counts)[full] - before[:-1], shingles[full]) + np.arange(before[-1])
    last = np.minimum(first + shingle_words, np.repeat(ends[full], shingles[full]))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts[first].tolist(), (starts[last] - 1).tolist())),
                         np.uint64, before[-1])
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduceat(bits, before[:-1], axis=0, dtype=np.int32)
    majority = 2 * ones > shingles[full][:, None]
    out[full] = np.packbits(majority, axis=1).view(">u8").ravel()
    return out


def document_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint's 64 bits in a signed long."""

    def run(batches):
        for piece in pieces(batches, WORDS_BYTES):
            found = fingerprints(piece.column("text").to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return texts(docs).mapInArrow(run, "doc_id long, fingerprint long")


def position_sets(max_distance: int) -> list[tuple[int, ...]]:
    """Byte positions to key posting lists by, so that every linked pair meets in one list.

    Up to distance 4 a pair shares four positions or more.  Every four of the
    eight positions hold one of these 20 triples: the positions lie in three
    parts on a circle, and a triple lies in one part or has two positions in
    a part and one in the next.  Beyond that all sets of the guaranteed size
    are used.
    """
    if max_distance > 4:
        return list(combinations(range(8), 8 - max_distance))
    part = (0, 0, 0, 1, 1, 1, 2, 2)
    wanted = {(p, p, q) for p in range(3) for q in (p, (p + 1) % 3)}
    return [t for t in combinations(range(8), 3)
            if any(sorted(part[i] for i in t) == sorted(w) for w in wanted)]


def _linked(near: np.ndarray, one: np.uint64, max_distance: int) -> np.ndarray:
    """Which of ``near`` share enough positional bytes with ``one`` and differ in few enough bits."""
    differing = near ^ one
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    found = shared >= 8 - max_distance
    found[found] = np.bitwise_count(differing[found]) <= max_distance
    return found


def _list_links(prints: np.ndarray, nodes: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect what one posting list connects: one for each node reached, never all pairs."""
    links, left = [], np.arange(len(prints))
    while len(left):
        root, left, front = left[0], left[1:], [left[0]]
        while front and len(left):
            found = _linked(prints[left], prints[front.pop()], max_distance)
            links += [(int(nodes[i]), int(nodes[root])) for i in left[found]]
            front += left[found].tolist()
            left = left[~found]
    return links


def _posting_links(max_distance: int):
    def run(batches):
        kept = None
        for batch in chain_end(batches):
            if batch is not None:
                rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
                kept = rows if kept is None else [np.concatenate(x) for x in zip(kept, rows)]
            if kept is None or not len(kept[0]):
                continue
            which, key, prints, nodes = kept
            starts = np.flatnonzero(np.concatenate([[True], (which[1:] != which[:-1]) | (key[1:] != key[:-1])]))
            ends = np.append(starts[1:], len(key))
            if batch is not None:  # the last list may go on in the next batch
                kept = [x[starts[-1]:] for x in kept]
                starts, ends = starts[:-1], ends[:-1]
            prints = prints.view(np.uint64)
            twos = starts[ends - starts == 2]
            close = np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= max_distance
            links = list(zip(nodes[twos[close]].tolist(), nodes[twos[close] + 1].tolist()))
            more = ends - starts > 2
            for a, b in zip(starts[more].tolist(), ends[more].tolist()):
                links += _list_links(prints[a:b], nodes[a:b], max_distance)
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def chain_end(batches):
    """The batches, then None."""
    yield from batches
    yield None


def _byte_mask(positions: Iterable[int]) -> int:
    """A signed long with all bits set in the bytes at ``positions``."""
    mask = sum(0xFF << (8 * p) for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def posting_lists(prints: DataFrame, max_distance: int, split_list: int = SPLIT_LIST) -> DataFrame:
    """(mask, key, fingerprint, node): each fingerprint in every posting list that its bytes put it in.

    ``mask`` covers the byte positions of a list and ``key`` holds their
    values.  A list with more than ``split_list`` entries is replaced by lists
    that also tell apart the byte at one more position, one for each position
    left.  A linked pair shares ``8 - max_distance`` bytes, so it still meets
    in one of them until a list covers that many positions.
    """
    def keyed(rows: DataFrame, masks: Column) -> DataFrame:
        rows = rows.select(F.explode(masks).alias("mask"), "fingerprint", "node")
        return rows.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint", "node")

    sets = position_sets(max_distance)
    lists = keyed(prints, F.array(*[F.lit(_byte_mask(s)) for s in sets]))
    single = F.array(*[F.lit(_byte_mask([p])) for p in range(8)])
    for _ in range(len(sets[0]), 8 - max_distance):
        long = written(lists.groupBy("mask", "key").count().where(F.col("count") > split_list), "fingerprints")
        if long.isEmpty():
            break
        more = F.transform(F.filter(single, lambda m: m.bitwiseAND(F.col("mask")) == 0), lambda m: m.bitwiseOR(F.col("mask")))
        finer = keyed(lists.join(long, ["mask", "key"], "left_semi"), more).distinct()
        lists = written(lists.join(long, ["mask", "key"], "left_anti").unionByName(finer), "fingerprints")
    return lists


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    split_list: int = SPLIT_LIST) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest doc_id reachable.
    Copies share a fingerprint and are handled once.  A null or empty text
    has fingerprint zero and is linked like any other.  A row without doc_id
    takes part in no group and gets no component.
    """
    prints = written(document_fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"),
                       "fingerprints")
    links = (posting_lists(distinct, max_distance, split_list).repartition("mask", "key")
             .sortWithinPartitions("mask", "key", "node").mapInArrow(_posting_links(max_distance), "a long, b long"))
    groups = (distinct.join(components(links), "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id.

    Rows that share a doc_id stay or go together; a row without doc_id stays.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    return docs.join(groups.where("doc_id > component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(
        *[docs[c] for c in docs.columns])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with the fingerprint as 16 hexadecimal digits."""
    found = near_duplicates(documents(spark, folder))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
