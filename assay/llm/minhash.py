"""Near-duplicate documents by word-shingle similarity: fast similarity sketches, banding, exact confirmation.

A sketch has a fixed number of bins.  In each round every shingle of a text is
thrown into one bin with a value that is larger than all values of earlier
rounds, and a bin keeps its smallest value.  Rounds stop as soon as no bin is
empty; from half-way on, a round throws all shingles into the bin of its own
number, so every bin fills.  Two texts agree in a bin with the probability of
their Jaccard similarity, and the share of bins in which they agree is as
concentrated around it as that of independent draws.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.components import components
from assay.llm.text import documents, pieces, split_words, texts, word_codes, written
from assay.llm.windows import mix

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.85

# Bands of a sketch and bins in each.  A pair at 0.85 shares no band once in 140 million pairs.
BANDS = 32
BAND_BINS = 5

# Members of a family that are held at once on either side of a comparison.
BLOCK = 2048

# Size of the filter that tells which documents are compared, as a power of two; a full one only costs time.
MARK_BITS = 26

_STEP = 0x9E3779B97F4A7C15
_FACTORS = 0xC2B2AE3D27D4EB4F
_WORD = 1 << 64
_EMPTY = np.uint64(_WORD - 1)


def shingle_sets(values: list[bytes], shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct shingles each text has, and their 64-bit hashes, ascending within each text.

    Letters A-Z are lower-cased.  A text with fewer words than a shingle has
    its whole word sequence as the only one; a text without words has none.
    """
    counts, words = split_words([value.lower() for value in values])
    if not words:
        return np.zeros(len(values), np.int64), np.zeros(0, np.uint64)
    codes, distinct = word_codes(words)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[codes]
    factors = [np.uint64(pow(_FACTORS, i + 1, _WORD)) for i in range(shingle_words)]
    spare = np.append(hashes, np.zeros(shingle_words, np.uint64))
    windows = sum(spare[i:i + len(hashes)] * factor for i, factor in enumerate(factors))
    starts, room = np.cumsum(counts) - counts, np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    ends = np.cumsum(room)
    found = windows[np.repeat(starts - ends + room, room) + np.arange(ends[-1])]
    for i in np.flatnonzero((counts > 0) & (counts < shingle_words)).tolist():
        own = hashes[starts[i]:starts[i] + counts[i]]
        found[ends[i] - 1] = np.uint64(counts[i]) + sum(h * factor for h, factor in zip(own[:, None], factors))[0]
    found = mix(found)
    for a, b in zip((ends - room).tolist(), ends.tolist()):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[(ends - room)[room > 0]] = True
    return np.add.reduceat(np.append(new, False), ends - room, dtype=np.int64) * (room > 0), found[new]


def sketches(sizes: np.ndarray, shingles: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values for each set of hashes; a set without members gives an unfilled row."""
    out = np.full((len(sizes), bins), _EMPTY)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    low = np.uint64((1 << 48) - 1)
    for number in range(2 * bins):
        if not len(owner):
            break
        thrown = mix(shingles + np.uint64((number + 1) * _STEP % _WORD))
        # the round's number leads each value, so that a later round never takes over a filled bin
        value = (np.uint64(number) << np.uint64(48)) | (thrown & low)
        into = (thrown >> np.uint64(48)) * np.uint64(bins) >> np.uint64(16) if number < bins else np.uint64(number - bins)
        np.minimum.at(flat, owner * bins + np.asarray(into).astype(np.int64), value)
        open_ = (out == _EMPTY).any(axis=1)[owner]
        owner, shingles = owner[open_], shingles[open_]
    return out


def band_keys(found: np.ndarray, bands: int) -> np.ndarray:
    """A hash for the values of each band of each sketch."""
    parts = found.reshape(len(found), bands, -1)
    out = np.repeat(np.arange(bands, dtype=np.uint64)[None, :], len(found), axis=0)
    for i in range(parts.shape[2]):
        out = mix(out + parts[:, :, i])
    return out


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, digest, bands): a digest of the whole shingle set and the band keys of its sketch."""

    def run(batches):
        for piece in pieces(batches, 4 << 20):
            sizes, shingles = shingle_sets(piece.column("text").to_pylist(), shingle_words)
            data, ends = shingles.astype("<u8").view(np.uint8), 8 * np.cumsum(sizes)
            digests = [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip((ends - 8 * sizes).tolist(), ends.tolist())]
            keys = band_keys(sketches(sizes, shingles, BANDS * BAND_BINS), BANDS).view(np.int64).ravel()
            bands = pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, BANDS, dtype=np.int32), keys)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sizes), pa.array(digests, pa.binary()), bands],
                                             ["doc_id", "n_shingles", "digest", "bands"])

    return texts(docs).mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _node_marks(nodes: DataFrame) -> np.ndarray:
    """One bit for each hash slot that a node falls into: a filter of fixed size, filled by Spark."""
    slot = F.pmod(F.xxhash64("node"), F.lit(1 << MARK_BITS)) + 1  # bitmaps number bits from one
    parts = nodes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros(1 << MARK_BITS >> 3, np.uint8)
    for row in parts.collect():
        start = (row["part"] - 1) * len(row["bits"])
        held = np.frombuffer(row["bits"], np.uint8)[:len(out) - start]
        out[start:start + len(held)] = held
    return out


def _sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles): the whole shingle set of each of ``nodes``, as bytes, with a few that are no nodes.

    Texts stay where they are: a document is passed over if its slot holds no node.
    """
    marks = _node_marks(nodes)
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << MARK_BITS))

    def run(batches):
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            wanted = batch.filter(pa.array((marks[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)))
            for piece in pieces([wanted], 4 << 20):
                sizes, shingles = shingle_sets(piece.column("text").to_pylist(), shingle_words)
                data, ends = shingles.tobytes(), 8 * np.cumsum(sizes)
                sets = [data[a:b] for a, b in zip((ends - 8 * sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sets, pa.binary())], ["node", "shingles"])

    return texts(docs.where("doc_id is not null"), slot.alias("slot")).mapInArrow(run, "node long, shingles binary")


def _similar(shared: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (one + other - shared)


def _confirm(percent: int):
    """Compare the two shingle sets of each row."""

    def run(batches):
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("shingles").to_pylist(), batch.column("root_shingles").to_pylist()):
                one, other = np.frombuffer(one, "<u8"), np.frombuffer(other, "<u8")
                both = np.concatenate([one, other])
                both.sort()
                linked.append(bool(_similar(np.count_nonzero(both[1:] == both[:-1]), len(one), len(other), percent)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("root"), pa.array(linked, pa.bool_())],
                                             ["node", "root", "linked"])

    return run


def _compare_blocks(percent: int):
    """Links between the members of two blocks of one family, by the overlap of their whole sets."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        links = []
        if len(left) and len(right):
            nodes = right.column("node").to_numpy()
            sets = [np.frombuffer(x, "<u8") for x in right.column("shingles").to_pylist()]
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            known, codes = np.unique(np.concatenate(sets), return_inverse=True)
            starts, marks = np.cumsum(sizes) - sizes, np.zeros(len(known), np.int32)
            for node, own in zip(left.column("node").to_pylist(), left.column("shingles").to_pylist()):
                own = np.frombuffer(own, "<u8")
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                at = at[known[at] == own]
                marks[at] = 1
                shared = np.add.reduceat(marks[codes], starts)
                marks[at] = 0
                links += [(node, other) for other in nodes[_similar(shared, len(own), sizes, percent)].tolist() if other != node]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def similar_links(docs: DataFrame, signatures: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(a, b): links that connect every two distinct texts whose sketches share a band and whose sets are similar.

    ``signatures`` has one row for each distinct set.  Every member of a
    band's posting list is compared with the list's smallest member, its
    root, so a list of copies of one text costs one comparison a member.
    Members that are not similar to their root may still be similar to each
    other: they are compared with the rest of the root's family, block by
    block, in as many tasks as there are pairs of blocks.
    """
    postings = signatures.select(F.explode("bands").alias("key"), "node")
    roots = postings.groupBy("key").agg(F.min("node").alias("root"), F.count("*").alias("members"))
    met = written(postings.join(roots.where("members > 1").drop("members"), "key").where("node != root")
                  .select("node", "root").distinct(), "similar")
    sets = written(_sets(docs, met.select("node").union(met.select("root")).distinct(), shingle_words), "similar")
    # neither side renames a column before its join, so that both read the same shuffled sets
    both = (met.alias("met").join(sets.alias("own"), F.col("met.node") == F.col("own.node"))
            .join(sets.alias("other"), F.col("met.root") == F.col("other.node")))
    judged = written(both.select("met.node", "met.root", "own.shingles", F.col("other.shingles").alias("root_shingles"))
                     .mapInArrow(_confirm(percent), "node long, root long, linked boolean"), "similar")

    families = (judged.groupBy("root").agg(F.count("*").alias("members"), F.count_if(~F.col("linked")).alias("apart"))
                .where("apart > 0 and members > 1")
                .select("root", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    members = judged.join(families, "root").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    block = ["root", "asking", "asked"]
    asking = members.where("not linked").select("root", F.col("own").alias("asking"), every.alias("asked"), "node")
    asked = members.select("root", every.alias("asking"), F.col("own").alias("asked"), "node")
    asked = asked.join(sets, "node").select(*[F.col(c).alias(c) for c in (*block, "node", "shingles")])
    more = (asking.join(sets, "node").groupBy(*block).cogroup(asked.groupBy(*block))
            .applyInArrow(_compare_blocks(percent), "a long, b long"))
    return judged.where("linked").select(F.col("node").alias("a"), F.col("root").alias("b")).union(more)


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked if their sets of distinct word shingles have a
    Jaccard similarity of at least ``min_similarity``, taken in whole per
    cent; ``component_id`` is the smallest doc_id reachable, and that document
    is kept.  A null or empty text has no shingles and is linked with nothing.
    Equal sets are compared once.  A row without doc_id takes part in no
    group, has no component and is kept; rows that share a doc_id share the
    smallest component of their texts.
    """
    percent = round(100 * min_similarity)
    found = written(_signatures(docs, shingle_words), "similar")
    distinct = written(found.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
                       .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "similar")
    groups = distinct.join(components(similar_links(docs, distinct, shingle_words, percent)), "node", "left")
    groups = groups.select("digest", F.coalesce("component", "node").alias("group"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return (found.join(groups, "digest", "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by similarity of five-word shingles."""
    return similar_documents(documents(spark, folder))
