"""Pack tokenised documents into training sequences in document order.

Sequences are windows of the token stream.  Dynamic programming over the ends
of documents and sentences chooses the cuts that cost least, counting padding
and a penalty for every cut inside a document; a monotone queue gives the best
earlier cut in constant time.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections import deque
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from assay.llm.text import documents, pieces, split_words, texts

LENGTH = 2048
END_ID = 1

# What a cut costs, in tokens of padding.
SENTENCE_CUT = 12
INNER_CUT = 64

# A stretch without a boundary may be cut inside after each such part of a sequence.
INNER_PARTS = 16

# Distinct words whose ids a Python worker remembers.
REMEMBERED = 1 << 19

# Stands for a missing doc_id inside a task.
NO_ID = np.iinfo(np.int64).min

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")


class WordTokenizer(dict):
    """Numbers for words, and the ids of each numbered word by a tokenizer that never joins text across white space.

    A word is tokenized and numbered when it is first looked up.  Words of
    Latin letters with trailing marks, nearly all words, go straight to the
    tokenizer's model; the rest take its whole path.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # a byte-level model spells a printable byte as itself and the others as characters from 256 on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.spelling = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.marks: dict[str, list[int]] = {"": []}
        self.flat, self.sizes, self.closing = array("I"), array("q"), bytearray()

    def _ids(self, word: bytes) -> list[int]:
        text = word.decode("utf-8", "replace")
        body = text.rstrip(_MARKS)
        if not (body.isalpha() and max(body) <= "\xff"):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        spelled = body.lower()
        if not body.isascii():
            spelled = "".join(map(self.spelling.__getitem__, spelled.encode()))
        marks = text[len(body):]
        if marks not in self.marks:
            self.marks[marks] = [t.id for t in self.model.tokenize(marks)]
        return [t.id for t in self.model.tokenize(spelled)] + self.marks[marks]

    def __missing__(self, word: bytes) -> int:
        ids = self._ids(word)
        self.flat.extend(ids)
        self.sizes.append(len(ids))
        self.closing.append(word[-1:] in b".!?")
        self[word] = number = len(self.sizes) - 1
        return number

    def forget(self) -> None:
        """Start numbering anew."""
        self.clear()
        self.flat, self.sizes, self.closing = array("I"), array("q"), bytearray()


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process, which later tasks find with the words it has seen."""
    return WordTokenizer(definition)


def token_stream(values: list[bytes], tokenizer: WordTokenizer, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of the texts in one row, where each text ends and where its sentences end."""
    # ids don't depend on ASCII case, except in the name of a special token
    counts, words = split_words([v if b"<|" in v else v.lower() for v in values])
    if len(tokenizer) > REMEMBERED:
        tokenizer.forget()
    codes = np.fromiter(map(tokenizer.__getitem__, words), np.int64, len(words))
    end = len(tokenizer.sizes)
    codes = np.insert(codes, np.cumsum(counts), end)
    # copies: the arrays grow with the next words
    flat, sizes = np.append(np.array(tokenizer.flat, np.uint32), np.uint32(end_id)), np.append(np.array(tokenizer.sizes, np.int64), 1)
    closing = np.append(np.array(tokenizer.closing, bool), False)
    own = sizes[codes]
    at = np.cumsum(own)
    shift = (np.cumsum(sizes) - sizes)[codes] - (at - own)
    stream = flat[np.arange(at[-1]) + np.repeat(shift, own)]
    return stream, at[codes == end], at[closing[codes]]


def window_cuts(ends: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """The cheapest cuts among ``ends``, ascending places that may close a window; the last one always does.

    ``best[i]``, the least cost up to place i, is the cost of a cut there plus
    padding plus the best earlier place within ``length``.  Padding is linear
    in both places, so a queue of earlier places with growing cost suffices.
    """
    places, prices = [0, *ends.tolist()], [0, *costs.tolist()]
    back = [0] * len(places)
    queue = deque([(0, 0, 0)])  # cost up to a place plus the place, the place, its index
    for i in range(1, len(places)):
        place = places[i]
        while queue[0][1] < place - length:
            queue.popleft()
        value, _, back[i] = queue[0]
        value += prices[i] + length
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, i))
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(places[i])
        i = back[i]
    return cuts[::-1]


def _places(docs: np.ndarray, sentences: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a window may end, and what that costs; long stretches without a boundary get places inside."""
    ends = np.union1d(docs, sentences)
    gaps, step = np.diff(ends, prepend=0), max(1, length // INNER_PARTS)
    wide = np.flatnonzero(gaps > step)
    inner = [np.arange(ends[i] - gaps[i] + step, ends[i], step) for i in wide]
    places = np.union1d(ends, np.concatenate(inner)) if inner else ends
    costs = np.full(len(places), INNER_CUT)
    costs[np.isin(places, sentences)] = SENTENCE_CUT
    costs[np.isin(places, docs)] = 0
    return places, costs


def pack(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` tokens.

    Each partition is packed on its own, in order of doc_id, so no text moves;
    only its last sequence can be short.  Every document ends with ``end_id``,
    so a null or empty text is one token.  ``ids_crc32`` is the checksum of the
    piece's ids as little-endian unsigned 32-bit numbers.  Repeated rows are
    packed as often as they occur, rows without doc_id like any other.  The tokenizer is read where this is called
    and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = json.dumps(json.load(file), ensure_ascii=False)

    def run(batches):
        tokenizer = word_tokenizer(definition)
        sequence = TaskContext.get().partitionId() << 33
        # tokens not packed yet, and for each document in them: id, tokens in all, where it starts and ends here
        stream, ids, totals, starts, ends = np.zeros(0, np.uint32), *[np.zeros(0, np.int64)] * 4
        for piece in chain(pieces(batches, 4 << 20), [None]):
            sentences = np.zeros(0, np.int64)
            if piece is not None:
                found, stops, sentences = token_stream(piece.column("text").to_pylist(), tokenizer, end_id)
                held = len(stream)
                sizes = np.diff(stops, prepend=0)
                stream = np.concatenate([stream, found])
                ids = np.concatenate([ids, pc.fill_null(piece.column("doc_id"), NO_ID).to_numpy()])
                totals, starts = np.concatenate([totals, sizes]), np.concatenate([starts, stops - sizes + held])
                ends, sentences = np.concatenate([ends, stops + held]), sentences + held
            if not len(stream):
                continue
            cuts = np.array(window_cuts(*_places(ends, sentences, length), length))
            if piece is not None:  # the last window may still grow
                cuts = cuts[:-1]
            if not len(cuts):
                continue
            edges = np.union1d(cuts, ends[ends <= cuts[-1]])
            begins = np.append(0, edges[:-1])
            owner, window = np.searchsorted(ends, begins, "right"), np.searchsorted(cuts, begins, "right")
            data = stream.astype("<u4", copy=False)
            sums = [zlib.crc32(data[a:b]) for a, b in zip(begins.tolist(), edges.tolist())]
            columns = [begins - starts[owner], edges - begins, sums, totals[owner], sequence + window,
                       begins - np.append(0, cuts)[window]]
            yield pa.RecordBatch.from_arrays([pa.array(ids[owner], mask=ids[owner] == NO_ID), *(pa.array(c, pa.int64()) for c in columns)],
                                             [c.split()[0] for c in PIECES.split(", ")])
            sequence += len(cuts)
            done, left = cuts[-1], ends > cuts[-1]
            stream, ids, totals = stream[done:], ids[left], totals[left]
            starts, ends = starts[left] - done, ends[left] - done

    return texts(docs).sortWithinPartitions("doc_id").mapInArrow(run, PIECES)


def document_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents packed; the tokenizer's folder defaults to the variable TOKENIZER_DIR."""
    folder_used = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return pack(documents(spark, folder), os.path.join(folder_used, "word_bpe_49k.json"))
