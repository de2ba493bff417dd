"""Counts over whole texts that quality models and outlier rules share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assay.llm.text import WORDS_BYTES, pieces, split_words, texts, word_codes
from assay.llm.windows import window_order

COUNTS = ("n_words", "n_distinct", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_letters", "n_digits", "n_marks", "n_stops")
REPEAT_WINDOW = 3

_SPACE = b" \t\n\v\f\r"


def _byte_classes() -> np.ndarray:
    """For each byte, what it adds to word_chars, n_symbols, n_upper, n_letters, n_digits, n_marks and n_stops."""
    classes = np.zeros((256, 7), np.int64)
    for b in range(256):
        starts = b < 128 or b >= 192  # the others continue a character
        classes[b] = (starts and b not in _SPACE, b in b"#*$%&|<>", 65 <= b <= 90, bytes([b]).isalpha() or b >= 192,
                      48 <= b <= 57, 33 <= b < 127 and not bytes([b]).isalnum(), b in b".!?")
    return classes


def repeated_words(counts: np.ndarray, codes: np.ndarray, window: int = REPEAT_WINDOW) -> np.ndarray:
    """How many words of each text lie in a window of words that the text holds twice or more."""
    out = np.zeros(len(counts), np.int64)
    if len(codes) < window:
        return out
    ranks = window_order(codes, window)
    which = np.repeat(np.arange(len(counts)), counts)
    inside = np.flatnonzero(which[:len(ranks)] == which[window - 1:])
    order = inside[np.argsort(ranks[inside], kind="stable")]  # equal windows of a text become neighbours
    same = (ranks[order][1:] == ranks[order][:-1]) & (which[order][1:] == which[order][:-1])
    again = np.zeros(len(codes), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = again.copy()
    for i in range(1, window):
        covered[i:] |= again[:-i]
    np.add.at(out, which[covered], 1)
    return out


def text_counts(values: list[bytes]) -> dict[str, np.ndarray]:
    counts, words = split_words(values)
    ends = np.cumsum(counts)
    histogram = np.array([np.bincount(np.frombuffer(v, np.uint8), minlength=256) for v in values])
    chars, symbols, upper, letters, digits, marks, stops = (histogram @ _byte_classes()).T
    lines = [[line for line in v.split(b"\n") if line.strip(_SPACE)] for v in values]
    n_lines = np.fromiter(map(len, lines), np.int64, len(lines))
    found = {"n_words": counts, "word_chars": chars, "n_symbols": symbols, "n_lines": n_lines, "n_upper": upper,
             "n_letters": letters, "n_digits": digits, "n_marks": marks, "n_stops": stops,
             "n_distinct": np.fromiter((len(set(words[e - n:e])) for n, e in zip(counts.tolist(), ends.tolist())),
                                       np.int64, len(counts)),
             "n_dup_lines": n_lines - np.fromiter((len(set(x)) for x in lines), np.int64, len(lines)),
             "n_repeat_words": repeated_words(counts, word_codes(words)[0])}
    return {name: found[name] for name in COUNTS}


def document_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns of ``keep`` and a long for each of ``COUNTS``.

    ``word_chars`` counts characters inside words, ``n_symbols`` any of
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier
    line, ``n_repeat_words`` words in three-word windows that the text holds
    more than once.  A null text counts as empty.
    """

    def run(batches):
        for piece in pieces(batches, WORDS_BYTES):
            found = text_counts(piece.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), *map(piece.column, keep), *(pa.array(v, pa.int64()) for v in found.values())],
                ["doc_id", *keep, *found])

    source = texts(docs, *keep)
    kept = [f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep]
    return source.mapInArrow(run, ", ".join(["doc_id long", *kept, *(f"{c} long" for c in COUNTS)]))
