"""Language of each word by a linear-chain conditional random field, and of each text by its words.

Affixes, character trigrams and a lexicon speak for a language at each word;
learned transitions make neighbours agree unless the words say otherwise, so
text that switches language is labelled piece by piece.
"""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.llm.text import documents, pieces, split_words, texts, word_codes

# Labelled documents of each language that the model is fitted on, drawn by a hash of their id and read whole.
FIT_DOCUMENTS = 150

# Words of a text that stay together in a chain to learn from, and chains that one gradient step reads.
EXCERPT = 60
STEP_CHAINS = 256

LEXICON = 2000
BUCKETS = 1 << 14
UNKNOWN = "und"

# Words that one stretch labels, and words around it that it also sees.  Over so many words a chain forgets its past.
STRETCH = 256
CONTEXT = 16

REMEMBERED = 1 << 19


def word_features(word: bytes, lexicon: frozenset[bytes]) -> list[int]:
    """Hashed affixes, trigrams and, for a frequent word, itself; none for a word without a letter."""
    text = word.decode("utf-8", "replace").lower()
    letters = "".join(filter(str.isalpha, text))
    if not letters:
        return []
    padded = f"^{letters}$"
    names = [padded[i:i + 3] for i in range(len(padded) - 2)]
    names += [f"<{letters[:1]}", f"<{letters[:2]}", f"<{letters[:3]}", f">{letters[-1:]}", f">{letters[-2:]}", f">{letters[-3:]}"]
    if letters.encode() in lexicon:
        names.append(f"={letters}")
    return [zlib.crc32(name.encode()) % BUCKETS for name in names]


def forward_backward(scores: np.ndarray, valid: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What comes before and what comes after, for each label at each place of many chains at once.

    ``scores`` has the shape (places, chains, labels), ``moves`` the weight of
    each label after each.  The first result includes a place's own score,
    their product is proportional to the label's probability there.  Places
    that are not ``valid`` lie before or after a chain and pass nothing on.
    """
    steps, chains, labels = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    before, after = np.empty_like(local), np.empty_like(local)
    edge = np.zeros((1, chains), bool)
    begins = valid & ~np.concatenate([edge, valid[:-1]])
    ends = valid & ~np.concatenate([valid[1:], edge])
    state = np.ones((chains, labels))
    for t in range(steps):
        state = state @ moves
        state[begins[t]] = 1
        state *= local[t]
        state /= state.sum(axis=1, keepdims=True)
        before[t] = state
    state = np.ones((chains, labels))
    for t in range(steps - 1, -1, -1):
        state[ends[t]] = 1
        after[t] = state
        state = (state * local[t]) @ moves.T
        state /= state.sum(axis=1, keepdims=True)
    return before, after


def marginals(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    out = before * after
    return out / out.sum(axis=2, keepdims=True)


def fit(chains: list[tuple[list[bytes], np.ndarray]], labels: int, lexicon: frozenset[bytes], steps: int = 60,
        ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transitions from chains of words with a label each, by gradient steps on the likelihood.

    The steps take the chains in turns, at least once each, so memory stays
    bounded however many there are.
    """
    all_codes, distinct = word_codes(list(chain.from_iterable(words for words, _ in chains)))
    all_sizes = np.array([len(words) for words, _ in chains])
    ends = np.cumsum(all_sizes)
    all_truth = np.concatenate([own for _, own in chains])
    features = [word_features(w, lexicon) for w in distinct]
    counts = np.array([len(f) for f in features])
    starts = np.cumsum(counts) - counts
    all_features = np.fromiter(chain.from_iterable(features), np.int64, counts.sum())
    turns = -(-len(chains) // STEP_CHAINS)
    weights, transitions = np.zeros((BUCKETS, labels)), np.zeros((labels, labels))
    state = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(transitions), np.zeros_like(transitions)]
    spread = lambda index, values, n: np.stack([np.bincount(index, v, minlength=n) for v in values.T], axis=1)
    for step in range(1, max(steps, turns) + 1):
        first, last = (len(chains) * (step % turns + i) // turns for i in (0, 1))
        sizes, words = all_sizes[first:last], slice(ends[first] - all_sizes[first], ends[last - 1])
        distinct, codes = np.unique(all_codes[words], return_inverse=True)
        held = counts[distinct]
        owner = np.repeat(np.arange(len(distinct)), held)
        feature = all_features[np.repeat(starts[distinct] - np.cumsum(held) + held, held) + np.arange(len(owner))]
        shape = sizes.max(), len(sizes)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(np.arange(len(sizes)), sizes)
        valid = np.zeros(shape, bool)
        valid[place] = True
        known = np.zeros((*shape, labels))
        known[(*place, all_truth[words])] = 1
        pairs = valid[1:] & valid[:-1]
        moved = np.einsum("tci,tcj->ij", known[:-1] * pairs[..., None], known[1:])
        by_word = spread(owner, weights[feature], len(distinct))
        scores = np.zeros((*shape, labels))
        scores[place] = by_word[codes]
        moves = np.exp(transitions)
        before, after = forward_backward(scores, valid, moves)
        expected = marginals(before, after)
        wrong = spread(codes, (expected - known)[place], len(distinct))
        slope = spread(feature, wrong[owner], BUCKETS) / len(codes) + ridge * weights
        ahead = after[1:] * np.exp(scores[1:] - scores[1:].max(axis=2, keepdims=True))
        joint = np.einsum("tci,tcj->tcij", before[:-1], ahead) * moves
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        turn = ((joint * pairs[..., None, None]).sum(axis=(0, 1)) - moved) / len(codes) + ridge * transitions
        for k, (value, gradient) in enumerate(((weights, slope), (transitions, turn))):
            mean, square = state[2 * k], state[2 * k + 1]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            value -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights, transitions


def switched_chains(samples: pd.DataFrame, names: list[str], seed: int = 3) -> list[tuple[list[bytes], np.ndarray]]:
    """Chains that switch language: whole texts cut into excerpts, three after one another in a seeded order."""
    excerpts = []
    for lang, text in zip(samples["lang"], samples["text"]):
        words = bytes(text).split()
        excerpts += [(words[i:i + EXCERPT], names.index(lang)) for i in range(0, len(words), EXCERPT)]
    order = np.random.default_rng(seed).permutation(len(excerpts))
    out = []
    for start in range(0, len(order), 3):
        own = [excerpts[i] for i in order[start:start + 3]]
        out.append((list(chain.from_iterable(words for words, _ in own)),
                    np.repeat([label for _, label in own], [len(words) for words, _ in own])))
    return out


def drawn_documents(docs: DataFrame, fit_documents: int) -> DataFrame:
    """(doc_id, lang) of at most ``fit_documents`` documents of each language: those whose ids hash lowest.

    A threshold by the language's size leaves a few times as many to rank,
    so no task ranks a whole language.
    """
    rows = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    sizes = rows.groupBy("lang").agg(F.count("*").alias("size"))  # the model holds a column for each of them too
    low = (rows.join(F.broadcast(sizes), "lang").where(place * F.col("size") < 2 * fit_documents + 100)
           .select("doc_id", "lang").distinct())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id"))
    return low.withColumn("rank", rank).where(F.col("rank") <= fit_documents).select("doc_id", "lang")


def _learn(docs: DataFrame, fit_documents: int) -> tuple[list[str], np.ndarray, np.ndarray, frozenset[bytes]]:
    samples = (docs.select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
               .join(F.broadcast(drawn_documents(docs, fit_documents)), ["doc_id", "lang"])
               .where(F.col("text").isNotNull()).groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
               .toPandas().sort_values(["doc_id", "lang"]))
    samples = samples[np.array([bool(bytes(text).strip()) for text in samples["text"]], bool)]
    names = sorted(set(samples["lang"]))
    if not names:
        return names, np.zeros((BUCKETS, 0)), np.zeros((0, 0)), frozenset()
    chains = switched_chains(samples, names)
    times = Counter("".join(filter(str.isalpha, w.decode().lower())).encode() for words, _ in chains for w in words)
    lexicon = frozenset(w for w, n in times.most_common(LEXICON) if n > 2 and w)
    return names, *fit(chains, len(names), lexicon), lexicon


def label_languages(docs: DataFrame, taught: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """(doc_id, lang_pred, score, starts, langs): the language of each text, and the stretches that it consists of.

    ``taught`` holds the documents to learn from, with their ``lang``; at most
    ``fit_documents`` of each language are drawn.  ``lang_pred`` has the
    largest expected share of the words with a letter, and ``score`` is that
    share.  ``starts`` and ``langs`` give the first word and the language of
    each stretch.  A null text, one without a letter, or any text if nothing
    was taught, is ``und`` with score 0.
    """
    names, weights, transitions, lexicon = _learn(taught, fit_documents)
    count, moves = max(len(names), 1), np.exp(transitions)

    def word_scores(words: list[bytes], known: dict) -> np.ndarray:
        """Label scores of distinct words, and whether each has a letter."""
        if len(known) > REMEMBERED:
            known.clear()
        fresh = [w for w in words if w not in known]
        features = [word_features(w, lexicon) for w in fresh]
        sizes = np.fromiter(map(len, features), np.int64, len(features))
        flat = np.fromiter(chain.from_iterable(features), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(fresh)), sizes)
        columns = [np.bincount(owner, w[flat], minlength=len(fresh)) for w in weights.T]
        known.update(zip(fresh, zip(*(c.tolist() for c in columns), (sizes > 0).tolist())))
        return np.array([known[w] for w in words], float).reshape(len(words), count + 1)

    def word_marginals(counts: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Probability of each label for all words of the texts, in stretches that see their surroundings."""
        ends = np.cumsum(counts)
        stretches = -(-counts // STRETCH)
        text = np.repeat(np.arange(len(counts)), stretches)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        first = (ends - counts)[text] + nth * STRETCH
        width = min(STRETCH, int(counts.max()))
        at = first[None, :] + np.arange(-CONTEXT, width + CONTEXT)[:, None]
        valid = (at >= (ends - counts)[text]) & (at < ends[text])
        found = marginals(*forward_backward(scores[np.clip(at, 0, len(scores) - 1)] * valid[..., None], valid, moves))
        core = slice(CONTEXT, CONTEXT + width)
        return found[core].transpose(1, 0, 2)[valid[core].T]

    def run(batches):
        known: dict[bytes, tuple] = {}
        for piece in pieces(batches, (8 << 20) // max(count, 4)):
            counts, words = split_words(piece.column("text").to_pylist())
            rows = len(counts)
            shares, cuts, spoken = np.zeros((rows, count)), np.zeros(0, np.int64), np.zeros(0, np.int64)
            text = np.repeat(np.arange(rows), counts)
            if names and words:
                codes, distinct = word_codes(words)
                scores = word_scores(distinct, known)[codes]
                found = word_marginals(counts, scores[:, :-1])
                shares = np.stack([np.bincount(text, x * scores[:, -1], minlength=rows) for x in found.T], axis=1)
                best = found.argmax(axis=1)
                cuts = np.flatnonzero(np.concatenate([[True], (best[1:] != best[:-1]) | (text[1:] != text[:-1])]))
                spoken = best[cuts]
            total, top = shares.sum(axis=1), shares.argmax(axis=1)
            labels = np.array([*names, UNKNOWN], object)
            offsets = pa.array(np.searchsorted(text[cuts], np.arange(rows + 1)), pa.int32())
            starts = cuts - (np.cumsum(counts) - counts)[text[cuts]]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(labels[np.where(total > 0, top, len(names))], pa.string()),
                 pa.array(shares.max(axis=1) / np.maximum(total, 1e-300)),
                 pa.ListArray.from_arrays(offsets, pa.array(starts, pa.int64())),
                 pa.ListArray.from_arrays(offsets, pa.array(labels[spoken], pa.string()))],
                ["doc_id", "lang_pred", "score", "starts", "langs"])

    return texts(docs).mapInArrow(run, "doc_id long, lang_pred string, score double, starts array<long>, langs array<string>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a tagger that never sees a third of the languages given.

    The documents held out are those whose id, as text, has a CRC-32 that
    leaves 1 when divided by 3.
    """
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = label_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
