"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and returns the documents
that it keeps; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from assay.llm import mixing, packing, passages, simhash, toxicity
from assay.llm.text import documents, labels, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the toxic ones; empty texts, and rows without doc_id, stay."""
    return toxicity.without_toxic(docs, labels(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; repeated rows stay or go together."""
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    return passages.shortened_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or shortened so that sources share the words by weight; reruns agree."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the tokenised documents in sequences of bounded length; an empty text is one token."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written and read again."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus")
    return docs
