"""The corpus pipeline on a small invented table."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # made up for the test: an insult, a copy, a shared passage and odd rows
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [(10_001, "you stupid worthless idiot moron trash clown scum loser pathetic disgusting", "en", "s", 0),
            (10_002, " ".join(f"tail{i}" for i in range(80)), "en", "s", 0), (10_003, " ".join(f"tail{i}" for i in range(80)), "en", "s", 0),
            (10_004, f"{passage} {' '.join(f'x{i}' for i in range(200))}", "en", "s", 0),
            (10_005, f"{passage} {' '.join(f'y{i}' for i in range(200))}", "en", "s", 0),
            (10_006, None, None, None, None), (10_007, "", "en", "s", 0)]
    docs = docs.unionByName(spark.createDataFrame(rows, DOCS))
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        docs_next = corpus_pipeline.written(stage(spark, docs, folder), "test")
        if name != "packing":
            assert docs_next.columns == docs.columns
            seen.append({r["doc_id"]: r["text"] for r in docs_next.collect()})
        docs = docs_next
    toxic, near, cut, mixed = seen
    assert 10_001 not in toxic and 10_002 in toxic
    assert 10_002 in near and 10_003 not in near
    assert cut[10_004].startswith("shared0") and cut[10_005].startswith("y0")
    assert 0 < len(mixed) <= len(cut)
    assert docs.count() > 0


def test_stages_take_an_empty_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], DOCS), folder).count() == 0, name
