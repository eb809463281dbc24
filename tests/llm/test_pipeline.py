"""The pipeline from raw documents to packed sequences, on rows made up for the test."""

from __future__ import annotations

import random
import uuid

import corpus_pipeline
from test_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def run(spark, scratch_dir, docs, items):
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    spark.createDataFrame(docs, SCHEMA).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_copies_and_leaks_go_and_clean_documents_stay(spark, scratch_dir):
    rng = random.Random(11)
    texts = [prose(rng, 120) for _ in range(40)]
    item = prose(rng, 30)
    docs = [(i, t, "xx", "web", len(t)) for i, t in enumerate(texts)]
    docs += [(100, texts[0], "xx", "web", 1), (101, texts[1] + " Ka to.", "xx", "web", 1), (102, f"{prose(rng, 80)} {item} {prose(rng, 80)}", "xx", "web", 1),
             (103, None, None, None, None), (None, "", "xx", None, 0), (104, texts[2], None, None, 0), (104, texts[2], None, None, 0)]
    kept = {r.doc_id for r in run(spark, scratch_dir, docs, [(1, item), (2, None), (2, "")])}
    assert set(range(3, 40)) <= kept and 102 not in kept
    assert [len(kept & group) for group in ({0, 100}, {1, 101}, {2, 104})] == [1, 1, 1]


def test_empty_tables(spark, scratch_dir):
    assert run(spark, scratch_dir, [], []) == []
