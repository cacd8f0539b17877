"""The chain from raw documents to packed sequences; texts are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_texts_left_without_a_word_go(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [passage, f"\n{passage}\n", f"own start\n{passage}", None, "short"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert kept.schema == docs.schema
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {0: (passage, len(passage)), 2: ("own start\n", 10), 4: ("short", 5)}


def test_stages_hand_on_documents_and_pack_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    whole = packed.groupBy("doc_id").agg(F.sum("length").alias("placed"), F.max("row_tokens").alias("tokens"))
    assert whole.where("placed <> tokens").count() == 0
    assert whole.join(docs, "doc_id", "left_anti").count() == 0
    assert 0.3 * docs.count() < whole.count() < docs.count()
