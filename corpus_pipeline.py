"""From raw documents to packed training sequences.

Each stage works on all that the stage before it kept.  Stages but the last
return the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language_id, packing, passages, simhash, toxicity
from tidemark.llm.common import table, tokenizer_file
from tidemark.llm.queries import END_ID, LEAST_SCORE, NEAR_BITS, NEAR_SHINGLE, WORD_TOKENIZER
from tidemark.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = toxicity.train(docs, table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model, to="_toxicity").where(F.col("_toxicity") < LEAST_SCORE).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised with enough confidence."""
    found = language_id.identify(docs.select(F.struct(*docs.columns).alias("_row"), "text"), language_id.train(docs))
    return found.where("reliable").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = simhash.near_duplicates(docs, NEAR_SHINGLE, NEAR_BITS)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that documents of smaller ids hold too; those left without a word go."""
    cut = passages.drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All tokens of the documents in sequences of 4096, with the ids of each piece."""
    return packing.pack_texts(docs, tokenizer_file(None, WORD_TOKENIZER), END_ID, packing.Limits())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, each written to the shared folder and read again by the next."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
