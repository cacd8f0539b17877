"""The corpus operators over whole stored tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_bpe,
    collocations,
    conversations,
    divergence,
    language_id,
    neighbour_quality,
    packing,
    passages,
    simhash,
    toxicity,
    vector_search,
    whitening,
)
from tidemark.llm.common import in_split, table, tokenizer_file

BYTE_RANKS, WORD_TOKENIZER, END_ID = "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", 2
LEAST_SCORE = 0.7
NEAR_SHINGLE, NEAR_BITS = 4, 4


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    ranks = tokenizer_file(None, BYTE_RANKS)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.decode(byte_bpe.encode(docs, ranks).select("doc_id", "token_ids"), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    docs = table(spark, tables_dir, "documents")
    held_out = in_split(F.col("doc_id"), 4, 2)
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "reliable")


def divergence_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict by its distance from the languages' usual make-up."""
    docs = table(spark, tables_dir, "documents")
    return divergence.judge(docs, divergence.language_references(docs))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by whole-number inner product."""
    vectors = vector_search.quantised(table(spark, tables_dir, "embeddings"), 256)
    found = vector_search.nearest(vectors, vectors.where("id % 50 = 0"), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _judged(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document by its nearest labelled texts; a quarter of the labels is held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = in_split(F.col("doc_id"), 4, 2)
    model = neighbour_quality.train(docs, labels.where(~held_out))
    return _judged(neighbour_quality.score(docs.select("doc_id", "text", held_out.alias("held_out")), model))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096 tokens."""
    docs = table(spark, tables_dir, "documents")
    return packing.pack_texts(docs, tokenizer_file(None, WORD_TOKENIZER), END_ID, packing.Limits()).select(
        "doc_id", "start", "length", F.crc32("piece_ids").alias("ids_crc32"), F.col("row_tokens").alias("doc_tokens"), "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), NEAR_SHINGLE, NEAR_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share with documents of smaller ids, in word places."""
    found = passages.repeated_passages(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.explode("passages").alias("passage")).select(
        "doc_id", F.col("passage.start").alias("start_word"), F.col("passage.end").alias("end_word"), F.col("passage.source").alias("source_doc_id")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a third of the labels is held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = in_split(F.col("doc_id"), 3, 1)
    model = toxicity.train(docs, labels.where(~held_out))
    return _judged(toxicity.score(docs.select("doc_id", "text", held_out.alias("held_out")), model))


def training_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation's longest snapshot as one training text."""
    return conversations.training_chats(table(spark, tables_dir, "conversations"))


def bound_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words belong together most."""
    return collocations.collocations(table(spark, tables_dir, "documents"), 2000)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    vectors = whitening.whole_vectors(table(spark, tables_dir, "embeddings"), 64, 1_000_000)
    found = whitening.whiten(vectors, 16)
    return found.select(F.col("id").alias("vec_id"), "component", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened", "explained", "identity_error")
