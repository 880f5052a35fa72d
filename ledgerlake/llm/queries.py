"""The text operators over a folder of tables, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import ann, bpe, dialogue, html_text, language_id, lexical_search, mixing, near_duplicates
from ledgerlake.llm import quality_rules, sketch_duplicates, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(key: str) -> Column:
    """A third of the rows, by a checksum of the key, that models never learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, repetition and sign counts of every document, and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality_rules.assess(docs, columns=["doc_id"]).select("doc_id", "quality.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the tagged ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.train_dictionaries(docs.filter(~_held_out("doc_id")))
    judged = docs.select("doc_id", _held_out("doc_id").alias("held_out"), language_id.identify("text", model).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.reliable")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").filter(~_held_out("doc_id"))
    model = toxicity.train(docs, labels)
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % the same."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=3, percent=90)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mixing.mix(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of ids and text.

    ``vocabulary`` is a file; by default the lower-casing one in ``TOKENIZER_DIR``.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return _token_digests(docs, bpe.BpeCodec(docs, vocabulary or default_vocabulary()))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _token_digests(docs: DataFrame, codec: bpe.BpeCodec) -> DataFrame:
    encoded = docs.withColumn("ids", codec.encode("text"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return pages.select("page_id", "url", html_text.main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return ann.nearest(vectors, vectors.filter("vec_id % 100 = 0"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation once per participant, who then speaks as the assistant."""
    return dialogue.perspectives(_table(spark, folder, "conversations"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return lexical_search.rank(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % the same, and which one is kept."""
    groups = sketch_duplicates.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
