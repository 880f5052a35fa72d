"""Turns a corpus of documents into token ids for language-model training.

The stages run in order.  Each works on everything its predecessor kept.  All but
the last return the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, language_id, mixing, near_duplicates, quality_rules
from ledgerlake.llm.queries import default_vocabulary
from ledgerlake.sources.tables import new_location


def _free_name(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name += "_"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = _free_name(docs, "quality")
    return quality_rules.assess(docs, into=verdict).filter(F.col(verdict)["kept"]).select(*docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; languages are learned from the tagged ones."""
    model = language_id.train_dictionaries(docs)
    return docs.filter(language_id.identify("text", model)["reliable"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows get numbers of their own first, so that repeated or missing ids do no harm.
    """
    number, location = _free_name(docs, "row_number"), new_location(spark, "numbered_documents")
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(location)
    numbered = spark.read.parquet(location)
    groups = near_duplicates.near_duplicates(numbered, key=number)
    first = groups.filter(F.col(number) == F.col("component_id")).select(number)
    return numbered.join(first, number, "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the source mix takes, each as often as it is taken."""
    return mixing.apply_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    codec = bpe.BpeCodec(docs, default_vocabulary())
    encoded = docs.select("doc_id", "lang", "source", codec.encode("text").alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        location = new_location(spark, f"pipeline_{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
