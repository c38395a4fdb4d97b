"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before kept.  Between stages the
documents are written as Parquet to the shared folder, so a stage that fails or
loses executors starts again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsight.llm import decontamination, exact_dedup, language_id, near_duplicates, packing
from flowsight.llm.graphs import written
from flowsight.session import table_path

#: The languages that the corpus is made of.
LANGUAGES = ("de", "en", "es", "fr")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are surely in one of the corpus's languages."""
    return language_id.keep_languages(docs, LANGUAGES)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents with equal texts."""
    return exact_dedup.drop_copies(docs)


def distinct_enough(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", distinct),
    ("near_duplicates", distinct_enough),
    ("decontamination", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
