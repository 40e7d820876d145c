"""Raw documents to packed training sequences, in five stages.

Every stage takes all documents that the one before it kept. Its result is
written as Parquet and read again, so a stage can be repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.llm import languages, line_runs, near_duplicates, packing, quality, tables


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    return languages.keep_known(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, their host considered."""
    return quality.keep_good(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier place has already."""
    return line_runs.drop_repeats(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_first(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("line dedup", without_repeats),
    ("near dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
