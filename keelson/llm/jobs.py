"""The corpus jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role,
text) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (alignment, bpe, clustering, language_model, languages, licenses, line_runs,
                         near_duplicates, neighbours, packing, quality, tables, token_counts)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(tables.read(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether it is kept, its host considered."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "source", "text")
    judged = quality.judge(docs, text_kept=False)
    return judged.select("doc.doc_id", *[f"q.{name}" for name in quality.MEASURES],
                         "base_failed", "kept", "host_rate")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_duplicates.mark_duplicates(tables.read(spark, data_dir, "documents"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(tables.read(spark, data_dir, "embeddings"), F.expr("vec_id % 100 = 0"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the passages it repeats."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return line_runs.remove_repeats(docs).select("doc.doc_id", "text", "n_lines", "n_removed", "runs")


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    ids = bpe.encode(tables.read(spark, data_dir, "documents"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return bpe.decode(ids).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of the training part."""
    docs = tables.read(spark, data_dir, "documents")
    model = language_model.train(docs.where(~language_model.held_out()))
    return language_model.score(docs, model)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = tables.read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
                          F.lit(False))
    model = languages.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        languages.predicted(model, docs).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan(tables.read(spark, data_dir, "documents"))


def align_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document."""
    return alignment.align(tables.read(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    return token_counts.measure(tables.read(spark, data_dir, "documents"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in sixteen clusters."""
    return clustering.cluster(tables.read(spark, data_dir, "embeddings"))
