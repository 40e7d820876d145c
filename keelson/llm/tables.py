"""Reading, keying and keeping tables for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import session

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the folder the cluster shares and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it, and each reads only the columns it needs.
    """
    path = session.new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """Tells rows apart that share a ``doc_id`` but not a text. Rows equal in
    both get one key and are treated as one document."""
    return F.xxhash64("doc_id", "text")


def words(text: Column) -> Column:
    """The runs of other characters between ASCII white space; null: none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
