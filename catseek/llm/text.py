"""Column expressions and readers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The ``documents`` table of a corpus folder."""
    return spark.read.parquet(f"{path}/documents.parquet")


def words(text: Column) -> Column:
    """All words of a text in order; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; a null text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000, most_bytes: int = 16 << 20) -> DataFrame:
    """Mark a materialised table for broadcast when its measured size is within both bounds.

    A larger table is returned as it is, and Spark joins it by a shuffle.
    """
    text = [F.sum(F.coalesce(F.octet_length(c), F.lit(0))) for c, kind in df.dtypes if kind in ("string", "binary")]
    rows, *lengths = df.select(F.count("*"), *text).first()
    small = rows <= most_rows and rows * 8 * len(df.columns) + sum(x or 0 for x in lengths) <= most_bytes
    return F.broadcast(df) if small else df
