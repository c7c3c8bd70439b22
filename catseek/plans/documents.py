"""Keyword search over a plain text corpus (``documents(doc_id, text)``).

The same matching operators as for definition text, with no database case
rule: text and keyword are both lower-cased.  Each document's text is
lower-cased once and tested against all keywords in one projection, so the
corpus is scanned once and never shuffled; ``doc_id`` is unique in the corpus,
so no aggregation is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, ShortType

from catseek.functions.patterns import keyword_test, validate_keywords
from catseek.operators.keyword_match import table_hits
from catseek.operators.matrix import combine, flag_names, name_flags, score
from catseek.sources.catalog import table_path

RED_RING = ("red", "ring")
# The five-word keyword set of the score job.
SCORE_KEYWORDS = ("red", "ring", "gold", "river", "stone")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(table_path(path, "documents")).select("doc_id", "text")


def requested_keywords(spark: SparkSession, path: str) -> DataFrame:
    """Distinct non-NULL keywords ever requested, kept exactly as typed."""
    kw = spark.read.parquet(table_path(path, "search_keywords")).select("key_word")
    return kw.where(F.col("key_word").isNotNull()).distinct()


def document_flags(docs: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``doc_id`` plus one positional 1-or-NULL flag per keyword, every document."""
    texts = docs.where(F.col("text").isNotNull())
    low = texts.select("doc_id", F.lower(F.col("text")).alias("_low"))
    one = F.lit(1).cast(ShortType())
    return low.select(
        "doc_id",
        *[
            F.when(keyword_test(F.col("_low"), F.col("_low"), k, None, text=True), one).alias(n)
            for k, n in zip(keywords, flag_names(keywords))
        ],
    )


def match_documents(docs: DataFrame, keywords: Sequence[str], combine_with: str = "all") -> DataFrame:
    """Documents holding all (or any) keywords, one flag column per keyword."""
    kws = validate_keywords(keywords)
    return name_flags(combine(document_flags(docs, kws), kws, combine_with), kws)


def score_documents(docs: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Documents holding at least one keyword, scored by distinct keywords hit."""
    kws = validate_keywords(keywords)
    flags = combine(document_flags(docs, kws), kws, "any")
    return flags.select("doc_id", score(kws).cast(IntegerType()).alias("score"))


def document_match_all(spark: SparkSession, path: str) -> DataFrame:
    """Documents containing both 'red' and 'ring'."""
    return match_documents(read_documents(spark, path), RED_RING, "all")


def match_any(spark: SparkSession, path: str) -> DataFrame:
    """Documents containing 'red' or 'ring', with one flag per keyword."""
    return match_documents(read_documents(spark, path), RED_RING, "any")


def match_score(spark: SparkSession, path: str) -> DataFrame:
    """Documents scored by how many of five keywords they contain."""
    return score_documents(read_documents(spark, path), SCORE_KEYWORDS)


def document_keyword_hits(docs: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(doc_id, key_word)`` for every document and keyword of a table it contains."""
    texts = docs.where(F.col("text").isNotNull())
    return table_hits(texts, ["doc_id"], "text", keywords, None, text=True)


def keyword_hits(spark: SparkSession, path: str) -> DataFrame:
    """Every document tested against every keyword users have requested."""
    return document_keyword_hits(read_documents(spark, path), requested_keywords(spark, path))


def approx_keyword_document_frequency(spark: SparkSession, path: str) -> DataFrame:
    """Approximate number of documents containing each requested keyword (0 when none)."""
    keywords = requested_keywords(spark, path)
    hits = document_keyword_hits(read_documents(spark, path), keywords)
    counts = hits.groupBy("key_word").agg(F.approx_count_distinct("doc_id", 0.01).alias("documents"))
    return keywords.join(counts, "key_word", "left").select(
        "key_word", F.coalesce(F.col("documents"), F.lit(0)).cast("bigint").alias("documents")
    )
