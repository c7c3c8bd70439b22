"""Assigning rows to shards by jump consistent hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catseek.llm.prefix_sums import range_of, range_starts
from catseek.llm.text import read_documents
from catseek.session import reliable_checkpoint


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, after Lamping and Veach (2014), for all keys at once.

    A key jumps ahead through the shard numbers, driven by a generator that it
    seeds, and stays at its last number below ``shards``.  So one more shard
    takes keys only into itself, and no table of shards is kept.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        ahead = ((shard[moving] + 1) * (2.0**31 / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1))).astype(np.int64)
        moving, ahead = moving[ahead < shards], ahead[ahead < shards]
        shard[moving] = ahead
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a 64-bit hash."""

    @F.pandas_udf("int")
    def jump(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(jump_hash(keys.to_numpy(np.int64), shards).astype(np.int32))

    return jump(key)


def number_in_shards(df: DataFrame, shard: str = "shard", key: str = "key") -> DataFrame:
    """Add ``slot``, which counts the rows of every shard from 0 without gaps, in the order of a hash.

    The table is materialised, because it is read twice.  Rows with equal keys
    follow each other in any order.
    """
    ranged = reliable_checkpoint(df.withColumn("range", range_of(key)))
    starts = range_starts(ranged.groupBy(shard, "range").agg(F.count("*").alias("total")), shard)
    place = F.row_number().over(Window.partitionBy(shard, "range").orderBy(key)) - 1
    return (
        ranged.withColumn("place", place)
        .join(starts.drop("total"), [shard, "range"])
        .withColumn("slot", F.col("start") + F.col("place"))
        .drop("range", "start", "place")
    )


def sharded_documents(spark: SparkSession, path: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one shard more.

    The id alone decides, so the placement survives edits and reruns.  A null
    text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = read_documents(spark, path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.xxhash64("doc_id").alias("key"),
    )
    placed = keyed.withColumns({"shard": shard_of(F.col("key"), shards), "grown_shard": shard_of(F.col("key"), shards + 1)})
    return number_in_shards(placed).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
