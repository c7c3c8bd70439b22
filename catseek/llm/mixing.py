"""Mixing the sources of a corpus to target weights, exact to the word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catseek.llm.prefix_sums import range_of, range_starts
from catseek.llm.text import broadcast_if_small, read_documents, word_count
from catseek.session import reliable_checkpoint

#: No source is repeated more often than this.
MOST_EPOCHS = 3


def source_targets(totals: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on and
    share as many words as the corpus has.  A target stops at ``most_epochs``
    times the size of its source and the rest is shared again by weight.  That
    fixed point has a closed form: with sources ordered by limit over weight,
    the share of one unit of weight is the largest value of (all words - limits
    of the earlier sources) / (weights of the others).  Only one row per source
    is ordered here.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    weights_left = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    words_left = F.sum("source_size").over(everything) - F.coalesce(earlier, F.lit(0))
    return (
        totals.groupBy("source")
        .agg(F.sum("total").alias("source_size"))
        .withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("limit", F.col("source_size") * most_epochs)
        .withColumn("unit", words_left / weights_left)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.max("unit").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def source_cuts(rows: DataFrame, size: Column, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """How often each source is taken in full and where its last, partial epoch ends.

    ``rows`` has ``source``, ``key`` and the struct ``row``.  In the last epoch,
    rows whose key is below ``cut_key`` are taken and those at it give
    ``cut_words`` each.  Totals of key ranges find the range that holds the cut,
    and only the rows of that range are summed one by one.
    """
    ranged = rows.withColumn("range", range_of("key"))
    totals = reliable_checkpoint(
        ranged.withColumn("size", size).groupBy("source", "range").agg(F.sum("size").alias("total"))
    )
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    plan = reliable_checkpoint(
        source_targets(totals, most_epochs)
        .withColumn("epochs", epochs)
        .withColumn("rest", words - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "of")
    )
    in_range = (F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("total"))
    cut_ranges = (
        range_starts(totals, "source")
        .join(plan, F.col("source").eqNullSafe(F.col("of")))
        .where(in_range)
        .select("of", F.col("range").alias("cut_range"), (F.col("rest") - F.col("start")).alias("rest"))
    )
    at_cut = F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("cut_range"))
    before = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        ranged.join(broadcast_if_small(reliable_checkpoint(cut_ranges)), at_cut)
        .withColumn("size", size)
        .groupBy("source", "rest", "key")
        .agg(F.sum("size").alias("total"), F.count("*").alias("equal_rows"))
        .withColumn("start", F.coalesce(F.sum("total").over(before), F.lit(0)))
        .where(in_range)
        .withColumn("cut_words", F.floor((F.col("rest") - F.col("start")) / F.col("equal_rows")))
        .select("source", F.col("key").alias("cut_key"), "cut_words")
    )
    return plan.drop("rest").join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("source")


def mix_sources(df: DataFrame, size: Column, key: Column, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Decide how many words the mix takes from every row of a table with a column ``source``.

    ``size`` and ``key``, a hash, are expressions over the struct ``row``, which
    holds the input row.  Returns ``row`` with ``size``, ``source_size``,
    ``target``, ``epochs`` (times the row is taken in full), ``part`` (words taken
    once more from its beginning) and ``taken``.  The words taken from a source
    equal its rounded target: its rows are taken in the order of their keys, and
    the one that crosses the target gives only the words that are missing.  Rows
    with equal keys give equal parts there.  Texts are never shuffled, as each row
    is compared with the cut of its source.  Reruns take the same words.  A null
    source is a source of its own; rows without words give 0.
    """
    rows = df.select(F.struct("*").alias("row")).withColumns({"source": F.col("row.source"), "key": key})
    cuts = broadcast_if_small(reliable_checkpoint(source_cuts(rows, size, most_epochs)))
    once_more = F.coalesce(F.col("key") < F.col("cut_key"), F.lit(False)).cast("long")
    part = F.when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(F.lit(0))
    return (
        rows.join(cuts, F.col("source").eqNullSafe(F.col("of")))
        .withColumns({"size": size, "epochs": F.col("epochs") + once_more})
        .withColumn("part", part)
        .withColumn("taken", F.col("epochs") * F.col("size") + F.col("part"))
        .select("row", "size", "source_size", "target", "epochs", "part", "taken")
    )


def mix_documents(df: DataFrame) -> DataFrame:
    """``mix_sources`` over documents, sized in words and ordered by a hash of id and text."""
    return mix_sources(df, word_count(F.col("row.text")), F.xxhash64("row.doc_id", "row.text"))


def repeat_to_targets(df: DataFrame) -> DataFrame:
    """The mixed corpus with the input's columns: documents repeated or left out as the mix decides.

    No text is cut: the document at the cut of a source comes once more if at least
    half of its words are due, which brings the source nearest to its target.
    """
    due = (F.col("part") > 0) & (2 * F.col("part") >= F.col("size"))
    times = (F.col("epochs") + due.cast("long")).cast("int")
    return mix_documents(df).select("row", F.explode(F.array_repeat(F.lit(True), times))).select("row.*")


def mixed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    documents = read_documents(spark, path).select("doc_id", "source", "text")
    return mix_documents(documents).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken"
    )
