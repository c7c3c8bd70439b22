"""Definition texts across the boundaries of their stored fragments.

A text is stored in fragments, and words, names and lines are cut where one ends.
``assemble`` joins whole texts, at the cost of a shuffle of all text.  ``seams`` and
``text_lines`` move only the characters around each boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

#: Stands before the first and after the last character of a text.
TEXT_EDGE = "\x00"


def assemble(definitions: DataFrame, *, skip_null: bool) -> DataFrame:
    """Full definition text per object: fragments concatenated in ``colid`` order.

    Exact repeated fragments count once.  With ``skip_null`` NULL fragments
    are left out; otherwise an object with a NULL fragment gets NULL text.
    """
    frags = definitions.select("db", "object_id", "colid", "text")
    if skip_null:
        frags = frags.where(F.col("text").isNotNull())
    grouped = frags.groupBy("db", "object_id").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("colid", "text")))).alias("_parts"),
        F.max(F.col("text").isNull().cast(IntegerType())).alias("_has_null"),
    )
    text = F.array_join(F.transform("_parts", lambda p: p["text"]), "")
    return grouped.select(
        "db",
        "object_id",
        F.when(F.col("_has_null") == 1, F.lit(None)).otherwise(text).alias("text"),
        F.size(F.array_distinct(F.transform("_parts", lambda p: p["colid"]))).cast(IntegerType()).alias("fragments"),
    )


def seams(definitions: DataFrame, reach: int) -> DataFrame:
    """``db, object_id, text``: what stands around the boundaries of each object's fragments.

    A seam has the last ``reach`` characters before a boundary and the first
    ``reach`` after it, also where several short fragments meet.  So whatever is at
    most ``reach`` + 1 characters long and is cut by a boundary stands whole in a
    seam.  The two ends of a text are seams with TEXT_EDGE.  NULL fragments are left
    out, repeated ones count once.
    """
    ends = (
        definitions.where(F.col("text").isNotNull())
        .select("db", "object_id", "colid", F.left("text", F.lit(reach)).alias("head"), F.right("text", F.lit(reach)).alias("tail"))
        .groupBy("db", "object_id")
        .agg(F.array_sort(F.collect_set(F.struct("colid", "head", "tail"))).alias("ends"))
    )
    start = F.struct(F.lit(TEXT_EDGE).alias("before"), F.array().cast("array<string>").alias("found"))

    def add(state: Column, end: Column) -> Column:
        return F.struct(
            F.right(F.concat(state["before"], end["tail"]), F.lit(reach)).alias("before"),
            F.concat(state["found"], F.array(F.concat(state["before"], end["head"]))).alias("found"),
        )

    def finish(state: Column) -> Column:
        return F.concat(state["found"], F.array(F.concat(state["before"], F.lit(TEXT_EDGE))))

    return ends.select("db", "object_id", F.explode(F.aggregate("ends", start, add, finish)).alias("text"))


def text_lines(definitions: DataFrame, wanted: Column) -> DataFrame:
    """``db, object_id, line_no, line`` of all lines of whole texts for which ``wanted`` holds.

    ``wanted`` is a condition on the column ``line``.  Lines end at a line feed and are
    numbered from 1 over all fragments of an object; a carriage return directly
    before the line feed belongs to the line end.  Lines inside a fragment are
    tested where they are.  Only the first and the last line of each fragment, which
    may go on in the next one, are brought together.  Objects with a NULL fragment
    have no lines.
    """
    keys = ["db", "object_id"]
    counted = definitions.select(
        *keys, "colid", (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))).alias("ends")
    ).distinct()
    own = Window.partitionBy(*keys)
    earlier = own.orderBy("colid").rowsBetween(Window.unboundedPreceding, -1)
    places = counted.select(
        *keys,
        "colid",
        F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("before"),
        F.sum("ends").over(own).alias("all_ends"),
        F.max(F.col("ends").isNull()).over(own).alias("hidden"),
    ).where("not hidden")

    pieces = definitions.where(F.col("text").isNotNull()).select(*keys, "colid", F.posexplode(F.split("text", "\n")).alias("at", "line"), F.regexp_count("text", F.lit("\n")).alias("ends"))
    inside = (F.col("at") > 0) & (F.col("at") < F.col("ends"))
    kept = pieces.withColumn("inside", inside).where(~F.col("inside") | wanted).distinct()
    placed = kept.join(places.drop("hidden"), [*keys, "colid"]).withColumn("line_no", (F.col("before") + F.col("at") + 1).cast(IntegerType()))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("colid", "line"))), lambda part: part["line"])
    whole = placed.groupBy(*keys, "line_no").agg(F.array_join(parts, "").alias("line"), F.first("all_ends").alias("all_ends"))
    ended = F.col("line_no") <= F.col("all_ends")
    line = F.when(ended, F.regexp_replace("line", "\\r\\z", "")).otherwise(F.col("line"))
    return whole.select(*keys, "line_no", line.alias("line")).where(wanted)
