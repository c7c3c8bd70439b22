"""Following parent links to each object's top-level owner.

Pointer jumping: every object starts with a pointer to its parent; each round
joins the pointer table with itself, so every still-open pointer jumps as far
as its target's pointer reaches and the covered distance doubles.  Chains of
length L resolve in about log2(L) rounds.  A chain that passes more steps
than its database has objects must revisit an object: it is a cycle.  Each
round's table is checkpointed to the shared folder to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType

from catseek.operators.keyword_match import bounded_broadcast
from catseek.session import reliable_checkpoint
from catseek.sources.catalog import read_table

OPEN, ROOT, BROKEN = "open", "root", "broken"


def root_objects(objects: DataFrame) -> DataFrame:
    """``(db, object_id, root_object_id, depth, broken)`` for every distinct object.

    Parent 0 or an id naming no object of the same database ends a chain; in
    the second case ``broken`` is true and the root is the last existing
    object.  Objects on or leading into a cycle get NULL root and depth and
    ``broken`` true.  Every round at least doubles the steps of each open
    pointer, and pointers stop once past their database's object count, so
    the loop ends after about log2 of the largest database's size.
    """
    nodes = objects.select("db", "object_id", "parent_object_id").dropDuplicates(["db", "object_id"])
    sizes = nodes.groupBy("db").agg(F.count(F.lit(1)).alias("_size"))
    known = nodes.select("db", F.col("object_id").alias("parent_object_id"), F.lit(True).alias("_exists"))
    start = nodes.join(known, ["db", "parent_object_id"], "left").join(bounded_broadcast(sizes), "db")
    has_parent = F.col("parent_object_id") != 0
    state = start.select(
        "db",
        "object_id",
        F.when(has_parent & F.col("_exists").isNotNull(), F.col("parent_object_id"))
        .otherwise(F.col("object_id"))
        .alias("target"),
        F.when(has_parent & F.col("_exists").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast(LongType()).alias("steps"),
        F.when(~has_parent, F.lit(ROOT))
        .when(F.col("_exists").isNull(), F.lit(BROKEN))
        .otherwise(F.lit(OPEN))
        .alias("status"),
        "_size",
    )
    state = reliable_checkpoint(state)
    while True:
        pending = state.where((F.col("status") == OPEN) & (F.col("steps") <= F.col("_size")))
        if pending.limit(1).count() == 0:
            break
        hop = state.select(
            "db",
            F.col("object_id").alias("target"),
            F.col("target").alias("_next"),
            F.col("steps").alias("_more"),
            F.col("status").alias("_next_status"),
        )
        moving = (F.col("status") == OPEN) & (F.col("steps") <= F.col("_size"))
        state = reliable_checkpoint(
            state.join(hop, ["db", "target"], "left").select(
                "db",
                "object_id",
                F.when(moving, F.col("_next")).otherwise(F.col("target")).alias("target"),
                F.when(moving, F.col("steps") + F.col("_more")).otherwise(F.col("steps")).alias("steps"),
                F.when(moving, F.col("_next_status")).otherwise(F.col("status")).alias("status"),
                "_size",
            )
        )
    cycle = F.col("status") == OPEN
    return state.select(
        "db",
        "object_id",
        F.when(cycle, F.lit(None).cast(LongType())).otherwise(F.col("target")).alias("root_object_id"),
        F.when(cycle, F.lit(None).cast(IntegerType())).otherwise(F.col("steps").cast(IntegerType())).alias("depth"),
        (F.col("status") != ROOT).cast(BooleanType()).alias("broken"),
    )


def resolve_root_objects(spark: SparkSession, path: str) -> DataFrame:
    """Every object's top-level owner and depth, stopping at missing parents and cycles."""
    return root_objects(read_table(spark, path, "cat_objects"))
