"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catseek.session import reliable_checkpoint


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """For every node the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("smallest"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node, component``, named by its smallest node.

    ``links`` has the columns ``a`` and ``b``.  Large-star and small-star rounds
    (Kiveris et al., 2014) alternate until nothing changes: nodes are linked to
    the smallest node around them, first those above each node, then those below.
    Each round is checkpointed, and the driver sees only a checksum of it.
    """
    links = reliable_checkpoint(links.select("a", "b").where("a != b").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        up = both.where("b > a").join(_smallest_neighbour(both), "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        up = up.where("a != b").distinct()
        down = up.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        nearest = _smallest_neighbour(down)
        joined = down.join(nearest, "a")
        links = reliable_checkpoint(
            joined.select(F.col("b").alias("a"), F.col("smallest").alias("b"))
            .union(nearest.select("a", F.col("smallest").alias("b")))
            .where("a != b")
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
