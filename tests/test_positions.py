"""Report numbering across many partitions equals numbering a plain sorted list."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from catseek.operators.matrix import with_position


def test_positions_follow_total_order_over_many_partitions(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 20), rng.choice(["a", "B", "c", None]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, s string, i int").repartition(13)
    order = [F.col("k").desc(), F.col("s").asc_nulls_first(), F.col("i").asc()]
    got = {r["i"]: r["position"] for r in with_position(df, order).collect()}
    expected = sorted(rows, key=lambda r: (-r[0], r[1] is not None, r[1] or "", r[2]))
    assert got == {r[2]: n for n, r in enumerate(expected, start=1)}
