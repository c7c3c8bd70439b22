"""Root resolution by pointer jumping against a brute-force walk."""

from __future__ import annotations

import datetime as dt

from catseek.plans.roots import root_objects
from catseek.sources.catalog import SCHEMAS, read_table


def brute_force(rows):
    parent = {}
    for db, oid, pid in rows:
        parent[(db, oid)] = pid
    out = {}
    for (db, oid) in parent:
        seen, cur, steps = {(db, oid)}, (db, oid), 0
        while True:
            pid = parent[cur]
            if pid == 0:
                out[(db, oid)] = (cur[1], steps, False)
                break
            nxt = (db, pid)
            if nxt not in parent:
                out[(db, oid)] = (cur[1], steps, True)
                break
            if nxt in seen:
                out[(db, oid)] = (None, None, True)
                break
            seen.add(nxt)
            cur, steps = nxt, steps + 1
    return out


def as_dict(df):
    return {(r["db"], r["object_id"]): (r["root_object_id"], r["depth"], r["broken"]) for r in df.collect()}


def test_chains_cycles_and_missing_parents(spark):
    # Made-up parent links: a long chain, a broken chain, a 3-cycle with a tail, a self-loop,
    # repeated rows and the same ids in a second database.
    links = [("a", i, i - 1 if i > 1 else 0) for i in range(1, 40)]
    links += [("a", 100, 999), ("a", 101, 100)]
    links += [("a", 200, 201), ("a", 201, 202), ("a", 202, 200), ("a", 203, 202)]
    links += [("a", 300, 300)]
    links += [("b", 1, 0), ("b", 2, 1), ("b", 3, 2), ("b", 2, 1)]
    t0 = dt.datetime(2020, 1, 1)
    rows = [(db, oid, 1, "x", "U ", "USER_TABLE", pid, t0, t0) for db, oid, pid in links]
    df = spark.createDataFrame(rows, SCHEMAS["cat_objects"])
    assert as_dict(root_objects(df)) == brute_force(set(links))


def test_real_extract_matches_brute_force(spark, sf001):
    objects = read_table(spark, sf001, "cat_objects")
    links = {(r[0], r[1], r[2]) for r in objects.select("db", "object_id", "parent_object_id").collect()}
    assert as_dict(root_objects(objects)) == brute_force(links)
