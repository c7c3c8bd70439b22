"""Approximate counts stay within their error bounds of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from catseek.operators.scope import all_database_rules
from catseek.operators.searches import definition_hits
from catseek.plans import documents, profiles
from catseek.sources.catalog import load_catalog, read_table


def test_distinct_column_names(spark, sf001):
    approx = {r["db"]: r["names"] for r in profiles.approx_distinct_column_names(spark, sf001).collect()}
    exact = {
        r["db"]: r["n"]
        for r in read_table(spark, sf001, "cat_columns").groupBy("db").agg(F.countDistinct("name").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    within = [abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact]
    assert sum(within) >= 0.95 * len(within)


def test_distinct_hit_objects(spark, sf001):
    approx = {(r["db"], r["key_word"]): r["objects"] for r in profiles.approx_distinct_hit_objects(spark, sf001).collect()}
    cat = load_catalog(spark, sf001)
    hits = definition_hits(cat, ["dead", "lock"], all_database_rules(cat.databases), how="left")
    exact = {(r["db"], r["key_word"]): r["n"] for r in hits.groupBy("db", "key_word").agg(F.count("*").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    within = [abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact]
    assert sum(within) >= 0.95 * len(within)


def test_keyword_document_frequency(spark, sf001):
    approx = {r["key_word"]: r["documents"] for r in documents.approx_keyword_document_frequency(spark, sf001).collect()}
    exact_hits = documents.keyword_hits(spark, sf001).groupBy("key_word").count().collect()
    exact = {k: 0 for k in approx}
    exact.update({r["key_word"]: r["count"] for r in exact_hits})
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (10 if n < 200 else 0.05 * n)
        if n == 0:
            assert approx[k] == 0
