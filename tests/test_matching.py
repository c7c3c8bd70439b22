"""Single-value behaviour of keyword matching and database lists."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catseek.functions.patterns import validate_keywords
from catseek.operators.keyword_match import list_hits, table_hits
from catseek.operators.matrix import hit_matrix
from catseek.operators.scope import list_items


def hits(spark, text, keyword, case_sensitive=False, as_table=False, text_rule=True):
    df = spark.createDataFrame([(1, text, case_sensitive)], "id long, v string, cs boolean")
    if as_table:
        kw = spark.createDataFrame([(keyword,)], "key_word string")
        out = table_hits(df, ["id"], "v", kw, "cs", text=text_rule)
    else:
        out = list_hits(df, ["id"], "v", [keyword], "cs", text=text_rule)
    return out.count() == 1


CASES = [
    ("keyXword", "key_word", False, True),  # _ is one character
    ("keyword", "key_word", False, False),
    ("dead old lock", "dead%lock", False, True),  # % is any run
    ("lock dead", "dead%lock", False, False),
    ("path a\\b here", "a\\b", False, True),  # backslash is literal
    ("axb", "a\\b", False, False),
    ("say [x] 'q'", "[x] 'q'", False, True),  # brackets and quotes are literal
    ("DEAD", "DEAD", False, True),  # text lowered, keyword lowered in insensitive databases
    ("DEAD", "DEAD", True, False),  # keyword kept as typed in sensitive databases
    ("dead", "dead", True, True),
    ("line one\nline two", "one%two", False, True),  # % spans line ends
    ("nolock", "lock", False, True),  # no word boundaries
]


@pytest.mark.parametrize("text,keyword,cs,expected", CASES)
@pytest.mark.parametrize("as_table", [False, True])
def test_text_rule(spark, text, keyword, cs, expected, as_table):
    assert hits(spark, text, keyword, cs, as_table) == expected


@pytest.mark.parametrize(
    "name,keyword,cs,expected",
    [("PK_DeadLock", "dead", False, True), ("DEADLOCK", "dead", True, False), ("DeadLine", "Dead", True, True)],
)
@pytest.mark.parametrize("as_table", [False, True])
def test_name_rule(spark, name, keyword, cs, expected, as_table):
    assert hits(spark, name, keyword, cs, as_table, text_rule=False) == expected


def test_null_text_never_hits(spark):
    df = spark.createDataFrame([(1, None, False)], "id long, v string, cs boolean")
    assert list_hits(df, ["id"], "v", ["%"], "cs", text=True).count() == 0


def test_list_items(spark):
    df = spark.createDataFrame([("'a', [b c] ,d,,'a', -x",)], "dbs string")
    assert df.select(list_items(F.col("dbs"))).first()[0] == ["a", "b c", "d", "", "a", "-x"]


def test_validate_keywords_orders_by_lowered_keyword():
    assert validate_keywords(["lock", "Dead", "b"]) == ["b", "Dead", "lock"]


def test_large_keyword_table_equals_test_of_each_keyword(spark):
    texts = [f"row {i} calls w{i * 7}x and NoLock" for i in range(40)] + ["", None]
    keywords = [f"w{i}x" for i in range(25_000)] + ["lock", "Lock", "w1", "call_ w", "", "a\\"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, v string")
    found = table_hits(docs, ["id"], "v", spark.createDataFrame([(k,) for k in keywords * 2], "key_word string"), text=True)
    plain = {(i, k) for i, t in enumerate(texts) if t is not None for k in keywords if k.lower() in t.lower()}
    wild = {(i, "call_ w") for i in range(40)}
    assert sorted(map(tuple, found.collect())) == sorted(plain | wild)


def test_flags_pool_over_a_name_that_thousands_of_databases_share(spark):
    hits = spark.range(5000).selectExpr("concat('db', id) db", "if(id % 50 = 0, null, 'dbo.Log') object_name", "if(id = 7 or id = 50, 'lock', 'dead') key_word")
    rows = hit_matrix(hits, ["db", "object_name"], ["dead", "lock"], ["object_name"]).collect()
    assert len(rows) == 5000 and all(r["_flag0"] == r["_flag1"] == 1 for r in rows)
