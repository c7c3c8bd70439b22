"""Differences between copies of code, against plain Python over the sample tables and on made-up code."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from catseek.plans import copies
from catseek.sources.catalog import read_table
from tests.conftest import data_dir


def lines_of(text):
    return [line for line in (part.strip(" \t\r") for part in text.split("\n")) if line]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_copy_differences(spark, scale):
    path = data_dir(scale)
    rows = {t: read_table(spark, path, t).distinct().collect() for t in ("cat_objects", "cat_schemas", "cat_definitions")}
    schemas = {(r.db, r.schema_id): r.name for r in rows["cat_schemas"]}
    parts = defaultdict(dict)
    for r in rows["cat_definitions"]:
        parts[r.db, r.object_id][r.colid] = r.text
    named = defaultdict(set)
    for o in rows["cat_objects"]:
        text = parts.get((o.db, o.object_id))
        if o.type.strip() in copies.CODE_TYPES and (o.db, o.schema_id) in schemas and text and None not in text.values():
            named[o.type.strip(), f"{schemas[o.db, o.schema_id]}.{o.name}"].add((o.modify_date, o.db, o.object_id))
    expected = []
    for (kind, name), found in named.items():
        last = max(date for date, _, _ in found)
        newest = min((db, i) for date, db, i in found if date == last)
        code = {(db, i): lines_of("".join(text for _, text in sorted(parts[db, i].items()))) for _, db, i in found}
        for key in code.keys() - {newest}:
            own, new = code[key], code[newest]
            expected.append((*key, name, kind, *newest, own == new, len(set(new) - set(own)), len(set(own) - set(new))))
    assert expected
    assert sorted(map(tuple, copies.copy_differences(spark, path).collect())) == sorted(expected)


def test_code_lines(spark):
    # Made-up code: white space around lines and blank lines do not count, order and case do.
    texts = ["a\r\n\n\t b \n", "a\nb", "b\na", "A\nb", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(copies.code_lines(F.col("text")).alias("lines")).collect()
    first, same, turned, upper, empty = (r.lines for r in rows)
    assert first == same and turned == same[::-1] and upper[1:] == same[1:] and upper != same and empty == []
