"""Usage of objects and columns, hit lines and job searches against plain Python over the sample tables."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime

import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.util import PythonEvalType

from catseek.operators import keyword_match
from catseek.plans import profiles
from catseek.sources.catalog import SCHEMAS, read_table
from tests.conftest import data_dir

AROUND = r"[\p{L}\p{Nd}_@#$]"


def mentions(code: str, name: str) -> bool:
    return name in code and bool(regex.search(rf"(?<!{AROUND}){regex.escape(name)}(?!{AROUND})", code))


class Tables:
    """The sample tables as Python values, each object's code in one piece."""

    def __init__(self, spark, path):
        rows = {t: read_table(spark, path, t).distinct().collect() for t in ("cat_objects", "cat_columns", "cat_definitions", "cat_job_steps")}
        parts = defaultdict(dict)
        for r in rows["cat_definitions"]:
            parts[r.db, r.object_id][r.colid] = r.text
        self.parts = parts
        self.code = {k: "".join(v[c] for c in sorted(v) if v[c] is not None).lower() for k, v in parts.items()}
        self.objects = {(r.db, r.object_id): r for r in rows["cat_objects"]}
        self.columns = {(r.db, r.object_id, r.column_id): r for r in rows["cat_columns"]}
        self.steps = {(r.job_id, r.step_id): (r.db, (r.command or "").lower()) for r in rows["cat_job_steps"]}

    def own_name(self, key):
        return self.objects[key].name.lower() if key in self.objects else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(spark, request):
    path = data_dir(request.param)
    return path, Tables(spark, path)


def test_lines_with_hits(spark, sample):
    path, t = sample
    schemas = {(r.db, r.schema_id): r.name for r in read_table(spark, path, "cat_schemas").collect()}
    known = {r.db for r in read_table(spark, path, "cat_databases").collect()} - {"master", "tempdb", "model", "msdb", "SSISDB"}
    expected = []
    for key, parts in t.parts.items():
        o = t.objects.get(key)
        if o and key[0] in known and (o.db, o.schema_id) in schemas and None not in parts.values():
            lines = "".join(parts[c] for c in sorted(parts)).split("\n")
            lines = [x.removesuffix("\r") for x in lines[:-1]] + lines[-1:]
            for number, line in enumerate(lines, 1):
                flags = [1 if k in line.lower() else None for k in ("dead", "lock")]
                if any(flags):
                    expected.append((*key, f"{schemas[o.db, o.schema_id]}.{o.name}", number, line, *flags))
    assert sorted(map(tuple, profiles.definition_hit_lines(spark, path).collect()), key=repr) == sorted(expected, key=repr)


def test_lines_that_run_across_fragments(spark, sf0001):
    cat = profiles.load_catalog(spark, sf0001)
    texts = [("a\r", "\nb lo", "ck\r\r\n", "\n", "c\r"), ("no line end",), ("dea", "d"), ("x\ndead", None)]
    rows = [("app", i, n, text) for i, parts in enumerate(texts) for n, text in enumerate(parts)]
    cat.definitions = spark.createDataFrame([*rows, rows[1]], SCHEMAS["cat_definitions"])
    found = profiles.text_lines(cat.definitions, F.length("line") > 0).collect()
    assert sorted((r.object_id, r.line_no, r.line) for r in found) == [
        (0, 1, "a"), (0, 2, "b lock\r"), (0, 4, "c\r"), (1, 1, "no line end"), (2, 1, "dead"),
    ]


def like(pattern: str) -> re.Pattern:
    return re.compile("".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in pattern), re.DOTALL)


def test_keyword_tables_of_any_size_give_the_same_hits(spark, monkeypatch):
    # Made-up keywords and texts; with a bound of zero bytes the keywords stay distributed.
    words = ["dead%lock", "key_word", "Lock", "lock", "%", "", "_", "a_", "ö%ß", "50\\_pct", "[x]", "100%", "no such word", "__________________________"]
    words += [f"k{i}_w{i * 7 % 1000}" for i in range(3000)]
    texts = ["dead rows\nunlock", "keyXword LOCK", "Lock", "ÖLGEFÄß", "50\\ pct [x] 100", "", None, "k17xW119 k2999-w993", "lock dead"]
    df = spark.createDataFrame([(i, t, i % 2 == 0) for i, t in enumerate(texts)], "id int, text string, exact boolean")
    table = spark.createDataFrame([(w,) for w in words], "key_word string")
    for text in (True, False):
        expected = sorted(
            (i, w)
            for i, t in enumerate(texts)
            if t is not None
            for w in words
            if like(w if i % 2 == 0 else w.lower()).search(t if i % 2 == 0 and not text else t.lower())
        )
        for bound in (keyword_match.MATCHER_BYTES, 0):
            with monkeypatch.context() as patch:
                patch.setattr(keyword_match, "MATCHER_BYTES", bound)
                found = keyword_match.table_hits(df, ["id"], "text", table, "exact", text=text).collect()
                assert sorted(map(tuple, found)) == expected


def test_texts_reach_the_matcher_one_at_a_time(spark):
    find = keyword_match.find_keywords(pd.DataFrame({"key_word": ["a"], "_kw_low": ["a"]}), spark)
    assert find.evalType == PythonEvalType.SQL_SCALAR_ARROW_ITER_UDF
