"""Ingest jobs: strict schema check, quarantine of unplaceable rows, one row per key."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from catseek.sources.catalog import SCHEMAS, load_catalog, read_table
from catseek.sources.ingest import catalog_ingest_objects, clean_objects, clean_owned

T0 = dt.datetime(2020, 1, 1)


def test_strict_read_fails_on_a_type_mismatch(spark):
    folder = tempfile.mkdtemp(prefix="catseek-ingest-")
    # A made-up extract whose object_id arrives as text.
    spark.createDataFrame([("app", "1")], "db string, object_id string").write.parquet(
        os.path.join(folder, "cat_objects.parquet")
    )
    with pytest.raises(ValueError, match="object_id"):
        read_table(spark, folder, "cat_objects", strict=True)


def test_objects_of_unknown_databases_are_quarantined(spark):
    objects = spark.createDataFrame(
        [
            ("app", 1, 1, "t", "U ", "USER_TABLE", 0, T0, T0),
            ("app", 1, 1, "t", "U ", "USER_TABLE", 0, T0, T0),  # exact repeat
            ("gone", 2, 1, "x", "P ", "SQL_STORED_PROCEDURE", 0, T0, T0),
        ],
        SCHEMAS["cat_objects"],
    )
    databases = spark.createDataFrame([(1, "app", None)], SCHEMAS["cat_databases"])
    clean, quarantine = clean_objects(objects, databases)
    assert [(r["db"], r["object_id"], r["type"]) for r in clean.collect()] == [("app", 1, "U")]
    assert [r["db"] for r in quarantine.collect()] == ["gone"]


def test_fragments_of_missing_objects_are_quarantined(spark):
    objects = spark.createDataFrame([("app", 1, 1, "t", "P ", "SQL_STORED_PROCEDURE", 0, T0, T0)], SCHEMAS["cat_objects"])
    fragments = spark.createDataFrame(
        [("app", 1, 1, "a\r\n "), ("app", 1, 1, "a\r\n "), ("app", 1, 2, None), ("app", 9, 1, "orphan")],
        SCHEMAS["cat_definitions"],
    )
    clean, quarantine = clean_owned(fragments, objects, ["db", "object_id", "colid"])
    assert sorted((r["colid"], r["text"]) for r in clean.collect()) == [(1, "a\r\n "), (2, None)]
    assert [r["object_id"] for r in quarantine.collect()] == [9]


def test_sample_extracts_pass_the_strict_check(spark, sf001):
    for table in ("cat_objects", "cat_definitions", "cat_columns", "cat_databases"):
        assert read_table(spark, sf001, table, strict=True).columns == SCHEMAS[table].fieldNames()


def test_every_file_of_an_extract_is_checked(spark):
    folder = tempfile.mkdtemp(prefix="catseek-ingest-")
    location = os.path.join(folder, "cat_columns.parquet")
    # Made-up extracts; the second file lacks a column.
    spark.createDataFrame([("app", 1, 1, "id")], SCHEMAS["cat_columns"]).coalesce(1).write.parquet(location)
    spark.createDataFrame([("app", 1, 2)], "db string, object_id long, column_id int").coalesce(1).write.mode("append").parquet(location)
    with pytest.raises(ValueError, match="missing column name"):
        read_table(spark, folder, "cat_columns", strict=True)
