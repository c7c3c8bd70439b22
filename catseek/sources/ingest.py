"""Loading raw catalog extracts into clean tables.

Each job reads its extract with the declared schema (a mismatch in any file fails
the job), removes exact repeats, sends rows it cannot place to a quarantine
table, and publishes the clean table partitioned by ``db``.  A rerun replaces
what readers see and never appends to an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catseek.sources.catalog import MESSAGING_LISTS, load_catalog, trim_type
from catseek.sources.published import publish

OBJECT_COLUMNS = [
    "db",
    "object_id",
    "schema_id",
    "name",
    "type",
    "type_desc",
    "parent_object_id",
    "create_date",
    "modify_date",
]


def clean_objects(objects: DataFrame, databases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split object rows into (clean, quarantine).

    Clean: one row per ``(db, object_id)`` of a known database, type codes
    right-trimmed, every other column as extracted.  Quarantine: rows of
    databases absent from the database list.
    """
    known = databases.select("db").distinct()
    clean = (
        objects.join(known, "db", "left_semi")
        .withColumn("type", trim_type())
        .dropDuplicates(["db", "object_id"])
        .select(*OBJECT_COLUMNS)
    )
    quarantine = objects.join(known, "db", "left_anti")
    return clean, quarantine


def clean_owned(rows: DataFrame, objects: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows that belong to an object into (clean, quarantine) by the owner's existence."""
    ids = objects.select("db", "object_id").distinct()
    clean = rows.join(ids, ["db", "object_id"], "left_semi").dropDuplicates(key)
    quarantine = rows.join(ids, ["db", "object_id"], "left_anti")
    return clean, quarantine


def ingest(clean: DataFrame, quarantine: DataFrame, table: str) -> DataFrame:
    """Publish a clean table and its quarantine; returns the clean table as readers now see it."""
    publish(quarantine, f"quarantine_{table}")
    return publish(clean, table, ["db"])


def catalog_ingest_objects(spark: SparkSession, path: str) -> DataFrame:
    """Load object extracts into the clean catalog table; unknown databases quarantined."""
    cat = load_catalog(spark, path, strict=["cat_objects", "cat_databases"])
    return ingest(*clean_objects(cat.objects, cat.databases), "cat_objects")


def catalog_ingest_definitions(spark: SparkSession, path: str) -> DataFrame:
    """Load definition fragments into a clean table; fragments of unknown objects quarantined."""
    cat = load_catalog(spark, path, strict=["cat_definitions", "cat_objects"])
    return ingest(*clean_owned(cat.definitions, cat.objects, ["db", "object_id", "colid"]), "cat_definitions")


def catalog_ingest_columns(spark: SparkSession, path: str) -> DataFrame:
    """Load column extracts into a clean table; columns of unknown objects quarantined."""
    cat = load_catalog(spark, path, strict=["cat_columns", "cat_objects"])
    clean, quarantine = clean_owned(cat.columns, cat.objects, ["db", "object_id", "column_id"])
    return ingest(clean.select(cat.columns.columns), quarantine, "cat_columns")


def catalog_ingest_messaging(spark: SparkSession, path: str) -> DataFrame:
    """Combine the three messaging name lists into one table tagged by kind."""
    cat = load_catalog(spark, path, strict=[table for table, _ in MESSAGING_LISTS])
    return publish(cat.messaging().distinct(), "messaging", ["db"])
