"""Naming catalog objects: schema qualification, parents and type priorities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catseek.functions.patterns import type_priority
from catseek.operators.keyword_match import bounded_broadcast
from catseek.sources.catalog import trim_type


def qualified(schemas: DataFrame, objects: DataFrame) -> DataFrame:
    """Objects joined to their schema row within the same database.

    Output: ``db, object_id, schema_id, name, object_name`` (schema.name),
    trimmed ``type``, ``type_desc``, ``parent_object_id``.  Objects without a
    schema row are dropped (inner join), as in the reports.
    """
    s = schemas.select("db", "schema_id", F.col("name").alias("_schema_name"))
    o = objects.select(
        "db", "object_id", "schema_id", "name", trim_type().alias("type"), "type_desc", "parent_object_id"
    )
    return o.join(s, ["db", "schema_id"], "inner").select(
        "db",
        "object_id",
        "schema_id",
        "name",
        F.concat(F.col("_schema_name"), F.lit("."), F.col("name")).alias("object_name"),
        "type",
        "type_desc",
        "parent_object_id",
    )


def parent_names(schemas: DataFrame, objects: DataFrame) -> DataFrame:
    """Every object as a possible parent: ``db, parent_object_id`` and its naming.

    The parent's qualified name is NULL when its schema row is missing, while
    its type and description are still known.
    """
    s = schemas.select("db", "schema_id", F.col("name").alias("_ps"))
    p = objects.select(
        "db",
        F.col("object_id").alias("parent_object_id"),
        "schema_id",
        F.col("name").alias("_pn"),
        trim_type().alias("parent_type"),
        F.col("type_desc").alias("parent_type_desc"),
    )
    return (
        p.join(s, ["db", "schema_id"], "left")
        .select(
            "db",
            "parent_object_id",
            F.concat(F.col("_ps"), F.lit("."), F.col("_pn")).alias("parent_object_name"),
            "parent_type",
            "parent_type_desc",
        )
        .distinct()
    )


def only_named(objects: DataFrame, keys: DataFrame) -> DataFrame:
    """The objects that ``keys``, a materialised table ``db, object_id``, names.

    While the keys are few they are broadcast, so that objects are not shuffled.
    """
    return objects.join(bounded_broadcast(keys.distinct()), ["db", "object_id"], "left_semi")


def with_parents(objects_df: DataFrame, schemas: DataFrame, objects: DataFrame) -> DataFrame:
    """Attach the parent's name, type and description, one hop, same database.

    ``objects_df`` needs ``db`` and ``parent_object_id``; objects without a
    parent (0 or an id naming no object) get NULLs.
    """
    return objects_df.join(parent_names(schemas, objects), ["db", "parent_object_id"], "left")


def parented(schemas: DataFrame, objects: DataFrame) -> DataFrame:
    """Qualified objects with their parent columns."""
    return with_parents(qualified(schemas, objects), schemas, objects)


def qualify_objects(schemas: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per object with a schema row: its schema-qualified name."""
    return (
        qualified(schemas, objects)
        .select("db", "object_id", F.col("object_name").alias("qualified_name"), "type", "type_desc")
        .distinct()
    )


def resolve_parents(schemas: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per qualified object with its parent's qualified name, type and description."""
    return (
        parented(schemas, objects)
        .select("db", "object_id", "parent_object_name", "parent_type", "parent_type_desc")
        .distinct()
    )


def drop_system_tables(df: DataFrame, type_col: str = "type") -> DataFrame:
    """Remove system tables; type codes must already be trimmed ('S ' is 'S')."""
    return df.where(F.col(type_col) != "S")


def system_table_filter(objects: DataFrame) -> DataFrame:
    """Catalog objects that are not system tables, type trimmed, one row per object."""
    o = objects.select("db", "object_id", "name", trim_type().alias("type"), "type_desc")
    return drop_system_tables(o).distinct()


def type_priorities(objects: DataFrame) -> DataFrame:
    """Sort priorities both report layouts derive from an object's or its parent's type."""
    o = objects.select("db", "object_id", "parent_object_id", trim_type().alias("type")).distinct()
    parents = objects.select(
        "db", F.col("object_id").alias("parent_object_id"), trim_type().alias("_ptype")
    ).dropDuplicates(["db", "parent_object_id"])
    j = o.join(parents, ["db", "parent_object_id"], "left")
    sort_type = F.coalesce(F.col("_ptype"), F.col("type"))
    return j.select(
        "db",
        "object_id",
        type_priority(F.col("type"), "flat").alias("flat_priority"),
        type_priority(sort_type, "parented").alias("parented_priority"),
        sort_type.alias("sort_type"),
    )
