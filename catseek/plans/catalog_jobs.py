"""Ready-made jobs over a catalog folder for the scope and naming operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catseek.operators import objects as O
from catseek.operators import scope as SC
from catseek.sources.catalog import read_table

# A typed allow-list as users enter it: quoted, bracketed, repeated in other
# case, with an empty item, a system database, a '-' prefix and an unknown name.
SAMPLE_DATABASE_LIST = "'erp_main', [HR_Core] ,, 'DW' , 'dw_stage', 'ERP_MAIN', 'master', '-crm', 'no_such_db'"


def database_case_rules(spark: SparkSession, path: str) -> DataFrame:
    """Per database: case-sensitive comparisons and system database flag."""
    return SC.database_case_rules(read_table(spark, path, "cat_databases"))


def user_databases(spark: SparkSession, path: str) -> DataFrame:
    """Every database with whether each layout searches it by default."""
    return SC.user_databases(read_table(spark, path, "cat_databases"))


def scope_databases(spark: SparkSession, path: str) -> DataFrame:
    """The parented allow-list parser applied to a typed list."""
    return SC.scope_databases(read_table(spark, path, "cat_databases"), SAMPLE_DATABASE_LIST, "parented").distinct()


def qualify_objects(spark: SparkSession, path: str) -> DataFrame:
    """Every object with a schema row, with its schema-qualified name."""
    return O.qualify_objects(read_table(spark, path, "cat_schemas"), read_table(spark, path, "cat_objects"))


def resolve_parents(spark: SparkSession, path: str) -> DataFrame:
    """Every qualified object with its parent's name, type and description."""
    return O.resolve_parents(read_table(spark, path, "cat_schemas"), read_table(spark, path, "cat_objects"))


def system_table_filter(spark: SparkSession, path: str) -> DataFrame:
    """Catalog objects without system tables."""
    return O.system_table_filter(read_table(spark, path, "cat_objects"))


def type_priority(spark: SparkSession, path: str) -> DataFrame:
    """Flat and parented sort priorities of every object."""
    return O.type_priorities(read_table(spark, path, "cat_objects"))
