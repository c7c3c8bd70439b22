"""Which databases a search runs over, and each database's case rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catseek.functions.patterns import SYSTEM_DATABASES_FLAT, SYSTEM_DATABASES_PARENTED
from catseek.operators.keyword_match import bounded_broadcast
from catseek.sources.catalog import database_rules


def system_databases(layout: str) -> tuple[str, ...]:
    """System databases a report layout never searches (SSISDB only for parented)."""
    return SYSTEM_DATABASES_FLAT if layout == "flat" else SYSTEM_DATABASES_PARENTED


def user_databases(databases: DataFrame) -> DataFrame:
    """Every database with whether each layout searches it when no list is given."""
    return databases.select(
        "db",
        (~F.col("db").isin(*SYSTEM_DATABASES_FLAT)).alias("flat_scope"),
        (~F.col("db").isin(*SYSTEM_DATABASES_PARENTED)).alias("parented_scope"),
    )


def list_items(dbs: Column) -> Column:
    """Split a typed database list into clean items.

    The list is split on commas; quotes and square brackets are removed from
    every item and surrounding blanks trimmed.  Empty items stay (and select
    nothing); a leading '-' is kept, so such a name simply matches nothing.
    """
    return F.transform(F.split(dbs, ","), lambda item: F.trim(F.translate(item, "'[]", "")))


def scope_databases(databases: DataFrame, dbs: str | None, layout: str = "parented") -> DataFrame:
    """Databases selected by a raw allow-list string, after system exclusion.

    ``None`` selects every non-system database; an empty string selects none.
    Items compare with database names ignoring case; unknown items are ignored.
    """
    known = databases.where(~F.col("db").isin(*system_databases(layout)))
    if dbs is None:
        return known.select("db")
    items = [i.strip(" ") for i in dbs.replace("'", "").replace("[", "").replace("]", "").split(",")]
    wanted = [F.lower(F.lit(i)) for i in items if i]
    if not wanted:
        return known.select("db").where(F.lit(False))
    return known.where(F.lower(F.col("db")).isin(*wanted)).select("db")


def search_scope(
    databases: DataFrame, layout: str, dbs: str | None = None
) -> DataFrame:
    """``(db, case_sensitive)`` of the databases a report searches, broadcastable."""
    rules = database_rules(databases).select("db", "case_sensitive")
    if dbs is None:
        return bounded_broadcast(rules.where(~F.col("db").isin(*system_databases(layout))))
    selected = scope_databases(databases, dbs, layout)
    return bounded_broadcast(rules.join(selected, "db", "left_semi"))


def all_database_rules(databases: DataFrame) -> DataFrame:
    """``(db, case_sensitive)`` of every known database, broadcastable."""
    return bounded_broadcast(database_rules(databases).select("db", "case_sensitive"))


def with_rules(df: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``case_sensitive`` to rows by their ``db``.

    ``how='inner'`` keeps only databases of the scope; ``how='left'`` keeps all
    rows and treats a database absent from the rules as case-insensitive.
    """
    joined = df.join(rules, "db", how)
    if how == "left":
        joined = joined.withColumn("case_sensitive", F.coalesce(F.col("case_sensitive"), F.lit(False)))
    return joined


def database_case_rules(databases: DataFrame) -> DataFrame:
    """Per database: case sensitivity of comparisons and whether it is a system database."""
    return database_rules(databases)
