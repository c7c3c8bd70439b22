"""The two keyword reports, and the searches and hit tables they are made of.

``search_flat`` answers: which objects mention the keywords in their
definition text (and optionally in their own or their columns' names)?  Flags
are shared by every entity with the same ``object_name``, across sources and,
by default, across databases.

``search_parented`` answers the same with each object's parent, with
messaging names as a fourth source, a names-only mode and a system-table
switch.  Flags are shared only within one database, name, parent and source.

Both build one lazy plan: scope, scan and match, reduce to ids, join names,
union, one aggregate for all flags, filter, sort.

The functions taking ``(spark, path)`` below are ready-made jobs over a
catalog folder, using the keywords ``dead`` and ``lock``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catseek.functions.patterns import BARE_NAME_TYPES, SET_COLUMN_NAME, validate_keywords
from catseek.operators import searches as S
from catseek.operators.matrix import (
    combine,
    flag_column,
    flag_names,
    flat_order,
    hit_matrix,
    name_flags,
    parented_order,
    with_position,
)
from catseek.operators.objects import drop_system_tables, qualified
from catseek.operators.keyword_match import keyword_hits
from catseek.operators.scope import all_database_rules, search_scope, with_rules
from catseek.sources.catalog import Catalog, load_catalog, read_table

DEAD_LOCK = ("dead", "lock")

NAMES_SWITCH = {"0": "no", "1": "yes", "2": "only"}


def search_flat(
    cat: Catalog,
    keywords: Sequence[str],
    combine_with: str = "all",
    names: str = "no",
    databases: str | None = None,
    pool_databases: bool = True,
    ordered: bool = True,
    whole_text: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Flat keyword report.

    ``combine_with`` is ``'all'`` (every keyword must hit) or ``'any'``;
    ``names`` is ``'no'`` (definitions only) or ``'yes'`` (plus object and
    column names); ``databases`` is a raw allow-list string or None for all
    non-system databases; ``pool_databases=False`` shares flags only within
    one database; ``whole_text=True`` matches each object's joined fragments
    instead of each fragment alone.  Columns: ``db, object_name, type,
    type_desc`` and one ``smallint`` flag per keyword, named after it, in
    keyword order.  A keyword that equals a report column, such as ``type``,
    needs another name in ``aliases``.
    """
    kws = validate_keywords(keywords)
    rules = search_scope(cat.databases, "flat", databases)
    hits = S.collect_flat_hits(cat, kws, rules, names, whole_text)
    match = ["object_name"] if pool_databases else ["db", "object_name"]
    m = combine(hit_matrix(hits, S.FLAT_ENTITY, kws, match), kws, combine_with)
    if ordered:
        m = m.orderBy(*flat_order(kws))
    return name_flags(m.select(*S.FLAT_ENTITY, *flag_names(kws)), kws, aliases)


def _parented_matrix(
    cat: Catalog,
    keywords: Sequence[str],
    combine_with: str,
    names: str,
    databases: str | None,
    include_system_tables: bool,
) -> DataFrame:
    rules = search_scope(cat.databases, "parented", databases)
    hits = S.collect_parented_hits(cat, keywords, rules, names, include_system_tables)
    hits = hits.withColumn("_parent_key", F.coalesce(F.col("parent_object_name"), F.lit("")))
    m = hit_matrix(
        hits, [*S.PARENTED_ENTITY, "_parent_key"], keywords, ["db", "object_name", "_parent_key", "set"]
    )
    return combine(m, keywords, combine_with)


def search_parented(
    cat: Catalog,
    keywords: Sequence[str],
    combine_with: str = "all",
    names: str = "only",
    databases: str | None = None,
    include_system_tables: bool = False,
    ordered: bool = True,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parented keyword report.

    ``names`` is ``'no'``, ``'yes'`` or ``'only'``.  Columns: ``db,
    object_name, type, type_desc, parent_object_name, parent_type,
    parent_type_desc``, one ``smallint`` flag per keyword, then ``set``.
    ``aliases`` names flags whose keyword equals a report column.
    """
    kws = validate_keywords(keywords)
    m = _parented_matrix(cat, kws, combine_with, names, databases, include_system_tables)
    if ordered:
        m = m.orderBy(*parented_order(kws))
    cols = [*S.PARENTED_ENTITY[:-1], *flag_names(kws), "set"]
    return name_flags(m.select(*cols), kws, aliases)


def rank_flat_report(report: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Rows of a flat report with their 1-based ``position`` in report order."""
    kws = validate_keywords(keywords)
    internal = report.select(
        *S.FLAT_ENTITY, *[flag_column(k).alias(n) for k, n in zip(kws, flag_names(kws))]
    )
    ranked = with_position(internal, flat_order(kws))
    return name_flags(ranked, kws)


def rank_parented_report(report: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Rows of a parented report with their 1-based ``position`` in report order."""
    kws = validate_keywords(keywords)
    internal = report.select(
        *S.PARENTED_ENTITY[:-1], *[flag_column(k).alias(n) for k, n in zip(kws, flag_names(kws))], "set"
    )
    ranked = with_position(internal, parented_order(kws))
    return name_flags(ranked, kws)


# ------------------------------------------------------------ ready-made jobs


def report_flat(spark: SparkSession, path: str) -> DataFrame:
    """Objects whose definition text holds both 'dead' and 'lock', flags pooled by name."""
    return search_flat(load_catalog(spark, path), DEAD_LOCK, "all", "no")


def report_flat_names(spark: SparkSession, path: str) -> DataFrame:
    """Flat report over definitions, object names and column names for both keywords."""
    return search_flat(load_catalog(spark, path), DEAD_LOCK, "all", "yes")


def report_flat_any(spark: SparkSession, path: str) -> DataFrame:
    """Flat report over definition text for objects holding either keyword."""
    return search_flat(load_catalog(spark, path), DEAD_LOCK, "any", "no")


def report_flat_unpooled(spark: SparkSession, path: str) -> DataFrame:
    """Flat report for both keywords, flags shared only within one database."""
    return search_flat(load_catalog(spark, path), DEAD_LOCK, "all", "no", pool_databases=False)


def report_flat_whole_text(spark: SparkSession, path: str) -> DataFrame:
    """Flat report for both keywords over whole definition texts, so words cut by fragments count."""
    return search_flat(load_catalog(spark, path), DEAD_LOCK, "all", "no", whole_text=True)


def report_flat_checked_in(spark: SparkSession, path: str) -> DataFrame:
    """Flat report for the single keyword 'key_word', whose '_' is a wildcard."""
    return search_flat(load_catalog(spark, path), ["key_word"], "all", "no")


def report_parented(spark: SparkSession, path: str) -> DataFrame:
    """Parented names-only report for both keywords, system tables excluded."""
    return search_parented(load_catalog(spark, path), DEAD_LOCK, "all", "only")


def report_parented_all_sources(spark: SparkSession, path: str) -> DataFrame:
    """Parented report over definitions and all names for both keywords."""
    return search_parented(load_catalog(spark, path), DEAD_LOCK, "all", "yes")


def report_parented_definitions_any(spark: SparkSession, path: str) -> DataFrame:
    """Parented report over definition text for objects holding either keyword."""
    return search_parented(load_catalog(spark, path), DEAD_LOCK, "any", "no")


def report_parented_with_system_tables(spark: SparkSession, path: str) -> DataFrame:
    """Parented names-only report for both keywords, system tables included."""
    return search_parented(load_catalog(spark, path), DEAD_LOCK, "all", "only", include_system_tables=True)


def report_parented_names_any(spark: SparkSession, path: str) -> DataFrame:
    """Parented names-only report for names holding either keyword."""
    return search_parented(load_catalog(spark, path), DEAD_LOCK, "any", "only")


def report_parented_top_keywords(spark: SparkSession, path: str, most: int = 10) -> DataFrame:
    """Parented report over all sources for the most requested keywords, any of which may hit.

    Keywords that differ only in case are one.  The flags ``kw_1`` to ``kw_10`` follow
    the keywords in code-point order; with fewer keywords the last ones are NULL.
    """
    asked = read_table(spark, path, "search_keywords").where("key_word is not null").groupBy(F.lower("key_word").alias("key_word"))
    top = asked.count().orderBy(F.desc("count"), "key_word").limit(most).collect()
    names = {word: f"kw_{i}" for i, word in enumerate(sorted(row.key_word for row in top), 1)}
    report = search_parented(load_catalog(spark, path), list(names), "any", "yes", aliases=names)
    missing = [F.lit(None).cast("smallint").alias(f"kw_{i}") for i in range(len(names) + 1, most + 1)]
    return report.select(*report.columns[:-1], *missing, "set")


def rank_flat(spark: SparkSession, path: str) -> DataFrame:
    """The flat any-keyword report, numbered in report order."""
    cat = load_catalog(spark, path)
    return rank_flat_report(search_flat(cat, DEAD_LOCK, "any", "no", ordered=False), DEAD_LOCK)


def rank_parented(spark: SparkSession, path: str) -> DataFrame:
    """The parented definitions-any report, numbered in report order."""
    cat = load_catalog(spark, path)
    report = search_parented(cat, DEAD_LOCK, "any", "no", ordered=False)
    return rank_parented_report(report, DEAD_LOCK)


def _parented_hits(spark: SparkSession, path: str, names: str) -> DataFrame:
    cat = load_catalog(spark, path)
    rules = search_scope(cat.databases, "parented")
    return S.collect_parented_hits(cat, list(DEAD_LOCK), rules, names).distinct()


def hits_names_no(spark: SparkSession, path: str) -> DataFrame:
    """Definition-text hits of the parented layout, with parents, one row per hit."""
    return _parented_hits(spark, path, "no")


def hits_names_yes(spark: SparkSession, path: str) -> DataFrame:
    """Definition and name hits of the parented layout, tagged with their source set."""
    return _parented_hits(spark, path, "yes")


def hits_names_only(spark: SparkSession, path: str) -> DataFrame:
    """Object, column and messaging name hits of the parented layout."""
    return _parented_hits(spark, path, "only")


def keyword_hit_counts_by_database(spark: SparkSession, path: str) -> DataFrame:
    """Number of distinct parented hits per database, source set and keyword."""
    hits = hits_names_yes(spark, path)
    return hits.groupBy("db", "set", "key_word").agg(F.count(F.lit(1)).alias("hits"))


def search_definitions(spark: SparkSession, path: str) -> DataFrame:
    """Objects of user databases whose definition text holds 'dead' or 'lock'."""
    cat = load_catalog(spark, path)
    rules = search_scope(cat.databases, "parented")
    objs = drop_system_tables(qualified(cat.schemas, cat.objects))
    hits = S.definition_hits(cat, list(DEAD_LOCK), rules)
    return (
        hits.join(objs, ["db", "object_id"], "inner")
        .select("db", "object_id", "object_name", "type", "key_word")
        .distinct()
    )


def search_object_names(spark: SparkSession, path: str) -> DataFrame:
    """Objects of user databases whose own name holds 'dead' or 'lock', named as reported."""
    cat = load_catalog(spark, path)
    rules = search_scope(cat.databases, "parented")
    objs = drop_system_tables(qualified(cat.schemas, cat.objects))
    hits = S.object_name_hits(cat, list(DEAD_LOCK), rules)
    shown = F.when(F.col("type").isin(*BARE_NAME_TYPES), F.col("name")).otherwise(F.col("object_name"))
    return (
        hits.join(objs, ["db", "object_id"], "inner")
        .select("db", "object_id", shown.alias("object_name"), "type", "key_word")
        .distinct()
    )


def search_columns_flat(spark: SparkSession, path: str) -> DataFrame:
    """Column-name hits in the flat layout: schema.object.column with the owner's type."""
    cat = load_catalog(spark, path)
    rules = search_scope(cat.databases, "flat")
    return S.flat_column_hits(cat, list(DEAD_LOCK), rules).distinct()


def search_columns_parented(spark: SparkSession, path: str) -> DataFrame:
    """Column-name hits in the parented layout: bare column name, owner as parent."""
    cat = load_catalog(spark, path)
    rules = search_scope(cat.databases, "parented")
    return (
        S.parented_catalog_hits(cat, list(DEAD_LOCK), rules, [SET_COLUMN_NAME])
        .select("db", "object_name", *S.PARENT_COLUMNS, "key_word")
        .distinct()
    )


def search_service_objects(spark: SparkSession, path: str) -> DataFrame:
    """Messaging names of user databases holding 'dead' or 'lock'."""
    cat = load_catalog(spark, path)
    rules = search_scope(cat.databases, "parented")
    return S.messaging_hits(cat, list(DEAD_LOCK), rules).distinct()


def hit_matrix_dead_lock(spark: SparkSession, path: str) -> DataFrame:
    """One row per object whose definition hits 'dead' or 'lock', one flag per keyword."""
    cat = load_catalog(spark, path)
    hits = S.definition_hits(cat, list(DEAD_LOCK), all_database_rules(cat.databases), how="left")
    return name_flags(hit_matrix(hits, ["db", "object_id"], list(DEAD_LOCK)), DEAD_LOCK)


def pool_hits(spark: SparkSession, path: str) -> DataFrame:
    """Flat definition hits with own flags and flags pooled by object name across databases."""
    cat = load_catalog(spark, path)
    kws = list(DEAD_LOCK)
    rules = search_scope(cat.databases, "flat")
    hits = S.flat_definition_hits(cat, kws, rules).select("db", "object_name", "key_word")
    own = hit_matrix(hits, ["db", "object_name"], kws)
    own_names = flag_names(kws)
    pooled = hit_matrix(hits, ["db", "object_name"], kws, ["object_name"])
    return own.join(pooled.withColumnsRenamed({n: f"_p{n}" for n in own_names}), ["db", "object_name"]).select(
        "db",
        "object_name",
        *[F.col(n).alias(f"own_{k}") for k, n in zip(kws, own_names)],
        *[F.col(f"_p{n}").alias(k) for k, n in zip(kws, own_names)],
    )


def match_keyword_definitions(spark: SparkSession, path: str) -> DataFrame:
    """Definition fragments holding 'Lock' under each database's case rule."""
    cat = load_catalog(spark, path)
    hits = S.fragment_hits(cat, ["Lock"], all_database_rules(cat.databases), how="left")
    return hits.select("db", "object_id", "colid").distinct()


def match_keyword_names(spark: SparkSession, path: str) -> DataFrame:
    """Objects whose own name holds 'Dead' under each database's case rule."""
    cat = load_catalog(spark, path)
    o = with_rules(cat.objects.select("db", "object_id", "name"), all_database_rules(cat.databases), "left")
    return keyword_hits(o, ["db", "object_id", "name"], "name", ["Dead"], "case_sensitive", text=False).select(
        "db", "object_id", "name"
    ).distinct()


def match_wildcard(spark: SparkSession, path: str) -> DataFrame:
    """Definition fragments matching the live-wildcard keywords 'dead%lock' and 'key_word'."""
    cat = load_catalog(spark, path)
    hits = S.fragment_hits(cat, ["dead%lock", "key_word"], all_database_rules(cat.databases), how="left")
    return hits.distinct()

