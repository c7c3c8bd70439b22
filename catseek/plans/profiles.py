"""Profiles of the catalog and of the search space.

These jobs measure what a search runs over (object and column counts, repeats,
broken references, the longest bodies, hidden text, name collisions) and how
keywords spread over it.  The inventory counts distinct rows on the key columns
alone, and repeats are compared by a digest of the other columns, so definition
text never enters a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType

from catseek.functions.patterns import keyword_test, validate_keywords
from catseek.operators import searches as S
from catseek.operators.definitions import assemble, seams, text_lines
from catseek.operators.keyword_match import keyword_hits as match_keywords
from catseek.operators.keyword_match import prepare_keywords
from catseek.operators.matrix import flag_names, name_flags
from catseek.operators.objects import qualified
from catseek.operators.scope import all_database_rules, search_scope, with_rules
from catseek.plans.documents import requested_keywords
from catseek.session import new_run_dir
from catseek.sources.catalog import Catalog, load_catalog, read_table, trim_type

# Locking table hints counted by the hint-usage job.
TABLE_HINTS = ("nolock", "rowlock", "updlock", "holdlock", "readpast", "tablockx")

# Columns that identify a row of each extract (None: all columns).
ROW_KEYS: dict[str, list[str] | None] = {
    "cat_databases": None,
    "cat_schemas": None,
    "cat_objects": ["db", "object_id"],
    "cat_definitions": ["db", "object_id", "colid"],
    "cat_columns": ["db", "object_id", "column_id"],
    "cat_message_types": None,
    "cat_contracts": None,
    "cat_services": None,
    "search_requests": None,
    "search_keywords": None,
}

SCAN_SOURCES = (
    ("schemas", "cat_schemas"),
    ("objects", "cat_objects"),
    ("definitions", "cat_definitions"),
    ("columns", "cat_columns"),
    ("message_types", "cat_message_types"),
    ("contracts", "cat_contracts"),
    ("services", "cat_services"),
)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_scan(spark: SparkSession, path: str) -> DataFrame:
    """Distinct rows per database and catalog table, as one tagged inventory."""
    parts = []
    for source, table in SCAN_SOURCES:
        df = read_table(spark, path, table)
        df = df.select(*(ROW_KEYS[table] or df.columns)).distinct()
        parts.append(df.groupBy("db").agg(F.count(F.lit(1)).alias("row_count")).select(
            "db", F.lit(source).alias("source"), "row_count"
        ))
    return _union(parts)


def catalog_repeated_rows(spark: SparkSession, path: str) -> DataFrame:
    """For each raw table: total rows and rows that exactly repeat another.

    Columns outside the key are compared by a digest, so long texts stay out of the shuffle.
    """
    parts = []
    for table, keys in ROW_KEYS.items():
        df = read_table(spark, path, table)
        others = [c for c in df.columns if keys and c not in keys]
        digest = [F.sha2(F.to_json(F.struct(*others), {"ignoreNullFields": "false"}), 256).alias("_rest")] if others else []
        copies = df.groupBy(*(keys or df.columns), *digest).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            copies.agg(
                F.coalesce(F.sum("_copies"), F.lit(0)).cast(LongType()).alias("total_rows"),
                F.count(F.lit(1)).alias("_distinct"),
            ).select(
                F.lit(table).alias("table_name"),
                "total_rows",
                (F.col("total_rows") - F.col("_distinct")).alias("repeated_rows"),
            )
        )
    return _union(parts)


def orphan_rows(cat: Catalog) -> dict[str, DataFrame]:
    """Rows of the raw catalog whose references lead nowhere, by kind."""
    objects = cat.objects.dropDuplicates(["db", "object_id"])
    ids = cat.objects.select("db", "object_id").distinct()
    return {
        "object_schema": objects.join(cat.schemas.select("db", "schema_id"), ["db", "schema_id"], "left_anti"),
        "object_parent": objects.where(F.col("parent_object_id") != 0).join(
            ids.withColumnRenamed("object_id", "parent_object_id"), ["db", "parent_object_id"], "left_anti"
        ),
        "definition_object": cat.definitions.dropDuplicates(["db", "object_id", "colid"]).join(
            ids, ["db", "object_id"], "left_anti"
        ),
        "column_object": cat.columns.dropDuplicates(["db", "object_id", "column_id"]).join(
            ids, ["db", "object_id"], "left_anti"
        ),
    }


def catalog_orphans(spark: SparkSession, path: str) -> DataFrame:
    """Broken references per database and kind; the orphan rows go to a quarantine folder."""
    rows = orphan_rows(load_catalog(spark, path))
    quarantine = new_run_dir(spark, "catalog_orphans")
    for kind, df in rows.items():
        df.write.partitionBy("db").parquet(f"{quarantine}/{kind}")
    return _union(
        [
            spark.read.schema(df.schema)
            .parquet(f"{quarantine}/{kind}")
            .groupBy("db")
            .agg(F.count(F.lit(1)).alias("orphans"))
            .select("db", F.lit(kind).alias("kind"), "orphans")
            for kind, df in rows.items()
        ]
    )


def objects_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Distinct objects per database, trimmed type and description."""
    o = read_table(spark, path, "cat_objects").select("db", "object_id", trim_type().alias("type"), "type_desc")
    return o.distinct().groupBy("db", "type", "type_desc").agg(F.count(F.lit(1)).alias("n_objects"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank", buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k.

    Skew-safe: rows are first cut to their top ``k`` inside (group, hash
    bucket) sub-groups, so a hot group is spread over many tasks, and only
    ``k * buckets`` candidates per group meet in the final ranking.
    """
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*df.columns), F.lit(buckets)))
    w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    cut = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_bucket")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return cut.withColumn(rank_name, F.row_number().over(w2).cast(IntegerType())).where(F.col(rank_name) <= k)


def definition_lengths(definitions: DataFrame) -> DataFrame:
    """``(db, object_id, chars)``: characters of each object's distinct non-NULL fragments."""
    frags = (
        definitions.where(F.col("text").isNotNull())
        .select("db", "object_id", "colid", F.length("text").alias("_n"))
        .dropDuplicates(["db", "object_id", "colid"])
    )
    return frags.groupBy("db", "object_id").agg(F.sum("_n").cast(LongType()).alias("chars"))


def largest_definitions(spark: SparkSession, path: str) -> DataFrame:
    """Per database, the ten objects with the longest definition text."""
    lengths = definition_lengths(read_table(spark, path, "cat_definitions"))
    return top_k_per_group(lengths, ["db"], [F.col("chars").desc(), F.col("object_id").asc()], 10)


def encrypted_definitions(spark: SparkSession, path: str) -> DataFrame:
    """Objects with a NULL (hidden) definition fragment, named when possible."""
    cat = load_catalog(spark, path)
    hidden = cat.definitions.where(F.col("text").isNull()).select("db", "object_id").distinct()
    objs = cat.objects.select("db", "object_id", "schema_id", "name", trim_type().alias("type")).dropDuplicates(
        ["db", "object_id"]
    )
    s = cat.schemas.select("db", "schema_id", F.col("name").alias("_schema"))
    named = objs.join(s, ["db", "schema_id"], "left").select(
        "db", "object_id", F.concat(F.col("_schema"), F.lit("."), F.col("name")).alias("object_name"), "type"
    )
    return hidden.join(named, ["db", "object_id"], "left")


def cross_database_name_collisions(spark: SparkSession, path: str) -> DataFrame:
    """Qualified names found in two or more databases (where flat pooling shares flags)."""
    cat = load_catalog(spark, path)
    q = qualified(cat.schemas, cat.objects).select("db", "object_id", "object_name").distinct()
    per_db = q.groupBy("object_name", "db").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_db.groupBy("object_name")
        .agg(F.count(F.lit(1)).alias("n_databases"), F.sum("_n").cast(LongType()).alias("n_objects"))
        .where(F.col("n_databases") >= 2)
    )


def messaging_name_overlaps(spark: SparkSession, path: str) -> DataFrame:
    """Messaging names a database uses in more than one list."""
    cat = load_catalog(spark, path)
    m = cat.messaging().distinct()

    def present(desc: str) -> Column:
        return F.max(F.col("type_desc") == desc).alias(f"in_{desc}")

    agg = m.groupBy("db", "name").agg(
        F.count(F.lit(1)).cast(IntegerType()).alias("kinds"),
        present("SB_MESSAGE_TYPE"),
        present("SB_CONTRACT"),
        present("SB_SERVICE"),
    )
    return agg.where(F.col("kinds") >= 2).select(
        "db",
        "name",
        "kinds",
        F.col("in_SB_MESSAGE_TYPE").alias("in_message_types"),
        F.col("in_SB_CONTRACT").alias("in_contracts"),
        F.col("in_SB_SERVICE").alias("in_services"),
    )


def table_hint_usage(spark: SparkSession, path: str) -> DataFrame:
    """Per database and locking hint, the number of objects whose definition uses it."""
    cat = load_catalog(spark, path)
    hits = S.definition_hits(cat, list(TABLE_HINTS), all_database_rules(cat.databases), how="left")
    return hits.groupBy("db", "key_word").agg(F.count(F.lit(1)).alias("objects"))


def keyword_definition_frequency(spark: SparkSession, path: str) -> DataFrame:
    """For every requested keyword: objects and databases whose definition text holds it."""
    cat = load_catalog(spark, path)
    keywords = requested_keywords(spark, path)
    hits = S.definition_hits(cat, keywords, all_database_rules(cat.databases), how="left")
    counts = hits.groupBy("key_word").agg(
        F.count(F.lit(1)).alias("objects"), F.countDistinct("db").alias("databases")
    )
    return keywords.join(counts, "key_word", "left").select(
        "key_word",
        F.coalesce(F.col("objects"), F.lit(0)).cast(LongType()).alias("objects"),
        F.coalesce(F.col("databases"), F.lit(0)).cast(LongType()).alias("databases"),
    )


def most_requested_keywords(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """The ``k`` distinct keywords with the most request rows (ties by keyword)."""
    kw = read_table(spark, path, "search_keywords").where(F.col("key_word").isNotNull())
    counts = kw.groupBy("key_word").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("key_word").asc()).limit(k).select("key_word")


def require_all_keywords(hits: DataFrame, keys: Sequence[str], n_keywords: Column | int) -> DataFrame:
    """Relational division in long form: keys hit by every keyword (``count = K``)."""
    counts = hits.select(*keys, "key_word").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).cast(IntegerType()).alias("n_keywords")
    )
    return counts.where(F.col("n_keywords") == n_keywords)


def require_all_long(spark: SparkSession, path: str) -> DataFrame:
    """Objects whose definition text hits every one of the ten most requested keywords."""
    cat = load_catalog(spark, path)
    top = prepare_keywords(most_requested_keywords(spark, path, 10))
    n = top.count()
    hits = S.definition_hits(cat, top, all_database_rules(cat.databases), how="left")
    return require_all_keywords(hits, ["db", "object_id"], n)


def approx_distinct_hit_objects(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct objects per database and keyword whose text holds 'dead' or 'lock'."""
    cat = load_catalog(spark, path)
    hits = S.fragment_hits(cat, ["dead", "lock"], all_database_rules(cat.databases), how="left")
    return hits.groupBy("db", "key_word").agg(F.approx_count_distinct("object_id", 0.01).alias("objects"))


def approx_distinct_column_names(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct column names per database."""
    c = read_table(spark, path, "cat_columns")
    return c.groupBy("db").agg(F.approx_count_distinct("name", 0.01).alias("names"))


def assemble_definitions(spark: SparkSession, path: str) -> DataFrame:
    """Each object's full definition text, so searches no longer miss words cut at boundaries."""
    full = assemble(read_table(spark, path, "cat_definitions"), skip_null=False)
    return full.select(
        "db", "object_id", "text", "fragments", F.length("text").cast(LongType()).alias("chars")
    )


def boundary_split_hits(spark: SparkSession, path: str) -> DataFrame:
    """Objects whose full text holds 'dead' or 'lock' only across a fragment boundary."""
    cat = load_catalog(spark, path)
    keywords = ["dead", "lock"]
    rules = all_database_rules(cat.databases)
    cut = with_rules(seams(cat.definitions, max(map(len, keywords)) - 1), rules, "left")
    found = match_keywords(cut, ["db", "object_id"], "text", keywords, "case_sensitive", text=True)
    piecewise = S.definition_hits(cat, keywords, rules, how="left")
    return found.distinct().join(piecewise, ["db", "object_id", "key_word"], "left_anti")


def hit_lines(cat: Catalog, keywords: Sequence[str]) -> DataFrame:
    """Lines of code of user databases that hold a keyword, ``db, object_id, object_name, line_no, line`` and a flag each.

    Lines and keywords that a fragment boundary cuts are whole again; case does not matter.
    """
    words = validate_keywords(keywords)
    low = F.lower("line")
    tests = [keyword_test(low, low, word, None, text=True) for word in words]
    definitions = with_rules(cat.definitions, search_scope(cat.databases, "parented")).drop("case_sensitive")
    lines = text_lines(definitions, reduce(or_, tests))
    names = qualified(cat.schemas, cat.objects).select("db", "object_id", "object_name").distinct()
    flags = [F.when(test, F.lit(1).cast(ShortType())).alias(name) for test, name in zip(tests, flag_names(words))]
    return name_flags(lines.join(names, ["db", "object_id"]).select("db", "object_id", "object_name", "line_no", "line", *flags), words)


def definition_hit_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of code in which 'dead' or 'lock' occurs, with object and line number."""
    return hit_lines(load_catalog(spark, path), ["dead", "lock"])
