"""The four hit sources: definition text, object names, column names, messaging names.

Every search returns *hits* in long form: the entity columns of its report
layout plus ``key_word``.  Text is matched first and reduced to object ids
(with map-side partial aggregation) before it meets the name tables, so
definition text never enters a shuffle.

Layouts:

* ``flat``: entities are ``db, object_name, type, type_desc``; a column hit is
  named ``schema.object.column`` with the owner's type and ``type_desc`` plus
  ``' / COLUMN'``; system tables are always searched.
* ``parented``: entities add the parent's ``parent_object_name, parent_type,
  parent_type_desc`` and the hit source ``set`` (1 definition, 2 object name,
  3 column name, 4 messaging name); a column hit is the bare column name of
  type ``C`` with its owner as parent; objects of type D, PK and UQ found by
  name are shown without schema; system tables only on request.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, StringType

from catseek.functions.patterns import (
    BARE_NAME_TYPES,
    SET_COLUMN_NAME,
    SET_DEFINITION,
    SET_MESSAGING,
    SET_OBJECT_NAME,
)
from catseek.operators.definitions import assemble
from catseek.operators.keyword_match import keyword_hits
from catseek.operators.objects import drop_system_tables, only_named, qualified, with_parents
from catseek.operators.scope import with_rules
from catseek.session import reliable_checkpoint
from catseek.sources.catalog import Catalog

Keywords = Sequence[str] | DataFrame

FLAT_ENTITY = ["db", "object_name", "type", "type_desc"]
PARENT_COLUMNS = ["parent_object_name", "parent_type", "parent_type_desc"]
PARENTED_ENTITY = ["db", "object_name", "type", "type_desc", *PARENT_COLUMNS, "set"]


def fragment_hits(cat: Catalog, keywords: Keywords, rules: DataFrame, how: str = "inner") -> DataFrame:
    """``(db, object_id, colid, key_word)`` for every definition fragment that hits.

    Each fragment is tested alone; NULL text never hits.  ``rules`` gives
    ``(db, case_sensitive)``; ``how='inner'`` limits the search to its
    databases, ``'left'`` searches all and treats unknown ones as insensitive.
    """
    defs = cat.definitions.where(F.col("text").isNotNull()).select("db", "object_id", "colid", "text")
    defs = with_rules(defs, rules, how)
    return keyword_hits(defs, ["db", "object_id", "colid"], "text", keywords, "case_sensitive", text=True)


def definition_hits(
    cat: Catalog, keywords: Keywords, rules: DataFrame, how: str = "inner", whole_text: bool = False
) -> DataFrame:
    """``(db, object_id, key_word)``, once per object whose text hits the keyword.

    Fragments are tested alone, or with ``whole_text`` each object's distinct
    non-NULL fragments are joined in order first, so that a keyword cut by a
    fragment boundary is found too (at the cost of one shuffle of the text).
    """
    if whole_text:
        defs = assemble(cat.definitions, skip_null=True).select("db", "object_id", "text")
    else:
        defs = cat.definitions.where(F.col("text").isNotNull()).select("db", "object_id", "text")
    defs = with_rules(defs, rules, how)
    hits = keyword_hits(defs, ["db", "object_id"], "text", keywords, "case_sensitive", text=True)
    return hits.distinct()


def object_name_hits(cat: Catalog, keywords: Keywords, rules: DataFrame) -> DataFrame:
    """``(db, object_id, key_word)`` for objects whose bare name hits (repeats kept)."""
    o = with_rules(cat.objects.select("db", "object_id", "name"), rules, "inner")
    return keyword_hits(o, ["db", "object_id"], "name", keywords, "case_sensitive", text=False)


def column_name_hits(cat: Catalog, keywords: Keywords, rules: DataFrame) -> DataFrame:
    """``(db, object_id, column_name, key_word)`` for columns whose name hits."""
    columns = cat.columns.select("db", "object_id", F.col("name").alias("column_name"))
    c = with_rules(columns, rules, "inner")
    return keyword_hits(
        c, ["db", "object_id", "column_name"], "column_name", keywords, "case_sensitive", text=False
    )


def messaging_hits(cat: Catalog, keywords: Keywords, rules: DataFrame) -> DataFrame:
    """``(db, object_name, type_desc, key_word)`` for messaging names that hit."""
    m = with_rules(cat.messaging().withColumnRenamed("name", "object_name"), rules, "inner")
    return keyword_hits(
        m, ["db", "object_name", "type_desc"], "object_name", keywords, "case_sensitive", text=False
    )


# ---------------------------------------------------------------- parented layout


def parented_catalog_hits(
    cat: Catalog, keywords: Keywords, rules: DataFrame, sets: Sequence[int], include_system_tables: bool = False
) -> DataFrame:
    """Hits of sets 1 to 3 with parents: definition texts, object names and column names.

    The hits of all sets are materialised and meet the objects in one join.  Only
    objects that hit, and then only their parents, are named, so the whole table of
    objects is read but not shuffled.  D, PK and UQ found by name are shown without schema; a
    column is shown bare, with the object that owns it as parent.
    """
    searches = {SET_DEFINITION: definition_hits, SET_OBJECT_NAME: object_name_hits, SET_COLUMN_NAME: column_name_hits}
    parts = [searches[s](cat, keywords, rules).withColumn("set", F.lit(s).cast(ByteType())) for s in sets]
    hits = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    if SET_COLUMN_NAME not in sets:
        hits = hits.withColumn("column_name", F.lit(None).cast(StringType()))
    hits = reliable_checkpoint(hits)
    owners = qualified(cat.schemas, only_named(cat.objects, hits.select("db", "object_id")))
    found = reliable_checkpoint(
        hits.join(owners if include_system_tables else drop_system_tables(owners), ["db", "object_id"], "inner")
    )
    parents = only_named(cat.objects, found.select("db", F.col("parent_object_id").alias("object_id")))
    column = F.col("set") == SET_COLUMN_NAME
    bare = (F.col("set") == SET_OBJECT_NAME) & F.col("type").isin(*BARE_NAME_TYPES)
    return with_parents(found, cat.schemas, parents).select(
        "db",
        F.when(column, F.col("column_name")).when(bare, F.col("name")).otherwise(F.col("object_name")).alias("object_name"),
        F.when(column, "C").otherwise(F.col("type")).alias("type"),
        F.when(column, "COLUMN").otherwise(F.col("type_desc")).alias("type_desc"),
        F.when(column, F.col("object_name")).otherwise(F.col("parent_object_name")).alias("parent_object_name"),
        F.when(column, F.col("type")).otherwise(F.col("parent_type")).alias("parent_type"),
        F.when(column, F.col("type_desc")).otherwise(F.col("parent_type_desc")).alias("parent_type_desc"),
        "set",
        "key_word",
    )


def parented_messaging_hits(cat: Catalog, keywords: Keywords, rules: DataFrame) -> DataFrame:
    """Set 4: message type, contract and service names that hit; no parent."""
    none = F.lit(None).cast(StringType())
    return messaging_hits(cat, keywords, rules).select(
        "db",
        "object_name",
        F.lit("SB").alias("type"),
        "type_desc",
        none.alias("parent_object_name"),
        none.alias("parent_type"),
        none.alias("parent_type_desc"),
        F.lit(SET_MESSAGING).cast(ByteType()).alias("set"),
        "key_word",
    )


def collect_parented_hits(
    cat: Catalog,
    keywords: Keywords,
    rules: DataFrame,
    names: str = "only",
    include_system_tables: bool = False,
) -> DataFrame:
    """Union of the enabled hit sources (repeated rows are not removed here).

    ``names='no'`` searches definitions only, ``'yes'`` definitions and all
    names, ``'only'`` names only.
    """
    names_sets = (SET_OBJECT_NAME, SET_COLUMN_NAME)
    sets = {"no": (SET_DEFINITION,), "yes": (SET_DEFINITION, *names_sets), "only": names_sets}
    if names not in sets:
        raise ValueError(f"names must be 'no', 'yes' or 'only', not {names!r}")
    hits = parented_catalog_hits(cat, keywords, rules, sets[names], include_system_tables)
    return hits if names == "no" else hits.unionByName(parented_messaging_hits(cat, keywords, rules))


# ---------------------------------------------------------------- flat layout


def flat_definition_hits(
    cat: Catalog, keywords: Keywords, rules: DataFrame, whole_text: bool = False
) -> DataFrame:
    """Objects whose definition text hits, named schema.object; system tables included."""
    objs = qualified(cat.schemas, cat.objects)
    hits = definition_hits(cat, keywords, rules, whole_text=whole_text)
    return hits.join(objs, ["db", "object_id"], "inner").select(*FLAT_ENTITY, "key_word")


def flat_object_name_hits(cat: Catalog, keywords: Keywords, rules: DataFrame) -> DataFrame:
    """Objects whose own name hits, named schema.object."""
    objs = qualified(cat.schemas, cat.objects)
    hits = object_name_hits(cat, keywords, rules)
    return hits.join(objs, ["db", "object_id"], "inner").select(*FLAT_ENTITY, "key_word")


def flat_column_hits(cat: Catalog, keywords: Keywords, rules: DataFrame) -> DataFrame:
    """Columns whose name hits, named schema.object.column with the owner's type."""
    owners = qualified(cat.schemas, cat.objects)
    hits = column_name_hits(cat, keywords, rules)
    return hits.join(owners, ["db", "object_id"], "inner").select(
        "db",
        F.concat(F.col("object_name"), F.lit("."), F.col("column_name")).alias("object_name"),
        "type",
        F.concat(F.col("type_desc"), F.lit(" / COLUMN")).alias("type_desc"),
        "key_word",
    )


def collect_flat_hits(
    cat: Catalog, keywords: Keywords, rules: DataFrame, names: str = "no", whole_text: bool = False
) -> DataFrame:
    """Definition hits, plus object and column name hits when ``names='yes'`` (repeats kept)."""
    if names not in ("no", "yes"):
        raise ValueError(f"names must be 'no' or 'yes' in the flat layout, not {names!r}")
    out = flat_definition_hits(cat, keywords, rules, whole_text)
    if names == "yes":
        out = out.unionByName(flat_object_name_hits(cat, keywords, rules)).unionByName(
            flat_column_hits(cat, keywords, rules)
        )
    return out
