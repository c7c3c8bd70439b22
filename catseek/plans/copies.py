"""How copies of the same procedure, view, function or trigger differ between databases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catseek.operators.definitions import assemble
from catseek.operators.objects import qualify_objects
from catseek.sources.catalog import Catalog, load_catalog

#: Types of objects whose code is compared: procedures, views, functions and triggers.
CODE_TYPES = ("P", "V", "FN", "IF", "TF", "TR")
KEYS = ["db", "object_id"]


def code_lines(text: Column) -> Column:
    """A hash of each line of a text in order, without white space around it; blank lines are left out."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, r"\A[ \t\r]+|[ \t\r]+\z", ""))
    return F.transform(F.filter(lines, lambda line: line != ""), lambda line: F.xxhash64(line))


def newest_copies(cat: Catalog) -> DataFrame:
    """Every object with code beside the newest copy of its name: ``db, object_id, object_name, type, newest``.

    Copies have equal type and qualified name.  The one changed last is the newest;
    among equals, that of the first database, then that with the smallest id.
    Objects without code or with hidden code are left out, as are names with one copy.
    """
    readable = cat.definitions.groupBy(*KEYS).agg(F.max(F.col("text").isNull()).alias("hidden")).where("not hidden")
    changed = cat.objects.groupBy(*KEYS).agg(F.max("modify_date").cast("timestamp").alias("changed"))
    named = qualify_objects(cat.schemas, cat.objects).where(F.col("type").isin(*CODE_TYPES))
    objects = named.join(readable, KEYS, "left_semi").join(changed, KEYS)
    newest_first = F.struct((-F.unix_micros("changed")).alias("age"), *KEYS)
    newest = (
        objects.groupBy("type", "qualified_name")
        .agg(F.min(newest_first).alias("newest"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return objects.join(newest, ["type", "qualified_name"]).select(
        *KEYS, F.col("qualified_name").alias("object_name"), "type", F.struct("newest.db", "newest.object_id").alias("newest")
    )


def compare_copies(cat: Catalog) -> DataFrame:
    """Each copy but the newest, with the distinct lines that it lacks and those that only it has.

    Only the text of objects that have copies is brought together, and copies are
    compared by hashes of their lines.  ``same_code`` is true for equal lines in
    equal order.  Repeated rows of the catalog change nothing.
    """
    copies = newest_copies(cat)
    compared = cat.definitions.join(copies.select(*KEYS), KEYS, "left_semi")
    code = assemble(compared, skip_null=False).select(F.struct(*KEYS).alias("of"), code_lines(F.col("text")).alias("lines"))
    own, other = code.toDF("own", "own_lines"), code.toDF("newest", "newest_lines")
    return (
        copies.withColumn("own", F.struct(*KEYS))
        .where("own != newest")
        .join(own, "own")
        .join(other, "newest")
        .select(
            *KEYS,
            "object_name",
            "type",
            F.col("newest.db").alias("newest_db"),
            F.col("newest.object_id").alias("newest_object_id"),
            (F.col("own_lines") == F.col("newest_lines")).alias("same_code"),
            F.size(F.array_except("newest_lines", "own_lines")).alias("lines_missing"),
            F.size(F.array_except("own_lines", "newest_lines")).alias("lines_extra"),
        )
    )


def copy_differences(spark: SparkSession, path: str) -> DataFrame:
    """Which copies of code differ from the most recently changed one, and by how many lines."""
    return compare_copies(load_catalog(spark, path))
