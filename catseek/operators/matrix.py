"""From long-form hits to the wide keyword report: flags, pooling, filters, order.

One aggregate replaces a self-join per keyword: hits are grouped once by
entity, with one ``max(when(key_word = k, 1))`` per keyword.  Flags are then
aggregated by the *match key* (the entities that count as one for the keyword
test) and joined back.  Both steps aggregate before they shuffle, and the join
can split a key that most entities share.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, ShortType

from catseek.functions.patterns import type_priority
from catseek.session import reliable_checkpoint


def flag_names(keywords: Sequence[str]) -> list[str]:
    """Positional flag column names used inside plans; renamed to keywords last."""
    return [f"_flag{i}" for i in range(len(keywords))]


def hit_matrix(
    hits: DataFrame,
    entity_cols: Sequence[str],
    keywords: Sequence[str],
    match_cols: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct entity with one 1-or-NULL ``smallint`` flag per keyword.

    A flag is 1 when its keyword hit any entity with the same ``match_cols``
    (by default the entity itself).  ``match_cols`` must be a subset of
    ``entity_cols``.  Flags keep positional names (see :func:`flag_names`).
    """
    names = flag_names(keywords)
    match = list(match_cols) if match_cols else list(entity_cols)
    one = F.lit(1).cast(ShortType())
    flags = [F.max(F.when(F.col("key_word") == F.lit(k), one)).alias(n) for k, n in zip(keywords, names)]
    if set(match) == set(entity_cols):
        return hits.groupBy(*entity_cols).agg(*flags)
    own = hits.groupBy(*entity_cols).agg(*flags)
    return join_match_key(own, own.groupBy(*match).agg(*[F.max(n).alias(f"_pooled{n}") for n in names]), match).select(
        # The own flag is never 1 without the pooled one; reading it lets both sides share the entity shuffle.
        *entity_cols, *[F.coalesce(n, f"_pooled{n}").alias(n) for n in names]
    )


def join_match_key(entities: DataFrame, pooled: DataFrame, match: Sequence[str]) -> DataFrame:
    """Attach to every entity what its match key holds; NULL keys equal one another."""
    renamed = pooled.withColumnsRenamed({c: f"_key_{c}" for c in match})
    same = [entities[c].eqNullSafe(renamed[f"_key_{c}"]) for c in match]
    return entities.join(renamed, reduce(and_, same)).drop(*[f"_key_{c}" for c in match])


def flag_column(keyword: str) -> Column:
    """The flag column of a keyword, which may hold dots or back-quotes."""
    return F.col("`" + keyword.replace("`", "``") + "`")


def name_flags(matrix: DataFrame, keywords: Sequence[str], aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Rename positional flags to the keywords, or to the names that ``aliases`` gives them.

    Raises ``ValueError`` when a flag would share its name, case ignored, with
    another column of the report.
    """
    renames = {n: (aliases or {}).get(k, k) for n, k in zip(flag_names(keywords), keywords)}
    taken = [renames.get(c, c).lower() for c in matrix.columns]
    for name in renames.values():
        if taken.count(name.lower()) > 1:
            raise ValueError(f"the flag {name!r} shares its name with another column; give it an alias")
    return matrix.select(*[F.col(c).alias(renames.get(c, c)) for c in matrix.columns])


def require_all(matrix: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Keep entities every keyword hit (relational division)."""
    cond = None
    for n in flag_names(keywords):
        c = F.col(n).isNotNull()
        cond = c if cond is None else cond & c
    return matrix.where(cond)


def require_any(matrix: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Keep entities some keyword hit."""
    cond = None
    for n in flag_names(keywords):
        c = F.col(n).isNotNull()
        cond = c if cond is None else cond | c
    return matrix.where(cond)


def combine(matrix: DataFrame, keywords: Sequence[str], how: str) -> DataFrame:
    if how == "all":
        return require_all(matrix, keywords)
    if how == "any":
        return require_any(matrix, keywords)
    raise ValueError(f"combine must be 'all' or 'any', not {how!r}")


def score(keywords: Sequence[str]) -> Column:
    """Number of distinct keywords hit (not of occurrences)."""
    total: Column | None = None
    for n in flag_names(keywords):
        c = F.coalesce(F.col(n), F.lit(0)).cast(IntegerType())
        total = c if total is None else total + c
    return total


def flat_order(keywords: Sequence[str]) -> list[Column]:
    """Total order of the flat report.

    Type priority, type, score descending, each flag ascending with NULL first,
    lower-cased name, then name, database and description.
    """
    t = F.col("type")
    return [
        type_priority(t, "flat").asc(),
        t.asc(),
        score(keywords).desc(),
        *[F.col(n).asc_nulls_first() for n in flag_names(keywords)],
        F.lower(F.col("object_name")).asc(),
        F.col("object_name").asc(),
        F.col("db").asc(),
        F.col("type_desc").asc(),
    ]


def parented_order(keywords: Sequence[str]) -> list[Column]:
    """Total order of the parented report.

    Database, priority of the parent's (else own) type, that type, score
    descending, flags ascending NULL first, lower-cased parent-or-own name,
    lower-cased name, then the remaining entity columns.
    """
    sort_type = F.coalesce(F.col("parent_type"), F.col("type"))
    return [
        F.col("db").asc(),
        type_priority(sort_type, "parented").asc(),
        sort_type.asc(),
        score(keywords).desc(),
        *[F.col(n).asc_nulls_first() for n in flag_names(keywords)],
        F.lower(F.coalesce(F.col("parent_object_name"), F.col("object_name"))).asc(),
        F.lower(F.col("object_name")).asc(),
        F.col("object_name").asc(),
        F.col("type").asc(),
        F.col("type_desc").asc(),
        F.col("parent_object_name").asc_nulls_first(),
        F.col("parent_type_desc").asc_nulls_first(),
        F.col("parent_type").asc_nulls_first(),
        F.col("set").asc(),
    ]


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows 1..n in ``order`` without moving them to one partition.

    The rows are range-sorted, each partition numbers its own rows, and the
    sorted rows are checkpointed so that the per-partition counts and the
    final numbering see the same partitions.  Partition offsets (one row per
    partition) then turn local numbers into global positions.
    """
    ordered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    ordered = reliable_checkpoint(ordered)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .select(*df.columns, (F.col("_offset") + local + 1).cast(IntegerType()).alias(name))
    )
