"""Matching rows of any table against a set of keywords.

Two forms:

* a keyword *list* (Python strings) is evaluated in one projection: the value
  is lower-cased once, every keyword is tested against it, and the keywords
  that hit are exploded into rows - one scan whatever the number of keywords;
* a keyword *table* (a DataFrame with ``key_word``) is sent to every task as one
  multi-pattern matcher, which finds all keywords in one pass over each value,
  those with wildcards too.  A table beyond a stated size stays distributed and
  meets the values in an equality join on short character sequences.

Both return the key columns plus ``key_word``, one row per input row and
keyword that hits (callers reduce to the ids they need before any shuffle).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catseek.functions.patterns import hit_keywords
from catseek.session import reliable_checkpoint

# Upper bound on rows of a dimension table (databases, scopes) broadcast to joins.
MAX_BROADCAST_DIMENSION = 100_000
# Keywords that are sent to every task, in bytes, and what each one takes besides its text.
MATCHER_BYTES, KEYWORD_OVERHEAD = 16 << 20, 200
# Length of the character sequences on which larger keyword tables are joined.
SEQUENCE = 3


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_DIMENSION) -> DataFrame:
    """Broadcast ``df`` if it holds at most ``max_rows`` rows, else leave it to the planner."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def list_hits(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    keywords: Sequence[str],
    case_col: str | None = None,
    *,
    text: bool,
) -> DataFrame:
    """Rows ``keys + key_word`` for every keyword of the list the value contains."""
    extra = [case_col] if case_col else []
    low = df.select(*keys, *([value] if value not in keys else []), *extra, F.lower(F.col(value)).alias("_low"))
    arr = hit_keywords(
        F.col(value), F.col("_low"), list(keywords), F.col(case_col) if case_col else None, text=text
    )
    return low.select(*keys, F.explode(arr).alias("key_word"))


def prepare_keywords(keywords: DataFrame) -> DataFrame:
    """Materialise a keyword table as distinct ``key_word, _kw_low``, ready for :func:`table_hits`."""
    kw = keywords.select("key_word").where(F.col("key_word").isNotNull()).distinct()
    return reliable_checkpoint(kw.select("key_word", F.lower("key_word").alias("_kw_low")))


class KeywordMatcher:
    """Finds all keywords of a set in one pass over a value.

    The pass looks for the longest literal part of each keyword.  Where a keyword
    holds wildcards, the parts between its ``%`` are then looked for in order,
    each after the one before, with any character for ``_``.
    """

    def __init__(self, patterns: Iterable[str], key_words: Iterable[str]) -> None:
        self._found = ahocorasick.Automaton()
        self._lengths: list[tuple[int, str]] = []
        by_part: dict[str, list[tuple[str, list[re.Pattern] | None]]] = {}
        for pattern, key_word in zip(patterns, key_words, strict=True):
            part = max(re.split("[%_]", pattern), key=len)
            if part:
                by_part.setdefault(part, []).append((key_word, None if part == pattern else self._parts(pattern)))
            else:
                self._lengths.append((pattern.count("_"), key_word))
        for part, own in by_part.items():
            self._found.add_word(part, (part, own))
        self._found.make_automaton()

    @staticmethod
    def _parts(pattern: str) -> list[re.Pattern]:
        any_one = (part.split("_") for part in pattern.split("%") if part)
        return [re.compile(".".join(map(re.escape, part)), re.DOTALL) for part in any_one]

    @staticmethod
    def _in_order(value: str, parts: list[re.Pattern]) -> bool:
        at = 0
        for part in parts:
            place = part.search(value, at)
            if not place:
                return False
            at = place.end()
        return True

    def __call__(self, value: str) -> list[str]:
        hits = [key_word for length, key_word in self._lengths if len(value) >= length]
        if len(self._found):
            for own in dict(found for _, found in self._found.iter(value)).values():
                hits += [key_word for key_word, parts in own if parts is None or self._in_order(value, parts)]
        return hits


def find_keywords(keywords: pd.DataFrame, spark: SparkSession) -> Callable[..., Column]:
    """A function of value and case rule: the keywords that the value contains.

    The value is lower-cased already where it is compared so; the case rule tells
    whether keywords are compared as typed.
    """
    table = spark.sparkContext.broadcast(keywords)

    # Of a batch only the value at hand is a Python string; long texts would take several times their size.
    @F.arrow_udf("array<string>")
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        typed, lowered = (KeywordMatcher(table.value[c], table.value["key_word"]) for c in ("key_word", "_kw_low"))
        for values, as_typed in batches:
            hits = ((typed if t.as_py() else lowered)(v.as_py()) for v, t in zip(values, as_typed, strict=True))
            yield pa.array(hits, pa.list_(pa.string()))

    return find


def table_hits(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    keywords: DataFrame,
    case_col: str | None = None,
    *,
    text: bool,
) -> DataFrame:
    """Rows ``keys + key_word`` for every keyword of a table the value contains.

    ``keywords`` needs a ``key_word`` column.  Pass the result of
    :func:`prepare_keywords` when one keyword table is matched against several
    sources.  Up to MATCHER_BYTES of keywords are sent to every task and found in
    one pass; a larger table is joined on short character sequences instead.
    """
    kw = keywords if "_kw_low" in keywords.columns else prepare_keywords(keywords)
    case = F.coalesce(F.col(case_col), F.lit(False)) if case_col else F.lit(False)
    low = F.lower(F.col(value))
    compared = low if text else F.when(case, F.col(value)).otherwise(low)
    values = df.where(F.col(value).isNotNull()).select(*keys, compared.alias("_value"), case.alias("_case"))
    size = kw.agg(F.sum(F.octet_length("key_word") + KEYWORD_OVERHEAD)).first()[0] or 0
    if size > MATCHER_BYTES:
        return sequence_hits(values, keys, kw)
    find = find_keywords(kw.select("key_word", "_kw_low").toPandas(), df.sparkSession)
    return values.select(*keys, F.explode(find(F.col("_value"), F.col("_case"))).alias("key_word"))


def _sequences(value: Column) -> Column:
    """The distinct character sequences of length SEQUENCE of a value."""

    @F.pandas_udf("array<string>")
    def cut(values: pd.Series) -> pd.Series:
        return pd.Series([list({v[i : i + SEQUENCE] for i in range(len(v) - SEQUENCE + 1)}) for v in values], dtype=object)

    return cut(value)


def sequence_hits(values: DataFrame, keys: Sequence[str], keywords: DataFrame) -> DataFrame:
    """Rows ``keys + key_word`` for keyword tables that are too large for every task.

    Each keyword is joined to the values on one sequence of characters of its
    longest literal part, the one that fewest keywords hold; the whole keyword then
    decides.  Keywords without such a part are few, as there are only so many short
    ones, and are found in one pass.  ``values`` has ``keys``, ``_value`` and ``_case``.
    """
    forms = keywords.select("key_word", F.lit(True).alias("_case"), F.col("key_word").alias("form")).union(
        keywords.select("key_word", F.lit(False), "_kw_low")
    )
    parts = F.transform(F.split("form", "[%_]"), lambda part: F.struct(F.length(part).alias("size"), part.alias("part")))
    forms = forms.withColumn("part", F.array_max(parts)["part"])
    long_forms = forms.where(F.length("part") >= SEQUENCE)
    cut = reliable_checkpoint(long_forms.select("key_word", "_case", "form", F.explode(_sequences(F.col("part"))).alias("sequence")))
    common = cut.groupBy("sequence").agg(F.count("*").alias("holders"))
    rarest = cut.join(common, "sequence").groupBy("key_word", "_case", "form").agg(F.min(F.struct("holders", "sequence"))["sequence"].alias("sequence"))

    numbered = reliable_checkpoint(values.withColumn("_row", F.monotonically_increasing_id()))
    held = numbered.select("_row", "_case", F.explode(_sequences(F.col("_value"))).alias("sequence"))
    candidates = held.join(rarest, ["_case", "sequence"]).groupBy("_row").agg(F.collect_list(F.struct("key_word", "form")).alias("_forms"))

    def holds(found: Column) -> Column:
        pattern = F.concat(F.lit("%"), F.replace(found["form"], F.lit("\\"), F.lit("\\\\")), F.lit("%"))
        return F.when(found["form"].rlike("[%_]"), F.like(F.col("_value"), pattern)).otherwise(F.contains(F.col("_value"), found["form"]))

    confirmed = F.transform(F.filter("_forms", holds), lambda found: found["key_word"])
    long = numbered.join(candidates, "_row").select(*keys, F.explode(confirmed).alias("key_word"))

    short = forms.where(F.length("part") < SEQUENCE).select("key_word").distinct().join(keywords, "key_word")
    find = find_keywords(short.select("key_word", "_kw_low").toPandas(), values.sparkSession)
    found = numbered.select(*keys, F.explode(find(F.col("_value"), F.col("_case"))).alias("key_word"))
    return long.union(found).distinct()


def keyword_hits(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    keywords: Sequence[str] | DataFrame,
    case_col: str | None = None,
    *,
    text: bool = True,
) -> DataFrame:
    """Dispatch to :func:`list_hits` or :func:`table_hits` by the keyword form."""
    if isinstance(keywords, DataFrame):
        return table_hits(df, keys, value, keywords, case_col, text=text)
    return list_hits(df, keys, value, keywords, case_col, text=text)
