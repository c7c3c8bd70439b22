"""Column expressions for keyword matching.

A keyword is a SQL ``LIKE`` pattern searched anywhere inside a value: ``%``
stands for any run of characters and ``_`` for exactly one; every other
character, backslash included, is literal.  There are no word boundaries, so
``lock`` hits ``nolock``.

Case rules (per database):

* definition text is always lower-cased; the keyword is lower-cased too unless
  the database compares case-sensitively, so in such a database a keyword
  holding a capital never hits definition text;
* names (objects, columns, messaging names) are compared with both sides
  lower-cased in a case-insensitive database, and exactly otherwise.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation; a keyword given as a Python string is folded into a literal
and plain ``%kw%`` patterns are planned as ``Contains``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Databases the flat report never searches.
SYSTEM_DATABASES_FLAT = ("master", "tempdb", "model", "msdb")
# Databases the parented report never searches.
SYSTEM_DATABASES_PARENTED = ("master", "tempdb", "model", "msdb", "SSISDB")

# Sort priority of object type codes in the flat report; any other code is 100.
FLAT_TYPE_PRIORITY = {"P": 1, "V": 2, "IF": 3, "FN": 4}
# Sort priority in the parented report, which adds user tables.
PARENTED_TYPE_PRIORITY = {"P": 1, "V": 2, "IF": 3, "FN": 4, "U": 5}
OTHER_TYPE_PRIORITY = 100

# Name-search results of these types are shown without their schema prefix.
BARE_NAME_TYPES = ("D", "PK", "UQ")

# Hit sources of the parented report.
SET_DEFINITION, SET_OBJECT_NAME, SET_COLUMN_NAME, SET_MESSAGING = 1, 2, 3, 4


def validate_keywords(keywords: Iterable[str | None]) -> list[str]:
    """Check a keyword set and return it in flag-column order.

    Raises ``ValueError`` for an empty set, a NULL keyword, or two keywords
    equal after lower-casing.  Flags are ordered by lower-cased keyword, then
    by the keyword itself.
    """
    words = list(keywords)
    if not words:
        raise ValueError("the keyword set is empty")
    if any(w is None for w in words):
        raise ValueError("the keyword set holds a NULL keyword")
    seen: dict[str, str] = {}
    for w in words:
        key = w.lower()
        if key in seen:
            raise ValueError(f"keywords {seen[key]!r} and {w!r} repeat one another")
        seen[key] = w
    return sorted(words, key=lambda w: (w.lower(), w))


def like_escape(keyword: str) -> str:
    """Make a keyword a Spark LIKE pattern: backslash is literal, % and _ live."""
    return keyword.replace("\\", "\\\\")


def contains_pattern(keyword: str) -> str:
    return "%" + like_escape(keyword) + "%"


def _plain_lower(keyword: str) -> bool:
    """True when lower-casing cannot change the keyword."""
    return keyword.isascii() and keyword == keyword.lower()


def keyword_test(
    raw: Column,
    lowered: Column,
    keyword: str,
    case_sensitive: Column | None,
    *,
    text: bool,
) -> Column:
    """Boolean column: does the value contain ``keyword`` under the case rule?

    ``raw`` is the value, ``lowered`` its lower-cased form (computed once by
    the caller and shared by all keywords).  ``text`` selects the definition
    rule (value always lowered) instead of the name rule.  ``case_sensitive``
    is the per-row database flag, or None to compare case-insensitively.
    """
    pattern = F.lit(contains_pattern(keyword))
    insensitive = F.like(lowered, F.lower(pattern))
    if case_sensitive is None:
        return insensitive
    if text:
        if _plain_lower(keyword):
            return insensitive
        sensitive = F.like(lowered, pattern)
    else:
        sensitive = F.like(raw, pattern)
    return F.when(case_sensitive, sensitive).otherwise(insensitive)


def hit_keywords(
    raw: Column,
    lowered: Column,
    keywords: Sequence[str],
    case_sensitive: Column | None,
    *,
    text: bool,
) -> Column:
    """Array of the keywords the value contains; empty when none hits."""
    tests = [
        F.when(keyword_test(raw, lowered, k, case_sensitive, text=text), F.lit(k))
        for k in keywords
    ]
    return F.array_compact(F.array(*tests))


def type_priority(type_code: Column, layout: str) -> Column:
    """Sort priority of a (trimmed) object type code in a report layout."""
    table = FLAT_TYPE_PRIORITY if layout == "flat" else PARENTED_TYPE_PRIORITY
    expr = None
    for code, rank in table.items():
        expr = F.when(type_code == code, F.lit(rank)) if expr is None else expr.when(type_code == code, F.lit(rank))
    return expr.otherwise(F.lit(OTHER_TYPE_PRIORITY))
