"""Rule-based quality filter: a table of thresholds compiled into column expressions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catseek.llm.text import WORD, read_documents, words

#: Frequent function words of the languages in ``STOP_WORD_LANGUAGES``: English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "as", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht", "und", "von", "zu",
    "avec", "dans", "des", "en", "est", "et", "la", "le", "les", "ou", "pas", "pour", "que", "qui", "un", "une",
    "al", "como", "con", "de", "del", "el", "las", "los", "no", "para", "por", "se", "su", "una", "y",
)
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")


@dataclass(frozen=True)
class Rule:
    """Keep a document when ``measure`` lies between ``least`` and ``most``, both included.

    With ``languages``, the rule only judges documents that are stated to be in one of them.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    languages: tuple[str, ...] = ()


#: The default thresholds.  Measures are the columns that ``with_measures`` adds.
RULES = (
    Rule("enough words", "n_words", least=50),
    Rule("few repeated phrases", "repeat_word_ratio", most=0.5),
    Rule("word length", "mean_word_length", least=2, most=15),
    Rule("few symbols", "symbol_ratio", most=0.05),
    Rule("stop words", "stop_word_ratio", least=0.05, languages=STOP_WORD_LANGUAGES),
    Rule("few repeated lines", "dup_line_ratio", most=0.5),
)


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def _phrase_hashes(words_column: str, length: int = 3) -> Column:
    """A 64-bit hash of every run of ``length`` words, in text order."""
    n = F.size(words_column)
    starts = F.when(n >= length, F.sequence(F.lit(0), n - length)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words_column, i + k) for k in range(length))))


def _sorted_repeats(hashes: str) -> Column:
    """Hashes with their positions, equal ones next to each other; empty when none repeats."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), placed).otherwise(
        F.array().cast("array<struct<hash:bigint,at:int>>")
    )


def _repeated(placed: str) -> Column:
    """The phrases that have an equal neighbour in a sorted array."""

    def has_twin(phrase: Column, i: Column) -> Column:
        before = (i > 0) & (F.get(placed, i - 1)["hash"] == phrase["hash"])
        after = F.get(placed, i + 1)["hash"] == phrase["hash"]
        return before | F.coalesce(after, F.lit(False))

    return F.filter(placed, has_twin)


def measure(df: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Measure every text: counts and ratios of words, symbols, stop words, lines and phrases.

    Returns the input row as the struct ``row`` beside the measures, so columns
    of the input may have any names.  ``n_repeat_words`` counts the words inside
    three-word phrases that occur at least twice in the text, the first
    occurrence included.  ``n_dup_lines`` counts lines that hold a word and equal
    an earlier line.  A null text counts as empty; ratios of an empty text are 0.
    ``language`` is that of the column of this name, or null where there is none.
    """
    stated = F.col("row")[language].cast("string") if language in df.columns else F.lit(None).cast("string")
    return (
        df.select(F.struct("*").alias("row"))
        .withColumn("body", F.coalesce(F.col("row")[text], F.lit("")))
        .withColumns({"words": words(F.col("body")), "lines": F.filter(F.split("body", "\n"), lambda line: line.rlike(WORD))})
        .withColumn("hashes", _phrase_hashes("words"))
        .withColumn("phrases", _sorted_repeats("hashes"))
        .withColumn("repeated", _repeated("phrases"))
        .select(
            "row",
            stated.alias("language"),
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size(F.array_distinct(F.flatten(F.transform("repeated", lambda p: F.sequence(p["at"], p["at"] + 2)))))
            .cast("long")
            .alias("n_repeat_words"),
        )
        .withColumns(
            {
                "mean_word_length": _ratio("word_chars", "n_words"),
                "symbol_ratio": _ratio("n_symbols", "word_chars"),
                "stop_word_ratio": _ratio("n_stop_words", "n_words"),
                "dup_line_ratio": _ratio("n_dup_lines", "n_lines"),
                "repeat_word_ratio": _ratio("n_repeat_words", "n_words"),
            }
        )
    )


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression over the measures that is true when every rule holds."""

    def holds(rule: Rule) -> Column:
        limits = [F.col(rule.measure) >= rule.least] if rule.least is not None else []
        limits += [F.col(rule.measure) <= rule.most] if rule.most is not None else []
        within = reduce(Column.__and__, limits, F.lit(True))
        judged = F.coalesce(F.col("language").isin(*rule.languages), F.lit(False)) if rule.languages else F.lit(True)
        return ~judged | within

    return reduce(Column.__and__, map(holds, rules), F.lit(True))


def keep_good_documents(df: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows whose text passes every rule, with the columns of the input.

    An exploded array of one or no element keeps or drops a row.  A filter would be
    moved below the measures and compute them anew for each of their uses.
    """
    once = F.when(compile_rules(rules), F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return measure(df, text).select("row", F.explode(once)).select("row.*")


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Base counts and the verdict of the rules for every document of a corpus."""
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measure(read_documents(spark, path)).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & compile_rules()).alias("kept"),
        "symbol_ratio",
        "stop_word_ratio",
        "dup_line_ratio",
        "mean_word_length",
    )
