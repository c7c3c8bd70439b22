"""Spelling variants of words: words one edit apart, and the form that each most likely stands for.

Pairs are found by asymmetric chunks.  The shorter word of a pair gives two disjoint
chunks, its halves, the longer one all pieces of that length.  One edit spares one
of the two chunks, which moves by one place at most.  So a join on chunks finds
every pair, and only those that share one are compared letter by letter.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catseek.session import reliable_checkpoint

#: A word is a run of these letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Shorter words have too many others one edit apart.
LEAST_LENGTH = 5
#: Words that occur less often are left out.
LEAST_COUNT = 3
#: A word is a variant of one that occurs at least so many times as often.
MORE_FREQUENT = 2


def letter_runs(text: Column) -> Column:
    """All runs of letters of a text in order, with only A to Z lower-cased; a null text has none."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0))

    def lowered(run: Column) -> Column:
        plain = F.octet_length(run) == F.length(run)
        return F.when(plain, F.lower(run)).otherwise(F.translate(run, ascii_uppercase, ascii_lowercase))

    return F.transform(runs, lowered)


def count_words(words: DataFrame) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough, from one row for each occurrence."""
    long = words.where(F.length("word") >= LEAST_LENGTH)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for every two words that differ by one letter put in, left out or replaced.

    Each pair is given both ways.  ``counts`` has distinct words in ``word, n``.
    """
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    first, second = F.lit(1), half + 1

    def chunk(length: Column, place: Column, start: Column, letters: Column) -> Column:
        """A chunk as a join key: length of the shorter word, which half, and its letters."""
        return F.struct(length.alias("length"), place.alias("half"), F.substring("word", start, letters).alias("letters"))

    chunks = F.array(chunk(size, F.lit(0), first, half), chunk(size, F.lit(1), second, size - half))
    # Pieces of the longer word, first for a partner of equal length, then for one that is a letter shorter.
    less, half_less = size - 1, F.floor((size - 1) / 2).cast("int")
    moved = [
        chunk(less, F.lit(place), start + shift, letters)
        for place, start, letters in ((0, F.lit(1), half_less), (1, half_less + 1, less - half_less))
        for shift in (0, 1)
    ]
    pieces = F.concat(chunks, F.array(*moved))

    shorter = counts.select(F.explode(chunks).alias("chunk"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    longer = counts.select(F.explode(pieces).alias("chunk"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    ordered = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    found = shorter.join(longer, "chunk").where(ordered & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b").distinct()
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("n_a").alias("n"), F.col("b").alias("other"), F.col("n_b").alias("other_n")),
        F.struct(F.col("b").alias("word"), F.col("n_b").alias("n"), F.col("a").alias("other"), F.col("n_a").alias("other_n")),
    )
    return found.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``word, form``: the end of the chain that starts at the word.

    Every round doubles the steps that each word has gone, so chains of any length
    take few rounds.  Words get more frequent along a chain, so it has an end.
    """
    reached = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = reliable_checkpoint(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_spellings(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every frequent word.

    ``words`` has one row for each occurrence of a ``word``; null words are left out.
    ``form`` is the most frequent word one edit away, of equally frequent ones the
    first in code-point order.  It is null where no such word occurs at least
    MORE_FREQUENT times as often.  ``root`` is where following the forms ends, the
    word itself if it has none.
    """
    counts = reliable_checkpoint(count_words(words))
    best = F.min(F.struct(-F.col("other_n"), F.col("other").alias("form"))).alias("best")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best, F.max("other_n").alias("most"))
    described = reliable_checkpoint(
        counts.join(near, "word", "left")
        .withColumn("common", F.coalesce(F.col("most") >= MORE_FREQUENT * F.col("n"), F.lit(False)))
        .select(
            "word",
            F.when(F.col("common"), F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("common"), F.col("most")).alias("form_n"),
        )
    )
    roots = last_forms(described.where("form is not null"))
    return described.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
