"""Spelling variants against a comparison of all words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from catseek.llm import spelling


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_forms_equal_those_of_all_pairs(spark):
    rng = random.Random(9)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.randint(5, 9)))
        words += [word] * rng.choice([1, 3, 8, 40])
        for _ in range(4):
            at, letter = rng.randrange(len(word)), rng.choice("abcé")
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            words += [word] * rng.choice([2, 3, 7, 20])
    found = spelling.group_spellings(spark.createDataFrame([(w, 1) for w in [*words, None]], "word string, n int")).collect()

    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}
    near = {w: [o for o in n if one_edit_apart(w, o)] for w in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        if best and n[best] >= 2 * n[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    assert any(root(w) != form[w] for w in form)
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [
        (w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in sorted(n)
    ]


def test_only_ascii_letters_are_lowered(spark):
    df = spark.createDataFrame([("Éa ÀB12cd_E", ), (None, ), ("", )], "text string")
    assert [r[0] for r in df.select(spelling.letter_runs(F.col("text"))).collect()] == [["Éa", "Àb", "cd", "e"], [], []]


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string")).collect() == []
