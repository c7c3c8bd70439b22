"""Near copies by MinHash against a comparison of all pairs, odd rows included."""

from __future__ import annotations

import random
import re

import pytest

from catseek.llm import minhash

# The columns ``key`` and ``node`` clash with names that the operator uses.
SCHEMA = "doc_id long, text string, key string, node long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    found = [None, "", " \n\t ", "one", "ONE", "one two", "two one", "a b c d e", "Ünï cödé " * 40, "word " * 30_000]
    for _ in range(20):
        body = rng.choices(vocabulary, k=rng.randint(4, 160))
        found += [" ".join(body), passage + " " + " ".join(body[:20])]
        for _ in range(rng.randint(0, 5)):
            copy = [w if rng.random() > 0.03 else "edited" for w in body]
            found.append(" ".join(copy).upper() if rng.random() < 0.3 else "\n".join(copy))
    return found + [found[-1]] * 6


def word_pairs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def groups_by_all_pairs(texts):
    sets, group = [word_pairs(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def groups_found(spark, texts):
    df = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_copies(df).collect()}


def test_groups_equal_those_of_all_pairs(spark, texts):
    assert groups_found(spark, texts) == groups_by_all_pairs(texts)


def test_links_that_a_band_leader_does_not_have_are_found(spark, texts, monkeypatch):
    # Bands of one minimum put unlike documents together, and tiles of three cut them apart again.
    monkeypatch.setattr(minhash, "TILE", 3)
    monkeypatch.setattr(minhash, "SIGNATURE_TILE", 3)
    monkeypatch.setattr(minhash, "band_keys", lambda found: found[:, :4].astype("int64") % 5)
    assert groups_found(spark, texts) == groups_by_all_pairs(texts)


def test_one_row_of_each_group_is_kept_whatever_the_ids(spark):
    copy = " ".join(f"w{i}" for i in range(50))
    rows = [(1, copy), (1, copy), (1, "another text"), (None, copy), (None, "no id at all"), (None, None), (2, None)]
    found = minhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_shingles, str(r.component_id), r.kept) for r in found) == [
        (0, "2", True), (0, "None", True), (1, "1", True), (3, "None", True), (49, "1", False), (49, "1", False), (49, "1", True),
    ]


def test_no_documents(spark):
    assert minhash.near_copies(spark.createDataFrame([], SCHEMA)).collect() == []
