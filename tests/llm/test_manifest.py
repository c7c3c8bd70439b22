"""The dataset manifest against trees that are built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from catseek.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(fields):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))) for lang in langs]
    levels = [levels_over([leaf(r[:5]) for r in tree]) for tree in trees]
    top = levels_over([found[-1][0] for found in levels])
    for t, tree in enumerate(trees):
        for i, row in enumerate(tree):
            node, proof = leaf([*row[:4], row[5]]), []
            for found, k in ((levels[t], i), (top, t)):
                for level in found[:-1]:
                    before, after = level[k // 8 * 8 : k], level[k + 1 : k // 8 * 8 + 8]
                    node, k = digest([*before, node, *after]), k // 8
                    proof += before + after
            yield row[0], levels[t][0][i], levels[t][-1][0], top[-1][0], digest(proof), node, node == top[-1][0]


def rows_of(sizes):
    """Invented documents; the last column clashes with a name that the operator uses."""
    rows = []
    for lang, size in sizes.items():
        for i in range(size):
            text = None if i % 11 == 3 else f"Text {i} ü"
            rows.append((i * 7 % 1000, "s" if i % 3 else None, lang or None, i, text, text and (text.lower() if i % 5 == 0 else text), "x"))
    return rows


@pytest.mark.parametrize("height", [1, 2, 4])
def test_leaves_proofs_and_roots(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "BLOCK_HEIGHT", height)
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", 8**height)
    rows = rows_of({"": 3, "de": 1, "en": 600, "zz": 65, "é": 8, **{f"x{i}": 1 for i in range(9)}})
    rows += [rows[5]] * 2 + [(None, None, None, None, None, None, None)] * 2
    found = merkle.verify_documents(spark.createDataFrame(rows, SCHEMA), "received").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected(rows)))
    assert 0 < sum(r.verified for r in found) < len(found)


def test_every_node_of_a_block_has_its_own_place():
    for levels in range(1, 6):
        places = np.concatenate([merkle.address(depth, np.arange(8**depth), levels) for depth in range(levels)])
        assert places[0] == 0 and sorted(places) == list(range(merkle.nodes_in(levels)))


def test_no_documents(spark):
    df = spark.createDataFrame([], SCHEMA).withColumn("text", F.col("text"))
    assert merkle.verify_documents(df).collect() == []
