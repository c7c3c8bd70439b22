"""Order MinHash: document fingerprints that follow edit distance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points in a k-mer, tuples in a fingerprint and k-mers in a tuple.
KMER, TUPLES, PICKED = 8, 48, 2
_FACTORS = np.array([pow(0xD1342543DE82EF95, k + 1, 2**64) for k in range(max(KMER, TUPLES))], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def order_minhash(text: str | None) -> str:
    """The fingerprint of a whole text, eight hexadecimal digits for each tuple.

    After Marcais et al. (2019): each k-mer is numbered by how often it occurred
    before.  For each of several orders of these pairs the smallest are taken, put
    in text order and hashed together, so a tuple is shared only where k-mers and
    their sequence agree.  A text shorter than a k-mer, a null one included, is
    padded to one.
    """
    letters = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    letters = np.pad(letters, (0, max(0, KMER - len(letters))))
    last = len(letters) - KMER + 1
    kmers = _mix(sum(letters[k : k + last] * _FACTORS[k] for k in range(KMER)))
    order = np.argsort(kmers, kind="stable")
    place = np.arange(last)
    first = np.maximum.accumulate(np.where(np.diff(kmers[order], prepend=kmers[order[0]] + np.uint64(1)) != 0, place, 0))
    numbered = np.empty(last, np.uint64)
    numbered[order] = _mix(kmers[order] + (place - first).astype(np.uint64) * _FACTORS[0])
    picked = np.empty((TUPLES, PICKED), np.int64)
    for i in range(TUPLES):
        ranked = numbered * _FACTORS[i]
        for k in range(PICKED):
            picked[i, k] = ranked.argmin()
            ranked[picked[i, k]] = np.uint64(2**64 - 1)
    picked.sort(axis=1)
    tuples = _mix((kmers[picked] * _FACTORS[:PICKED]).sum(axis=1))
    return (tuples >> np.uint64(32)).astype(">u4").tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The order MinHash of a text column."""

    @F.pandas_udf("string")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([order_minhash(x) for x in texts], dtype=object)

    return hashed(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal tuples of two fingerprints, from 0 to 1."""
    equal = F.filter(F.sequence(F.lit(0), F.lit(TUPLES - 1)), lambda i: F.substring(a, i * 8 + 1, F.lit(8)) == F.substring(b, i * 8 + 1, F.lit(8)))
    return F.size(equal) / TUPLES
