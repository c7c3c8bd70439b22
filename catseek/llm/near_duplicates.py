"""Near-duplicate documents: an exact Jaccard join of word shingles over parity sketches.

Every shingle toggles bits of a sketch by exclusive or, so common shingles of two
documents cancel out, and sketches differ in at most as many places as the
documents differ in shingles.  Documents that are alike enough therefore agree in
some block of their sketches, and only those are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catseek.llm.components import connected_components
from catseek.llm.text import broadcast_if_small, read_documents
from catseek.session import reliable_checkpoint

#: Words in a shingle.
SHINGLE = 5
#: Two documents link when 100 * common shingles >= SIMILARITY * all shingles.
SIMILARITY = 80
#: A size band reaches from one power of this to the next.
BAND = 1.6
#: A sketch has two to four bits for each shingle, within these bounds.
LEAST_BITS, MOST_BITS = 1 << 8, 1 << 16
#: Slots in which the frequencies of all shingles are counted.
FREQUENCY_BITS = 21
#: Sets of one block key that are paired by a join at most; larger groups are compared in tiles of TILE sets.
SMALL_GROUP, TILE = 48, 1000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_FACTORS = np.array([pow(0xD1342543DE82EF95, k + 1, 2**64) for k in range(SHINGLE)], np.uint64)


class _Powers:
    """Powers of the rolling hash's base and of its inverse, as far as texts have needed them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = 1 << max(16, n.bit_length())
            cls.up, cls.down = (
                np.cumprod(np.full(size, base, np.uint64)) * np.uint64(pow(base, -1, 2**64))
                for base in (_BASE, pow(_BASE, -1, 2**64))
            )


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a UTF-8 text, A to Z lower-cased, in text order."""
    letters = np.frombuffer(text.lower(), np.uint8)
    _Powers.reach(len(letters) + 1)
    outside = np.ones(len(letters) + 2, bool)
    outside[1:-1] = _SPACE[letters]
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((letters + np.uint64(1)) * _Powers.up[: len(letters)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _Powers.down[starts])


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted distinct hashes of a text's five-word shingles.

    A text of fewer words is one shingle as a whole; one without words, or null,
    has none.
    """
    found = word_hashes(text or b"")
    if len(found) < SHINGLE:
        return _mix(np.array([(found * _FACTORS[: len(found)]).sum() + np.uint64(len(found))], np.uint64))[: len(found)]
    last = len(found) - SHINGLE + 1
    return np.unique(_mix(sum(found[k : k + last] * _FACTORS[k] for k in range(SHINGLE))))


def parity_sketch(found: np.ndarray) -> bytes:
    """The bits that an odd number of shingles toggles.

    The number of bits is a power of two that grows with the set, so that sketches
    of long texts tell them apart as well as those of short ones.
    """
    bits = min(max(1 << (2 * len(found)).bit_length(), LEAST_BITS), MOST_BITS)
    return np.packbits(np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def folded(sketches: Iterable[bytes], width: int) -> np.ndarray:
    """Sketches of one or more lengths at the given length in bytes, one row of 64-bit numbers for each.

    The exclusive or of its parts turns a long sketch into the shorter one of the same set.
    """
    rows = [np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, width // 8), axis=0) for x in sketches]
    return np.array(rows, np.uint64).reshape(-1, width // 8)


def sketch_distances(a: pd.Series, b: pd.Series) -> np.ndarray:
    """Bits in which sketches differ, two by two, each at the length of the shorter one."""
    distances = np.zeros(len(a), np.int64)
    widths = np.minimum(a.map(len), b.map(len)).to_numpy(np.int64)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        different = folded(a.iloc[rows], width) ^ folded(b.iloc[rows], width)
        distances[rows] = np.bitwise_count(different).sum(axis=1)
    return distances


def most_differences(size: int, other: int) -> int:
    """Shingles in which two linked sets of these sizes can differ."""
    return (size + other) * (100 - SIMILARITY) // (100 + SIMILARITY)


def _band_tops() -> np.ndarray:
    """The largest set size of each band."""
    tops = [1]
    while tops[-1] < 2**40:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND)))
    return np.array(tops)


_TOPS = _band_tops()


def size_bands(size: int) -> list[int]:
    """The bands in which a set of this size meets all sets that it can link with.

    A pair meets in the band of its larger set, so a set also joins the next band
    when a linked set can be large enough for it.
    """
    band = int(np.searchsorted(_TOPS, size))
    return [band, band + 1] if size * 100 // SIMILARITY > _TOPS[band] else [band]


def block_keys(found: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which linked sets share at least one, each with the set's own blocks in its band.

    In each size band the sketch has about twice as many blocks as linked sets can
    differ in shingles.  A block holds the exclusive or of its shingles.  A set
    disagrees with those linked to it in d blocks at most, where d follows from its
    size.  So if either set fills more blocks than that, the first d + 1 blocks of
    both in any common order share one.  Blocks of rare shingles come first, which
    keeps widespread passages out of the keys.  Where a set fills d blocks or
    fewer, single shingles serve as further blocks.  Own blocks hold a shingle that
    is not widespread; of near copies, the one nearest to all others has fewest.
    """
    counts = frequency[(found >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
    keys, own = [], []

    def add(value: np.ndarray, rarest: np.ndarray, space: int) -> None:
        name = _mix(value + _mix(np.array([space], np.uint64)))
        keys.append(name[np.lexsort((name, rarest))[: differences + 1]])
        own.append(np.full(len(keys[-1]), np.count_nonzero(rarest == 0)))

    for band in size_bands(len(found)):
        top = int(_TOPS[band])
        differences = most_differences(len(found), min(top, len(found) * 100 // SIMILARITY))
        blocks = 2 * most_differences(top, top) + 1
        block = ((found >> np.uint64(20)) % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        starts = np.flatnonzero(np.diff(block[order], prepend=-1))
        add(np.bitwise_xor.reduceat(found[order], starts), np.minimum.reduceat(counts[order], starts), 2 * band)
        if len(starts) <= differences:
            add(found, counts, 2 * band + 1)
    return np.concatenate(keys), np.concatenate(own)


def _set_name(found: np.ndarray) -> int:
    """One 64-bit name for a set of shingles."""
    return int(_mix(np.array([_mix(found + np.uint64(1)).sum()], np.uint64)).view(np.int64)[0])


def _texts(df: DataFrame) -> DataFrame:
    return df.select("doc_id", F.col("text").cast("binary").alias("text"))


def shingle_sets(df: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, sketch`` of every document; equal sets have equal ids."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(x) for x in sets],
                    "set_id": [_set_name(x) for x in sets],
                    "sketch": [parity_sketch(x) for x in sets],
                }
            )

    kind = df.schema["doc_id"].dataType.simpleString()
    return _texts(df).mapInPandas(describe, f"doc_id {kind}, n_shingles long, set_id long, sketch binary")


def shingle_frequencies(df: DataFrame) -> np.ndarray:
    """How often widespread shingles occur in the corpus, counted in a fixed number of slots.

    A task reports the slots that it found more often than chance fills them.  The
    counts only order the blocks, so what they miss costs time but never a link.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for first in range(0, len(batch), 500):
                found = np.concatenate([shingles(text) for text in batch["text"].iloc[first : first + 500]])
                total += np.bincount((found >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(total))
        usual = total.mean()
        slots = np.flatnonzero(total > usual + 3 * np.sqrt(usual) + 1)
        yield pd.DataFrame({"slot": slots, "times": total[slots]})

    counted = _texts(df).mapInPandas(count, "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times")).toPandas()
    table = np.zeros(1 << FREQUENCY_BITS, np.uint32)
    table[counted["slot"].to_numpy(np.int64)] = np.minimum(counted["times"].to_numpy(np.int64), 2**32 - 1)
    return table


def shared_blocks(df: DataFrame, frequency: np.ndarray) -> DataFrame:
    """``key, set_id, leader`` for every block key that different sets have; the leader has the fewest own blocks."""
    table = df.sparkSession.sparkContext.broadcast(frequency)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for first in range(0, len(batch), 500):
                keys, own, names = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
                for text in batch["text"].iloc[first : first + 500]:
                    found = shingles(text)
                    name = _set_name(found)
                    if len(found) and name not in seen:
                        seen.add(name)
                        for column, values in zip((keys, own), block_keys(found, table.value), strict=True):
                            column.append(values)
                        names.append(np.full(len(keys[-1]), name))
                columns = {"key": np.concatenate(keys).view(np.int64), "own": np.concatenate(own), "set_id": np.concatenate(names)}
                yield pd.DataFrame(columns)

    same_key = Window.partitionBy("key")
    return (
        _texts(df)
        .mapInPandas(emit, "key long, own int, set_id long")
        .withColumns(
            {
                "leader": F.min(F.struct("own", "set_id")).over(same_key)["set_id"],
                "first": F.min("set_id").over(same_key),
                "last": F.max("set_id").over(same_key),
            }
        )
        .where("first < last")
        .select("key", "set_id", "leader")
        .distinct()
    )


def linked(df: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those pairs ``a, b`` of set ids that are similar enough, checked shingle by shingle.

    ``sets`` has one document for each set.  Pairs whose sketches differ in more
    bits than linked sets can differ in shingles are dropped before any text is
    read again.
    """

    @F.pandas_udf("long")
    def distance(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(sketch_distances(a, b))

    @F.pandas_udf("long")
    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True)) for x, y in zip(a, b, strict=True)])

    sides = [sets.select(F.col("set_id").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("sketch").alias(f"sketch_{k}")) for k in "ab"]
    both = F.col("n_a") + F.col("n_b")
    close = reliable_checkpoint(
        pairs.join(sides[0], "a")
        .join(sides[1], "b")
        .where(distance("sketch_a", "sketch_b") <= both * (100 - SIMILARITY) / (100 + SIMILARITY))
        .select("a", "b", "n_a", "n_b")
    )
    needed = close.select(F.col("a").alias("set_id")).union(close.select("b")).distinct().join(sets, "set_id").select("doc_id", "set_id")
    texts = _texts(df).join(broadcast_if_small(reliable_checkpoint(needed)), "doc_id")

    def again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500].drop_duplicates("set_id")
                part = part[~part["set_id"].isin(seen)]
                seen.update(part["set_id"])
                yield pd.DataFrame({"set_id": part["set_id"], "found": [shingles(text).tobytes() for text in part["text"]]})

    found = texts.mapInPandas(again, "set_id long, found binary")
    return (
        close.join(found.toDF("a", "found_a"), "a")
        .join(found.toDF("b", "found_b"), "b")
        .withColumn("common", common("found_a", "found_b"))
        .where(100 * F.col("common") >= SIMILARITY * (both - F.col("common")))
        .select("a", "b")
    )


def _apart(shared: DataFrame, links: DataFrame) -> DataFrame:
    """``key, set_id, component`` where sets of one block key are still in different components."""
    known = connected_components(links).withColumnRenamed("node", "set_id")
    same_key = Window.partitionBy("key")
    component = F.coalesce("component", "set_id").alias("component")
    return reliable_checkpoint(
        shared.join(known, "set_id", "left")
        .select("key", "set_id", component)
        .withColumns({"low": F.min("component").over(same_key), "high": F.max("component").over(same_key)})
        .where("low < high")
        .drop("low", "high")
    )


def _close_pairs(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets in different components that share a block key and may link.

    Sets of small groups are joined.  A large group is cut into tiles, and each two
    tiles meet in a task that compares their sketches and returns only pairs that
    are near enough, so neither memory nor output grows with the group.
    """
    sized = apart.withColumn("members", F.count("*").over(Window.partitionBy("key")))
    small = sized.where(F.col("members") <= SMALL_GROUP)
    joined = (
        small.select("key", F.col("set_id").alias("a"), F.col("component").alias("component_a"))
        .join(small.select("key", F.col("set_id").alias("b"), F.col("component").alias("component_b")), "key")
        .where("component_a < component_b")
        .select("a", "b")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = (group[group["tile"] == group[end].iloc[0]] for end in ("low", "high"))
        width = int(group["sketch"].map(len).min())
        sketches = folded(high["sketch"], width)
        names, components, sizes = (high[c].to_numpy() for c in ("set_id", "component", "n_shingles"))
        found = [np.empty((0, 2), np.int64)]
        for row, sketch in zip(low.itertuples(index=False), folded(low["sketch"], width), strict=True):
            differences = np.bitwise_count(sketches ^ sketch).sum(axis=1)
            most = (sizes + row.n_shingles) * (100 - SIMILARITY) / (100 + SIMILARITY)
            near = names[(differences <= most) & (components != row.component)]
            found.append(np.column_stack([np.minimum(near, row.set_id), np.maximum(near, row.set_id)]))
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    tiles = F.ceil(F.col("members") / TILE).cast("int")
    other = F.explode(F.sequence(F.lit(0), tiles - 1))
    tiled = (
        sized.where(F.col("members") > SMALL_GROUP)
        .join(sets.select("set_id", "n_shingles", "sketch"), "set_id")
        .withColumn("tile", F.pmod(F.xxhash64("set_id"), tiles).cast("int"))
        .withColumn("other", other)
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    )
    return joined.union(tiled.groupBy("key", "low", "high").applyInPandas(compare, "a long, b long")).distinct()


def near_duplicate_groups(df: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to.  Equal shingle
    sets are handled as one.  Sets that share a block key are first compared with
    the most central of them, and what links have not joined then with each other.
    So a large group of copies costs comparisons in proportion to its members, and
    no link between groups is lost.  Documents without words link with nothing.
    """
    described = reliable_checkpoint(shingle_sets(df))
    sets = described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    )
    shared = reliable_checkpoint(shared_blocks(df, shingle_frequencies(df)))
    with_leader = shared.where("set_id != leader").select(F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct()
    links = reliable_checkpoint(linked(df, sets, with_leader))
    across = _close_pairs(_apart(shared, links), sets)
    components = connected_components(links.union(linked(df, sets, across)))

    grouped = described.drop("sketch").join(components.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )
    smallest = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each_group(df: DataFrame) -> DataFrame:
    """One row of every group of near copies, and all rows whose text has no words.

    Rows are told apart by a hash of id and text, so ids may be null or have several
    texts.  Rows equal in both are one document, of which one row stays.
    """
    rows = df.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    grouped = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    is_copy = F.col("doc_id") != F.col("component_id")
    marks = reliable_checkpoint(
        grouped.where("n_shingles > 0")
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.max(is_copy).alias("copy"), F.count("*").alias("rows"))
        .where("copy or rows > 1")
        .select("key", "copy")
    )
    kept = rows.join(broadcast_if_small(marks), "key", "left_anti")
    repeated = marks.where("not copy")
    if not repeated.isEmpty():
        again = rows.join(broadcast_if_small(repeated), "key", "left_semi")
        kept = kept.unionByName(again.groupBy("key").agg(F.first("row").alias("row")))
    return kept.select("row.*")


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups of all documents of a corpus."""
    return near_duplicate_groups(read_documents(spark, path))
