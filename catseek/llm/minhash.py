"""Near-duplicate documents by MinHash: many hash minima, compared in bands.

A document is the set of its two-word shingles.  Each of many universal hash
functions keeps its smallest value over the set; two sets agree in one minimum as
often as they have shingles in common.  Sets that agree in all minima of some band
are candidates, whole signatures sort out most of them, and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catseek.llm.components import connected_components
from catseek.llm.near_duplicates import word_hashes
from catseek.llm.text import broadcast_if_small, read_documents
from catseek.session import reliable_checkpoint

#: Two documents link when 100 * common shingles >= SIMILARITY * all shingles.
SIMILARITY = 80
#: A signature has BANDS bands of ROWS minima; a pair of similarity 0.8 shares no band once in two million times.
BANDS, ROWS = 48, 6
#: Minima in which linked documents agree, but for one pair in a million: five standard deviations below the mean.
LEAST_AGREEMENT = int(BANDS * ROWS * 0.8 - 5 * np.sqrt(BANDS * ROWS * 0.16))
#: Sets with fewer shingles link only with equal sets.
LEAST_SHINGLES = SIMILARITY // (100 - SIMILARITY)
#: Texts, and signatures, that meet in one task at most, on average.
TILE, SIGNATURE_TILE = 500, 4000
#: Times that the sets of a band are compared with another leader before all its pairs are.
ATTEMPTS = 1

_RANDOM = np.random.default_rng(11)
_FACTORS, _SHIFTS = (_RANDOM.integers(0, 2**64, BANDS * ROWS, np.uint64) for _ in range(2))
_PLACES = _RANDOM.integers(0, 2**64, (2, ROWS), np.uint64) | np.uint64(1)
_BAND_SALTS = _RANDOM.integers(0, 2**64, BANDS, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_pairs(text: bytes | None) -> np.ndarray:
    """The sorted distinct hashes of a text's two-word shingles; a single word is one shingle."""
    found = word_hashes(text or b"")
    if len(found) < 2:
        return _mix(found)
    return np.unique(_mix(found[:-1] * _PLACES[0, 0] + found[1:] * _PLACES[1, 0]))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The 32-bit hash minima of each set, one row for each; no set is empty."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.concatenate(sets) >> np.uint64(32)
    found = np.empty((len(_FACTORS), len(sets)), np.uint64)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        found[k] = np.minimum.reduceat(values * factor + shift, starts)
    return found.T >> np.uint64(32)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bands = (signatures.reshape(-1, BANDS, ROWS) * _PLACES[0]).sum(axis=2)
    return _mix(bands + _BAND_SALTS).view(np.int64)


def _portions(texts: pd.Series, most: int = 1 << 16) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The shingle sets of a batch in portions of bounded size, each with the place of its first text."""
    first, sets, size = 0, [], 0
    for i, text in enumerate(texts):
        sets.append(word_pairs(text))
        size += len(sets[-1])
        if size > most:
            yield first, sets
            first, sets, size = i + 1, [], 0
    if sets:
        yield first, sets


def signatures(df: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, name, check, keys, signature`` of every row.

    ``name`` and ``check`` are equal for equal sets.  ``signature`` keeps the low
    byte of each minimum; ``keys`` are empty where only equal sets can link.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, sets in _portions(batch["text"]):
                sizes = np.array([len(x) for x in sets])
                part = batch[["doc_id", "text_key"]].iloc[first : first + len(sets)].reset_index(drop=True)
                names = [[_mix(x + salt).sum().view(np.int64) for x in sets] for salt in _BAND_SALTS[:2]]
                keys, short = [np.empty(0, np.int64)] * len(sets), [b""] * len(sets)
                large = np.flatnonzero(sizes >= LEAST_SHINGLES)
                if len(large):
                    found = minima([sets[i] for i in large])
                    for i, own, low in zip(large, band_keys(found), found.astype(np.uint8), strict=True):
                        keys[i], short[i] = own, low.tobytes()
                yield part.assign(n_shingles=sizes, name=names[0], check=names[1], keys=keys, signature=short)

    kind = df.schema["doc_id"].dataType.simpleString()
    return _texts(df, "doc_id").mapInPandas(
        describe, f"doc_id {kind}, text_key long, n_shingles long, name long, check long, keys array<long>, signature binary"
    )


def _texts(df: DataFrame, *columns: str) -> DataFrame:
    """The texts as bytes, each with a key that finds it again."""
    return df.select(*columns, F.xxhash64("doc_id", "text").alias("text_key"), F.col("text").cast("binary").alias("text"))


def buckets(sets: DataFrame) -> DataFrame:
    """``key, node, leader`` of all sets that share a band with another one.

    The leader is the smallest node.  Near copies share many bands with the same
    members; one band stands for all of those.
    """
    banded = sets.select("node", F.explode("keys").alias("key"))
    members = F.bit_xor(F.xxhash64("node")).alias("members")
    shared = banded.groupBy("key").agg(F.min("node").alias("leader"), members).where(F.col("members") != F.xxhash64("leader"))
    different = reliable_checkpoint(shared.groupBy("leader", "members").agg(F.min("key").alias("key")).select("key", "leader"))
    return banded.join(broadcast_if_small(different), "key")


def agreeing(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs ``center, node`` whose signatures agree often enough."""

    @F.pandas_udf("int")
    def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b))
        return pd.Series((left == right).sum(axis=1, dtype=np.int32))

    sides = [sets.select(F.col("node").alias(k), F.col("signature").alias(f"{k}_signature")) for k in ("center", "node")]
    agree = agreement("center_signature", "node_signature") >= LEAST_AGREEMENT
    return pairs.join(sides[0], "center").join(sides[1], "node").where(agree).select("center", "node")


def around_centers(pairs: DataFrame) -> DataFrame:
    """Meetings ``place, tile, node, central`` of every center with its partners, TILE of them at a time on average."""
    pairs = reliable_checkpoint(pairs)
    tiles = pairs.groupBy("center").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = pairs.join(tiles, "center").select("center", F.pmod(F.hash("node"), F.col("tiles")).alias("tile"), "node")
    centers = dealt.select("center", "tile", F.col("center").alias("node"), F.lit(True).alias("central")).distinct()
    return dealt.withColumn("central", F.lit(False)).union(centers).withColumnRenamed("center", "place")


class _Centers:
    """Shingle sets that others are compared with."""

    def __init__(self) -> None:
        self.nodes: list[int] = []
        self.sets: list[np.ndarray] = []
        self._index: tuple[np.ndarray, np.ndarray] | None = None

    def linked(self, found: np.ndarray) -> list[int]:
        """The nodes of all sets that are similar enough to this one."""
        if self._index is None:
            everything = np.concatenate(self.sets)
            order = np.argsort(everything, kind="stable")
            self._index = everything[order], np.repeat(np.arange(len(self.sets)), [len(x) for x in self.sets])[order]
        shingles, owners = self._index
        first, last = np.searchsorted(shingles, found, "left"), np.searchsorted(shingles, found, "right")
        counts = last - first
        places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        common = np.bincount(owners[places], minlength=len(self.sets))
        sizes = np.array([len(x) for x in self.sets]) + len(found)
        return [self.nodes[i] for i in np.flatnonzero(100 * common >= SIMILARITY * (sizes - common))]


def confirmed(df: DataFrame, sets: DataFrame, meetings: DataFrame) -> DataFrame:
    """Links ``a, b`` between the central sets of a place and tile and the others there, from their full texts.

    A text is sent once to each place where it meets others, however many they are.
    """
    places = meetings.distinct().join(sets.select("node", "text_key"), "node")
    texts = _texts(df).join(broadcast_if_small(reliable_checkpoint(places)), "text_key").select("place", "tile", "central", "node", "text")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, centers = None, _Centers()
        for batch in batches:
            links = []
            for place, tile, central, node, text in batch.itertuples(index=False, name=None):
                if (place, tile) != here:
                    here, centers = (place, tile), _Centers()
                if central:
                    centers.nodes.append(node)
                    centers.sets.append(word_pairs(text))
                else:
                    links += [(center, node) for center in centers.linked(word_pairs(text))]
            yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    dealt = texts.repartition("place", "tile").sortWithinPartitions("place", "tile", F.col("central").desc())
    return dealt.mapInPandas(compare, "a long, b long").distinct()


def apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """``key, node, component, cell`` of the bands whose members links have not joined to one component yet.

    Cells cut large components into parts of about TILE nodes.
    """
    known = connected_components(links).withColumnRenamed("node", "linked")
    cells = known.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("cells"))
    known = known.join(cells, "component").withColumn("cell", F.pmod(F.hash("linked"), F.col("cells")))
    placed = reliable_checkpoint(
        members.join(known, F.col("node") == F.col("linked"), "left").select(
            "key", "node", F.coalesce("component", "node").alias("component"), F.coalesce("cell", F.lit(0)).alias("cell")
        )
    )
    open_bands = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return reliable_checkpoint(placed.join(open_bands.select("key"), "key"))


def pairs_with_leaders(rest: DataFrame, attempt: int) -> DataFrame:
    """Pairs ``center, node`` of every band's members with one of them, chosen anew for each band and attempt."""
    chance = F.xxhash64("key", "node", F.lit(attempt))
    leaders = rest.groupBy("key").agg(F.min(F.struct(chance, "node", "component")).alias("leader"))
    other = F.col("component") != F.col("leader.component")
    return rest.join(leaders, "key").where(other).select(F.col("leader.node").alias("center"), "node").distinct()


def remaining_meetings(rest: DataFrame, sets: DataFrame) -> DataFrame:
    """Meetings ``place, tile, node, central`` of all sets of one band in different components whose signatures agree.

    Members of a band are cut into tiles, and signatures of every two tiles are
    compared in one task.  Of two sets that agree, one is sent to the cell of the
    other's component.  So what leaves the task grows with sets, not with pairs.
    """
    tiles = rest.groupBy("key").agg(F.ceil(F.count("*") / SIGNATURE_TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.hash("node"), F.col("tiles"))
    met = (
        rest.join(tiles, "key")
        .withColumns({"tile": tile, "other": F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))})
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
        .join(sets.select("node", "signature"), "node")
    )

    def meetings_of(group: list[tuple]) -> np.ndarray:
        nodes, components, cells, tiles = (np.array([row[i] for row in group], np.int64) for i in range(4))
        all_minima = np.frombuffer(b"".join(row[4] for row in group), np.uint8).reshape(len(group), BANDS * ROWS)
        one_tile = len(set(tiles.tolist())) == 1
        found = [np.empty((0, 4), np.int64)]
        for i in range(len(group) - 1):
            new = (components[i + 1 :] != components[i]) & (one_tile | (tiles[i + 1 :] != tiles[i]))
            later = np.flatnonzero(new) + i + 1
            later = later[(all_minima[later] == all_minima[i]).sum(axis=1) >= LEAST_AGREEMENT]
            central = np.where(components[later] < components[i], later, i)
            other = np.where(components[later] < components[i], i, later)
            for node, is_central in ((central, 1), (other, 0)):
                found.append(np.column_stack([components[central], cells[central], nodes[node], np.full(len(node), is_central)]))
        return np.unique(np.concatenate(found), axis=0)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def described(found: list[np.ndarray]) -> pd.DataFrame:
            rows = np.unique(np.concatenate([np.empty((0, 4), np.int64), *found]), axis=0)
            return pd.DataFrame({"place": rows[:, 0], "tile": rows[:, 1], "node": rows[:, 2], "central": rows[:, 3] == 1})

        here, group = None, []
        for batch in batches:
            found = []
            for key, low, high, *member in batch.itertuples(index=False, name=None):
                if (key, low, high) != here:
                    found.append(meetings_of(group))
                    here, group = (key, low, high), []
                group.append(member)
            yield described(found)
        yield described([meetings_of(group)])

    columns = ["key", "low", "high", "node", "component", "cell", "tile", "signature"]
    dealt = met.select(columns).repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return dealt.mapInPandas(compare, "place long, tile int, node long, central boolean")


def near_copies(df: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``df``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept``
    marks one row of each group, one with that id.  Every row has its place, also
    where ids are repeated or null: equal sets of shingles are one group, rows
    without words or text are groups of their own, and an id is null only where
    the whole group has none.

    All sets of a band are first compared with one of them, and what links have not
    joined by then with others.  Only what is left is compared pair by pair.  So a
    group of copies costs comparisons in proportion to its members.
    """
    described = reliable_checkpoint(signatures(df).withColumn("row", F.monotonically_increasing_id()))
    equal = described.where("n_shingles > 0").groupBy("name", "check").agg(F.min("row").alias("node"))
    rows = reliable_checkpoint(
        described.select("row", "doc_id", "n_shingles", "name", "check")
        .join(equal, ["name", "check"], "left")
        .select("row", "doc_id", "n_shingles", F.coalesce("node", "row").alias("node"))
    )
    copies = rows.where("row != node").select("row")
    sets = described.where(F.size("keys") > 0).join(copies, "row", "left_anti").withColumnRenamed("row", "node")

    members = reliable_checkpoint(buckets(sets))
    pairs = members.where("node != leader").select(F.col("leader").alias("center"), "node").distinct()
    links = reliable_checkpoint(confirmed(df, sets, around_centers(agreeing(pairs, sets))))
    for attempt in range(ATTEMPTS + 1):
        rest = apart(members, links)
        if rest.isEmpty():
            break
        last = attempt == ATTEMPTS
        meetings = remaining_meetings(rest, sets) if last else around_centers(agreeing(pairs_with_leaders(rest, attempt), sets))
        links = reliable_checkpoint(links.union(confirmed(df, sets, meetings)))
    components = connected_components(links)

    grouped = rows.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    return grouped.join(grouped.groupBy("component").agg(first.alias("first")), "component").select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept")
    )


def near_copy_groups(spark: SparkSession, path: str) -> DataFrame:
    """Groups of near copies among all documents of a corpus."""
    return near_copies(read_documents(spark, path))
