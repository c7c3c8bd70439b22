"""A Merkle manifest of a dataset: one root digest for all documents, and a proof for each.

Documents of one language are the leaves of a tree in which eight nodes have one
parent; the roots of all languages are the leaves of one more tree.  A tree is cut
into blocks, aligned subtrees of equal height.  The roots of blocks are the leaves
of the next tier of blocks, and so on up to one root.

A block stores its digests in van Emde Boas order: the upper half of its levels
comes first, then every subtree below, each stored in the same way.  A walk
from a leaf to the root so stays in a few short stretches of memory, whatever the
size of a cache line or page.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catseek.llm.text import broadcast_if_small
from catseek.session import reliable_checkpoint

#: Children of a node.
FANOUT = 8
#: Levels between the root of a full block and its leaves.
BLOCK_HEIGHT = 4
BLOCK_LEAVES = FANOUT**BLOCK_HEIGHT
DIGEST_BYTES = 32
#: Fields of a document that its leaf covers, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before: string, after: string>>"


def nodes_in(levels: int) -> int:
    """Nodes of a full tree with this many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where a block of ``levels`` levels stores the nodes ``index`` of a depth; the root is at 0."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    lower = levels - upper
    subtree, inside = np.divmod(index, FANOUT ** (depth - upper))
    return nodes_in(upper) + subtree * nodes_in(lower) + address(depth - upper, inside, lower)


def digest_of(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def store_block(leaves: list[str], height: int) -> bytes:
    """The digests of a block, from its leaves up to its root, at their addresses."""
    stored = np.zeros((nodes_in(height + 1), DIGEST_BYTES), np.uint8)
    level = leaves
    for depth in range(height, -1, -1):
        places = address(depth, np.arange(len(level)), height + 1)
        stored[places] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, DIGEST_BYTES)
        level = [digest_of(level[i : i + FANOUT]) for i in range(0, len(level), FANOUT)]
    return stored.tobytes()


def paths_in_block(nodes: bytes, count: int, height: int, wanted: np.ndarray) -> Iterator[list[tuple[str, str]]]:
    """For each wanted leaf the digests before and after its own line, level by level up to the block's root."""
    stored = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST_BYTES)
    levels = []
    for depth in range(height, 0, -1):
        text = stored[address(depth, np.arange(count), height + 1)].tobytes().hex()
        levels.append((text, count))
        count = -(-count // FANOUT)
    size = 2 * DIGEST_BYTES
    for leaf in wanted.tolist():
        path = []
        for text, there in levels:
            first, leaf_end = leaf - leaf % FANOUT, leaf + 1
            path.append((text[first * size : leaf * size], text[leaf_end * size : min(first + FANOUT, there) * size]))
            leaf //= FANOUT
        yield path


def record_digest(columns: list[Column]) -> Column:
    """Digest of a record as 32 bytes: every field with its length in bytes before it, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``index``, the place of a row within its ``tree``, and ``size``, the rows of that tree.

    Rows are sorted by ranges; each partition numbers its own, and the totals of
    partitions give the rest.  So no tree has to fit into one task.
    """
    ordered = df.orderBy("tree", *[F.col(c).asc_nulls_first() for c in order]).withColumns(
        {"part": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
    )
    ordered = reliable_checkpoint(ordered)
    own = Window.partitionBy("tree")
    earlier = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    starts = reliable_checkpoint(
        parts.select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(own).alias("size"))
    )
    return ordered.join(broadcast_if_small(starts), ["tree", "part"]).withColumn("index", F.col("number") + F.col("shift")).drop("part", "number", "shift")


def _block() -> Column:
    return F.floor(F.col("index") / BLOCK_LEAVES).alias("block")


def build_tiers(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, tier by tier from the leaves up.

    ``leaves`` has ``tree, index, size`` and a ``digest`` of 32 bytes.  Each tier has
    ``tree, block, blocks`` (in its tree), ``count`` (leaves of the block), ``height``
    and ``nodes``.  A tree ends with the tier where it has a single block.
    """

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("index")
        size = int(group["size"].iloc[0])
        height = next(h for h in range(BLOCK_HEIGHT + 1) if FANOUT**h >= size or h == BLOCK_HEIGHT)
        nodes = store_block([x.hex() for x in group["digest"]], height)
        blocks = -(-size // BLOCK_LEAVES)
        return pd.DataFrame(
            [(group["tree"].iloc[0], group["index"].iloc[0] // BLOCK_LEAVES, blocks, len(group), height, nodes)],
            columns=["tree", "block", "blocks", "count", "height", "nodes"],
        )

    tiers, current = [], leaves.select("tree", "index", "size", "digest")
    while not tiers or not current.isEmpty():
        built = current.groupBy("tree", _block()).applyInPandas(build, "tree string, block long, blocks long, count int, height int, nodes binary")
        tiers.append(reliable_checkpoint(built))
        current = tiers[-1].where("blocks > 1").select("tree", F.col("block").alias("index"), F.col("blocks").alias("size"), _root())
    return tiers


def _root() -> Column:
    return F.substring("nodes", 1, DIGEST_BYTES).alias("digest")


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """``tree, digest`` of every tree."""
    found = tiers[0]
    for tier in tiers[1:]:
        found = found.union(tier)
    return found.where("blocks = 1").select("tree", _root())


def leaf_paths(blocks: DataFrame) -> DataFrame:
    """``tree, index, path`` of every leaf of blocks that know their own ``path``."""

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                above = [(step["before"], step["after"]) for step in row.path]
                paths = paths_in_block(row.nodes, row.count_, row.height, np.arange(row.count_))
                steps = [[{"before": b, "after": a} for b, a in [*path, *above]] for path in paths]
                yield pd.DataFrame({"tree": row.tree, "index": row.block * BLOCK_LEAVES + np.arange(row.count_), "path": steps})

    return blocks.withColumnRenamed("count", "count_").mapInPandas(walk, f"tree string, index long, path {_PATH}")


def lowest_blocks(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The blocks of the first tier, each with the ``path`` from its root to the very top.

    ``above`` gives the ``path`` of every tree's root.
    """
    known = None
    for tier in reversed(tiers):
        placed = tier.where("blocks = 1").join(above, "tree")
        if known is not None:
            placed = placed.unionByName(tier.where("blocks > 1").join(leaf_paths(known).withColumnRenamed("index", "block"), ["tree", "block"]))
        known = reliable_checkpoint(placed)
    return known


@dataclass
class Manifest:
    """Numbered leaves, the blocks above them with their paths, the root of each tree and that of all."""

    leaves: DataFrame
    blocks: DataFrame
    subroots: DataFrame
    root: str


def build_manifest(leaves: DataFrame) -> Manifest:
    """Build the trees over ``tree, doc_id, digest`` and any further columns.

    Leaves of one tree ascend by ``doc_id``, nulls first, and by digest where ids are
    repeated.  Trees ascend by name.  Without rows the root is an empty string.
    """
    placed = numbered(leaves, ["doc_id", "digest"])
    tiers = build_tiers(placed)
    subroots = reliable_checkpoint(tree_roots(tiers))
    top_leaves = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    top = build_tiers(top_leaves)
    root = tree_roots(top).first()
    nothing = F.array().cast(_PATH)
    over = leaf_paths(lowest_blocks(top, tree_roots(top).select("tree", nothing.alias("path"))))
    above = top_leaves.join(over, ["tree", "index"]).select(F.col("name").alias("tree"), "path")
    return Manifest(placed, lowest_blocks(tiers, above), subroots, root["digest"].hex() if root else "")


def fold_proofs(manifest: Manifest) -> DataFrame:
    """``doc_id, digest, tree, proof_sha256, folded_root`` of every leaf.

    The proof of a leaf is all that has to be known to compute the root from it:
    the siblings of every node on its way up.  ``folded_root`` starts from the column
    ``found``, the digest of the document as it is now.
    """

    def fold(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        own = next(block.itertuples(index=False))
        above = [(step["before"], step["after"]) for step in own.path]
        paths = paths_in_block(own.nodes, own.count_, own.height, rows["index"].to_numpy() % BLOCK_LEAVES)
        proofs, roots = [], []
        for found, path in zip(rows["found"], paths, strict=True):
            node = found.hex()
            path += above
            for before, after in path:
                node = digest_of([before, node, after])
            proofs.append(digest_of([x for step in path for x in step]))
            roots.append(node)
        return rows[["doc_id", "digest", "tree"]].assign(proof_sha256=proofs, folded_root=roots)

    kind = manifest.leaves.schema["doc_id"].dataType.simpleString()
    rows = manifest.leaves.select("tree", _block(), "index", "doc_id", "digest", "found").groupBy("tree", "block")
    blocks = manifest.blocks.withColumnRenamed("count", "count_").groupBy("tree", "block")
    return rows.cogroup(blocks).applyInPandas(fold, f"doc_id {kind}, digest binary, tree string, proof_sha256 string, folded_root string")


def verify_documents(df: DataFrame, received: str = "text") -> DataFrame:
    """Build the manifest of all documents and hold the received texts against it.

    ``df`` has the columns ``FIELDS`` and the text as received in the column
    ``received``.  Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root,
    verified`` for every row.  Null fields, repeated rows and repeated ids are leaves
    like others; documents without a language have a tree of their own.
    """
    fields = [F.col(c) for c in FIELDS]
    digests = df.select(
        F.coalesce(F.concat(F.lit("+"), "lang"), F.lit("")).alias("tree"),
        "doc_id",
        record_digest(fields).alias("digest"),
        record_digest([*fields[:-1], F.col(received)]).alias("found"),
    )
    manifest = build_manifest(reliable_checkpoint(digests))
    subroots = broadcast_if_small(manifest.subroots.withColumnRenamed("digest", "subroot"))
    return fold_proofs(manifest).join(subroots, "tree").select(
        "doc_id",
        F.lower(F.hex("digest")).alias("leaf"),
        F.lower(F.hex("subroot")).alias("subroot"),
        F.lit(manifest.root).alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == manifest.root).alias("verified"),
    )
