"""A Merkle manifest of a dataset: one root that stands for all rows, and a check of each row against it.

Every row is a leaf. The leaves of a source, in the order of their ids, form a tree in which every
``WIDTH`` nodes in a row have one parent; the roots of all sources form another tree up to the root of
the dataset.

The trees are built in aligned blocks of a few levels, each by one task, and the roots of
these blocks are the leaves of the next ones. Within a block the tree is persistent: a changed leaf gives
a version of its own, which copies only the nodes above the leaf and shares all others. The version goes
on above its block, along the siblings that all leaves of the block have in common.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.joins import maybe_broadcast
from tagtally.llm.common import parts_for, settled

#: Nodes below one parent.
WIDTH = 3

PART_BYTES = 1 << 25
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE_SCHEMA = "tree long, place long, digest string, size long"
PATH_SCHEMA = NODE_SCHEMA + ", left array<string>, right array<string>, root string, subroot string"


def leaf(fields: Iterable[str | Column]) -> Column:
    """The digest of a row: each value after its length in bytes, or ``-`` where it is null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def digest_of(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


class Node:
    """A node that never changes: its digest and the nodes below it."""

    __slots__ = ("digest", "below")

    def __init__(self, digest: str, below: tuple[Node, ...] = ()):
        self.digest, self.below = digest, below

    @classmethod
    def over(cls, below: tuple[Node, ...]) -> Node:
        return cls(digest_of(n.digest for n in below), below)

    @classmethod
    def tree(cls, digests: Iterable[str], levels: int) -> Node:
        """The root over up to ``WIDTH ** levels`` leaves."""
        nodes = [cls(d) for d in digests]
        for _ in range(levels):
            nodes = [cls.over(run) for run in (tuple(nodes[k:k + WIDTH]) for k in range(0, len(nodes), WIDTH))]
        root, = nodes
        return root

    def version(self, place: int, levels: int, digest: str) -> Node:
        """This tree with another leaf at ``place``: new nodes on the way to it, the same ones elsewhere."""
        if not levels:
            return Node(digest)
        at, rest = divmod(place, WIDTH ** (levels - 1))
        return Node.over((*self.below[:at], self.below[at].version(rest, levels - 1, digest), *self.below[at + 1:]))

    def siblings(self, place: int, levels: int) -> tuple[list[str], list[str]]:
        """What stands left and right of the way from the leaf at ``place`` up, level by level."""
        left, right, node = [], [], self
        for level in reversed(range(levels)):
            at, place = divmod(place, WIDTH ** level)
            left.append("".join(n.digest for n in node.below[:at]))
            right.append("".join(n.digest for n in node.below[at + 1:]))
            node = node.below[at]
        return left[::-1], right[::-1]


def fold(digest: str, left: Sequence[str], right: Sequence[str]) -> str:
    """The root that a node leads to, given its siblings on every level."""
    for before, after in zip(left, right):
        digest = digest_of((before, digest, after))
    return digest


def _levels(size: int, stage: int, height: int) -> int:
    """Levels that a tree of ``size`` leaves has in the blocks of a stage, which are ``height`` levels high."""
    depth = 0
    while WIDTH ** depth < size:
        depth += 1
    return min(max(depth - stage * height, 0), height)


def _block(height: int) -> Column:
    return F.expr(f"place div {WIDTH ** height}").alias("block")


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number``, their place from 0 in the given order; nulls come first.

    The rows are sorted in ranges. Those of a range are counted on from the rows of all ranges before it.
    """
    low = (1 << 33) - 1
    ranged = settled(rows.repartitionByRange(parts_for(rows, PART_BYTES), *order).sortWithinPartitions(*order)
                     .withColumn("number", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("number", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(part.alias("part")).count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    return (ranged.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("number", F.col("earlier") + F.col("number").bitwiseAND(F.lit(low))).drop("part", "earlier"))


def _built(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes at the bottom of each stage of blocks, from the leaves (``tree, place, digest, size``) to the roots."""
    def top(stage: int):
        def build(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
            size = int(block["size"].iloc[0])
            root = Node.tree(block.sort_values("place")["digest"], _levels(size, stage, height))
            return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "digest": [root.digest], "size": [size]})
        return build

    largest, stages = nodes.agg(F.max("size")).first()[0] or 0, [nodes]
    while _levels(largest, len(stages) - 1, height):
        stage = len(stages) - 1
        stages.append(settled(stages[-1].groupBy("tree", _block(height)).applyInPandas(top(stage), NODE_SCHEMA), "nodes"))
    return stages


def _paths(stages: list[DataFrame], above: DataFrame, height: int, lowest: int = 0) -> DataFrame:
    """``above``, the siblings on the way up from the roots, continued down to the nodes of the ``lowest`` stage."""
    def down(stage: int):
        def continued(key: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
            block, over = block.sort_values("place", ignore_index=True), above.iloc[0]
            levels = _levels(int(block["size"].iloc[0]), stage, height)
            tree = Node.tree(block["digest"], levels)
            ways = [tree.siblings(k, levels) for k in range(len(block))]
            return block.assign(left=[[*left, *over["left"]] for left, _ in ways],
                                right=[[*right, *over["right"]] for _, right in ways],
                                root=over["root"], subroot=over["subroot"])
        return continued

    for stage in reversed(range(lowest, len(stages) - 1)):
        above = settled(stages[stage].groupBy("tree", _block(height)).cogroup(above.groupBy("tree", "place")).applyInPandas(
            down(stage), PATH_SCHEMA), "paths")
    return above


def _check(block: pd.DataFrame, above: pd.DataFrame, height: int) -> pd.DataFrame:
    """The result of :func:`verify_rows` for a block of leaves, given the way up from the block's root."""
    block, over = block.sort_values("place", ignore_index=True), above.iloc[0]
    levels = _levels(int(block["size"].iloc[0]), 0, height)
    tree, proofs, roots = Node.tree(block["digest"], levels), [], []
    for place, (digest, found) in enumerate(zip(block["digest"], block["found"])):
        left, right = tree.siblings(place, levels)
        proofs.append(digest_of(d for pair in zip([*left, *over["left"]], [*right, *over["right"]]) for d in pair))
        version = tree if found == digest else tree.version(place, levels, found)
        roots.append(fold(version.digest, over["left"], over["right"]))
    return pd.DataFrame({"id": block["id"], "leaf": block["digest"], "subroot": over["subroot"], "root": over["root"],
                         "proof_sha256": proofs, "folded_root": roots, "verified": [r == over["root"] for r in roots]})


def verify_rows(docs: DataFrame, found: dict[str, str] | None = None, fields: Sequence[str] = FIELDS,
                id_col: str = "doc_id", source_col: str = "source", height: int = 7) -> DataFrame:
    """The manifest of ``docs``, and whether the values found now still lead to its root.

    ``found`` names, for each field that may have changed, the column with the value found now. Returns
    ``<id_col>, leaf, subroot`` (of the source), ``root`` (of the dataset), ``proof_sha256`` (of the
    siblings on the way from the leaf to the root), ``folded_root`` (where the values found now lead to
    along these siblings) and ``verified``, whether that is the root.

    Leaves ascend by id within a source, sources by their UTF-8 bytes; a null comes first. Rows that
    repeat an id are ordered by their digest, and each is a leaf. An empty table gives an empty result.
    One task builds ``height`` levels of a tree at a time, so at most ``WIDTH ** height`` rows meet there.
    """
    changed = [(found or {}).get(c, c) for c in fields]
    leaves = settled(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                 leaf(fields).alias("digest"), leaf(changed).alias("found")), "leaves")
    leaves = _numbered(leaves, "source", "id", "digest")
    sources = settled(leaves.groupBy("source").agg(F.min("number").alias("start"), F.count(F.lit(1)).alias("size")), "sources")
    sources = _numbered(sources, "source").withColumnRenamed("number", "tree")
    rows = leaves.join(maybe_broadcast(sources.withColumnRenamed("source", "own")), F.col("source").eqNullSafe(F.col("own")))
    rows = settled(rows.select("tree", (F.col("number") - F.col("start")).alias("place"), "digest", "size", "id", "found"), "rows")

    trees = _built(rows.drop("id", "found"), height)
    zero, none = F.lit(0).cast("long"), F.array().cast("array<string>")
    crown = _built(trees[-1].select(zero.alias("tree"), F.col("tree").alias("place"), "digest",
                                    F.lit(sources.count()).cast("long").alias("size")), height)
    ways = _paths(crown, crown[-1].select("*", none.alias("left"), none.alias("right"), F.col("digest").alias("root"),
                                          F.lit(None).cast("string").alias("subroot")), height)
    # A leaf of the upper tree is the root of a source: the way up from there is the end of the way from its leaves.
    ways = ways.select(F.col("place").alias("tree"), zero.alias("place"), "digest", "size", "left", "right", "root",
                       F.col("digest").alias("subroot"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.groupBy("tree", _block(height)).cogroup(_paths(trees, ways, height, lowest=1).groupBy("tree", "place")).applyInPandas(
        lambda block, above: _check(block, above, height), f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
                "verified boolean").withColumnRenamed("id", id_col)
