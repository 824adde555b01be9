"""Exact Jaccard join of documents over their word shingles, by a size-aware heavy-light scheme.

Two sets can only reach the threshold if they share most of their elements. How that is turned into
keys to meet under depends on their size:

* Small sets list their subsets. Two sets that link share a subset of a size that follows from their
  own sizes, so enumerating the subsets of that size finds every link.
* Large sets have too many subsets. They are met through inverted lists, which hold the sets that have a
  shingle. A set leaves its longest lists, those of the most common shingles, as far as it is sure to share
  another one with every linked set. A passage that thousands of documents quote thus joins none of them,
  unless it makes up much of their texts. Nor do versions of one text meet that have too many words of
  their own to link.

The size at which one way gives over to the other is where the cost for the whole corpus is smallest.
Sets near it use both, to meet sets on the other side.

A list of k sets is not expanded into all pairs. Each set is first compared with a few of its list,
which joins groups of near copies. Only sets that share a list but no group yet are compared one by
one; with that, no link between groups is missed. Sketches of the sets rule most of these pairs out
where the list is joined with itself, before they become rows: each element flips one bit of a sketch,
so two sets differ in at least as many elements as their sketches do in bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.llm.common import ROW, may_match, row_key, settled, with_group_facts
from tagtally.llm.graph import components
from tagtally.llm.shingles import Shingler, mix

#: The largest set that may list its subsets.
MOST_SMALL = 40

#: What a list costs, in keys of subsets. Other sets that have a common shingle are scanned for nothing; a subset
#: is nearly the whole set.
LIST_COST = 4

#: The columns of a set's sketch, 64 bits each.
SKETCH = [f"bits{k}" for k in range(16)]

#: Sets of each list that all others are compared with first.
LEADERS = 8

SUBSET, WHOLE = (np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xE7037ED1A0B428DB))


class Links:
    """What a threshold of ``part / whole`` means for sets of given sizes, and the keys that follow.

    ``small`` is the largest size that uses subsets.
    """

    def __init__(self, part: int, whole: int, small: int = 0):
        self.part, self.whole, self.small = part, whole, small

    def partners(self, size: int) -> range:
        """Sizes of the sets that a set of ``size`` can link with."""
        return range(-(-size * self.part // self.whole), size * self.whole // self.part + 1)

    def left_out(self, size: int) -> set[int]:
        """How many elements to leave out of a small set for the subsets it shares with partners."""
        def common(other: int) -> int:
            return -(-self.part * (size + other) // (self.part + self.whole))
        shared = {common(other) for other in self.partners(size) if other <= self.small and other != size}
        return {size - n for n in shared | ({common(size)} - {size})}

    def subsets(self, size: int) -> int:
        return sum(comb(size, n) for n in self.left_out(size))

    def left(self, size: int) -> int:
        """How many lists, the longest ones, a set may leave and still meet every linked set in another.

        Its smallest partner shares all of its own shingles with it; larger ones share more.
        """
        return self.partners(size)[0] - 1

    def uses_lists(self, size: int) -> bool:
        return self.partners(size)[-1] > self.small

    def cost(self, size: int) -> int:
        few = self.subsets(size) if size <= self.small else 0
        return few + (LIST_COST * size if self.uses_lists(size) else 0)


def cheapest_boundary(part: int, whole: int, sizes: dict[int, int]) -> int:
    """The largest size to list subsets for: the one that costs least, given the number of sets by size."""
    def cost(small: int) -> int:
        links = Links(part, whole, small)
        return sum(n * links.cost(size) for size, n in sizes.items())
    return min(range(MOST_SMALL + 1), key=cost)


@lru_cache(maxsize=256)
def _omissions(size: int, left_out: int) -> np.ndarray:
    return np.array(list(combinations(range(size), left_out)), np.int64).reshape(comb(size, left_out), left_out)


def _subset_keys(elements: np.ndarray, links: Links) -> np.ndarray:
    values = mix(elements ^ SUBSET)
    total = values.sum(dtype=np.uint64)
    return np.concatenate([
        mix(total - values[_omissions(len(values), n)].sum(axis=1, dtype=np.uint64) ^ mix(np.array([len(values) - n])))
        for n in links.left_out(len(values))])


def set_key(elements: np.ndarray) -> int:
    """A number that stands for the whole set."""
    return int(mix(np.array([mix(elements ^ WHOLE).sum(dtype=np.uint64) + np.uint64(len(elements))])).view(np.int64)[0])


def _measure(rows: DataFrame, words: int) -> DataFrame:
    """``id, row, n_shingles, node``: the size of each text's set and a key that equal sets share."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            found = [(len(s), set_key(s) if len(s) else None) for s in shingler(batch["text"])]
            yield pd.DataFrame({"id": batch["id"], "row": batch["row"], "n_shingles": [n for n, _ in found],
                                "node": pd.array([k for _, k in found], "Int64")})

    kind = rows.schema["id"].dataType.simpleString()
    return settled(rows.mapInPandas(measure, f"id {kind}, row long, n_shingles long, node long"), "shingle-sets")


def _lists(rows: DataFrame, words: int, links: Links) -> DataFrame:
    """``key, node, leaders``: the sets that share a key with another one, and those to compare them with first."""
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)

        def out(sets: list[np.ndarray]) -> pd.DataFrame:
            found = []
            for elements in sets:
                size, node = len(elements), set_key(elements)
                if size <= links.small and links.subsets(size):
                    found.append((_subset_keys(elements, links), node, 0))
                if links.uses_lists(size):
                    found.append((elements, node, links.left(size)))
            sizes = [len(k) for k, *_ in found]
            return pd.DataFrame({"key": np.concatenate([np.zeros(0, np.uint64), *(k for k, *_ in found)]).view(np.int64),
                                 "node": np.repeat(np.array([n for _, n, _ in found], np.int64), sizes),
                                 "left": np.repeat(np.array([n for *_, n in found], np.int32), sizes)})

        part, size = [], 0
        for batch in batches:
            for elements in shingler(batch["text"]):
                if len(elements):
                    part.append(elements)
                    size += len(elements)
                if size > 1 << 18:
                    yield out(part)
                    part, size = [], 0
        if part:
            yield out(part)

    in_list = Window.partitionBy("key")
    ends = {"low": F.min("node").over(in_list), "high": F.max("node").over(in_list)}
    listed = rows.select("text").mapInPandas(keys, "key long, node long, left int").withColumns(
        {**ends, "length": F.count(F.lit(1)).over(in_list)})
    listed = settled(listed.where("low < high").select("key", "node", "left", "length"), "shared-lists")
    # Both sets of a link rank the lists alike, so the shortest one that they share stays in both.
    longest = Window.partitionBy("node", "left").orderBy(F.desc("length"), "key")
    share = F.count(F.lit(1)).over(Window.partitionBy("node", "left")) / F.greatest("left", F.lit(1))
    kept = listed.withColumns({"rank": F.row_number().over(longest), "share": share}).where(F.col("rank") > F.col("left"))
    # Where a text has many versions, those with few words of their own link with most others, so they lead more often.
    turns = [F.shiftrightunsigned(F.xxhash64(F.lit(turn), "node"), 1) / F.pow("share", F.lit(16)) for turn in range(LEADERS)]
    kept = kept.select("key", "node", "share").distinct().withColumns({
        "leaders": F.array(*[F.min(F.struct(turn, "node")).over(in_list)["node"] for turn in turns]),
        "several": F.min("node").over(in_list) < F.max("node").over(in_list)})
    return settled(kept.where("several").drop("several", "share"), "shingle-lists")


def _sets(rows: DataFrame, measured: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node, elements``, their number ``n`` and the sketch of the given nodes, read from one text each."""
    def elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            sets = list(shingler(batch["text"]))
            flips = [np.bincount((s % np.uint64(64 * len(SKETCH))).astype(np.int64), minlength=64 * len(SKETCH)) & 1 for s in sets]
            bits = np.packbits(np.array(flips, np.uint8).reshape(len(sets), -1), axis=1).view(np.int64)
            yield pd.DataFrame({"node": batch["node"], "elements": [s.view(np.int64) for s in sets], "n": [len(s) for s in sets],
                                **{name: bits[:, k] for k, name in enumerate(SKETCH)}})

    texts = settled(measured.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("row").alias("row")), "set-texts")
    chosen = rows.where(may_match(texts, F.col("row"))(F.col("row"))).join(texts, "row")
    return settled(chosen.select("node", "text").mapInPandas(
        elements, f"node long, elements array<long>, n long, {' long, '.join(SKETCH)} long"), "sets")


def _sketches(sets: DataFrame, name: str) -> DataFrame:
    """The sketches and sizes of ``sets``, with all columns named after ``name``."""
    return sets.select(F.col("node").alias(name), F.col("n").alias(f"{name}_n"), *(F.col(b).alias(f"{name}_{b}") for b in SKETCH))


def _may_link(links: Links) -> Column:
    """Whether the sketches of ``a`` and ``b`` leave it open that the sets reach the threshold."""
    differ = sum((F.bit_count(F.col(f"a_{b}").bitwiseXOR(F.col(f"b_{b}"))) for b in SKETCH), F.lit(0))
    return differ * (links.part + links.whole) <= (F.col("a_n") + F.col("b_n")) * (links.whole - links.part)


def _linked(pairs: DataFrame, sets: DataFrame, links: Links) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets reach the threshold."""
    first = sets.select(F.col("node").alias("a"), F.col("elements").alias("x"))
    second = sets.select(F.col("node").alias("b"), F.col("elements").alias("y"))
    pairs = (pairs.join(_sketches(sets, "a"), "a").join(_sketches(sets, "b"), "b")
             .where(_may_link(links)).select("a", "b"))
    common = F.size(F.array_intersect("x", "y"))
    total = F.size("x") + F.size("y")
    return settled(pairs.join(first, "a").join(second, "b").where(
        common.cast("long") * (links.part + links.whole) >= total.cast("long") * links.part).select("a", "b"), "links")


def _between_groups(lists: DataFrame, groups: DataFrame, sets: DataFrame, links: Links) -> DataFrame:
    """Pairs of sets that share a list but no group and may link by their sketches."""
    named = lists.select("key", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # A passage makes many lists of the same sets; one of them is enough.
    open_ = (named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"),
                                      F.bit_xor(F.xxhash64("node")).alias("members"))
             .where("low < high").groupBy("members", "n").agg(F.min("key").alias("key")))
    named = settled(named.join(open_.select("key"), "key"), "open-lists")
    one = named.select("key", F.col("node").alias("a"), "component").join(_sketches(sets, "a"), "a")
    other = named.select("key", F.col("node").alias("b"), F.col("component").alias("other")).join(_sketches(sets, "b"), "b")
    apart = (F.col("a") < F.col("b")) & (F.col("component") != F.col("other")) & _may_link(links)
    return settled(one.join(other, (one["key"] == other["key"]) & apart).select("a", "b").distinct(), "pairs")


def _grouped(docs: DataFrame, words: int, threshold: tuple[int, int], id_col: str, text_col: str) -> DataFrame:
    """``id, row, n_shingles``, the ``component_id`` of :func:`near_copies` and the group's first ``keeper`` row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), text.alias("text"))
    measured = _measure(rows, words)
    sizes = {r["n_shingles"]: r["count"] for r in
             measured.where(F.col("n_shingles").between(1, 2 * MOST_SMALL)).groupBy("n_shingles").count().collect()}
    links = Links(*threshold, cheapest_boundary(*threshold, sizes))

    # Equal sets have equal keys: one text of each is enough.
    chosen = settled(measured.where("node is not null").groupBy("node").agg(F.min("row").alias("row")), "distinct-sets")
    lists = _lists(rows.where(may_match(chosen, F.col("row"))(F.col("row"))), words, links)
    sets = _sets(rows, measured, lists.select("node").distinct(), words)
    pairs = settled(lists.select("node", F.explode("leaders").alias("leader")).where("node != leader").select(
        F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct(), "pairs")
    found = _linked(pairs, sets, links)
    rest = _linked(_between_groups(lists, components(found), sets, links), sets, links)
    groups = components(found.union(rest))

    named = measured.where("node is not null").join(groups, "node", "left").select(
        "id", "row", "n_shingles", F.coalesce("component", "node").alias("component"))
    named = with_group_facts(named, ["component"], "row", first=F.min(F.struct(F.col("id").isNull(), "id", "row")))
    alone = measured.where("node is null").select("id", "row", "n_shingles", F.col("id").alias("component_id"), F.col("row").alias("keeper"))
    return named.select("id", "row", "n_shingles", F.col("first.id").alias("component_id"), F.col("first.row").alias("keeper")).union(alone)


def near_copies(docs: DataFrame, words: int = 5, threshold: tuple[int, int] = (80, 100),
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their shingles of ``words`` words.

    Two documents link when their similarity is at least ``threshold``, a fraction of whole numbers.
    Returns one row per document: ``<id_col>, n_shingles`` (distinct) and ``component_id``, the
    smallest id that can be reached by links, the document's own included.

    A text with fewer words is one shingle as a whole. A null text, or one without words, has none
    and links with nothing, and so does a row without an id among others: it is grouped, but never
    names a group that has an id. Rows that repeat an id are compared one by one. An empty table
    gives an empty result.
    """
    return _grouped(docs, words, threshold, id_col, text_col).select("id", "n_shingles", "component_id").withColumnRenamed("id", id_col)


def drop_near_copies(docs: DataFrame, words: int = 5, threshold: tuple[int, int] = (80, 100),
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of :func:`near_copies`: the one with the smallest id.

    Rows are dropped one by one: another text under the same id stays, and of rows that repeat both id and
    text one does. A row without an id stays only if its group has none with an id. Texts without words all
    stay, except for such repeats.
    """
    grouped = settled(_grouped(docs, words, threshold, id_col, text_col), "near-copies")
    row = row_key(id_col, text_col)
    copies = grouped.where("row != keeper").select(F.col("row").alias(ROW))
    repeats = grouped.groupBy("row").count().where("count > 1")
    gone, repeated = may_match(copies, F.col(ROW)), may_match(repeats, F.col("row"))
    rows = docs.withColumn(ROW, row)
    rows = rows.where(~gone(F.col(ROW))).union(rows.where(gone(F.col(ROW))).join(copies, ROW, "left_anti").select(*rows.columns))
    once = rows.where(repeated(F.col(ROW))).dropDuplicates([ROW])
    return rows.where(~repeated(F.col(ROW))).union(once).select(*docs.columns)
