"""Removal of repeated word sequences by recompression.

Recompression rewrites all texts at once, in rounds. First every run of one word gets a name, then in each
round certain pairs of neighbours do: every symbol is a left or a right one, and a left one joins a right
one behind it. Names and sides are hashes of what they stand for, so all tasks give equal words equal names
without asking each other. Equal passages therefore become equal symbols inside and differ only near their
ends, where a symbol's shape depends on words outside of the passage.

How far a symbol depends on the words around it is kept with it. In every window of ``length`` words, the
first symbol of the highest round that depends on nothing outside stands for the window, and equal windows
have the same one. Neighbouring windows with one symbol form a unit. Texts can only share a window if they
share its symbol. Of the units under a shared symbol, equal ones are whole repeats; where they differ, their
windows are compared one by one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import may_match, settled, with_group_facts
from tagtally.llm.repeats import LAST, slices
from tagtally.llm.shingles import BASE, INVERSE, WHITE, mix, powers

#: Value of each byte in the hash of a word; white space has none.
VALUES = np.where(WHITE, np.uint64(0), mix(np.arange(5001, 5257)))

#: Bytes hashed at a time, within a long text too.
BLOCK_BYTES = 1 << 18
POWERS, INVERSES = powers(BASE, BLOCK_BYTES), powers(INVERSE, BLOCK_BYTES)

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _power(base: np.uint64, exponent: int) -> np.uint64:
    return np.uint64(pow(int(base), exponent, 1 << 64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of words of each text."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    white = WHITE[data]
    starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]]))
    sums = np.zeros(len(starts) + 1, np.uint64)
    blocks = range(0, len(data), BLOCK_BYTES)
    for begin in blocks:
        block = data[begin:begin + BLOCK_BYTES]
        low, high = np.searchsorted(starts, [begin + 1, begin + len(block)])
        parts = np.add.reduceat(VALUES[block] * POWERS[:len(block)], np.concatenate([[0], starts[low:high] - begin]))
        # The first part belongs to a word that began before, or is white space ahead of the first word.
        sums[np.arange(low - 1, high)] += parts * _power(BASE, begin)
    shifts = np.array([_power(INVERSE, begin) for begin in blocks], np.uint64)
    hashes = mix(sums[:-1] * INVERSES[starts % BLOCK_BYTES] * shifts[starts // BLOCK_BYTES])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


class Symbols:
    """One round's symbols of some texts: names, and the first and last word (exclusive) each depends on.

    A wall stands before, between and after the texts. It joins nothing, and what depends on it lies at
    the end of a text and in no window.
    """

    def __init__(self, name: np.ndarray, low: np.ndarray, high: np.ndarray, wall: np.ndarray):
        self.name, self.low, self.high, self.wall = name, low, high, wall

    def runs(self) -> Symbols:
        """Every run of one symbol under one name. Each symbol has looked at both of its neighbours."""
        first = np.flatnonzero(np.concatenate([[True], (self.name[1:] != self.name[:-1]) | self.wall[1:]]))
        size = np.diff(first, append=len(self.name))
        name = self.name[first]
        return Symbols(np.where(size > 1, mix(name * BASE + size.astype(np.uint64)), name), self.low[np.maximum(first - 1, 0)],
                       self.high[np.minimum(first + size, len(self.name) - 1)], self.wall[first])

    def pairs(self, turn: int) -> Symbols:
        """Left symbols joined with right ones behind them; each other symbol has looked to its open side."""
        left = mix(self.name + np.uint64(turn + 1)) >> np.uint64(17) & np.uint64(1) == 1
        joins = np.append(left[:-1] & ~left[1:] & ~self.wall[:-1] & ~self.wall[1:], False)
        joined = np.concatenate([[False], joins[:-1]])
        after = np.minimum(np.arange(1, len(left) + 1), len(left) - 1)
        low = np.where(left, self.low, self.low[np.maximum(np.arange(-1, len(left) - 1), 0)])
        high = np.where(left, self.high[after], self.high)
        name = np.where(joins, mix(self.name * np.uint64(3) ^ mix(self.name[after])), self.name)
        return Symbols(name[~joined], low[~joined], high[~joined], self.wall[~joined])


class Windows:
    """The units of all windows of ``length`` words in some texts.

    For each: the ``text`` it is in, the place of its ``first`` window there, how many ``more`` follow,
    the ``symbol`` that stands for them and the hash of their ``content``.
    """

    def __init__(self, texts: list[bytes], length: int):
        hashes, self.counts = word_hashes(texts)
        self.length = length
        text = np.repeat(np.arange(len(texts)), self.counts)
        self.name = np.zeros(len(hashes) + len(texts) + 1, np.uint64)
        self.name[np.arange(1, len(hashes) + 1) + text] = hashes
        self.begin = np.cumsum(self.counts + 1) - self.counts
        wall = np.ones(len(self.name), bool)
        wall[np.arange(1, len(hashes) + 1) + text] = False
        self.inverse = powers(INVERSE, len(self.name))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(self.name * powers(BASE, len(self.name)), dtype=np.uint64)])
        self._find_units(wall)

    def _find_units(self, wall: np.ndarray) -> None:
        places = np.arange(len(self.name), dtype=np.int32)
        turns = [Symbols(self.name, places, places + 1, wall)]
        if self.length >= 8:
            turns.append(turns[0].runs())
            # A round shortens the texts by a quarter; symbols of a fifth of a window still fit well inside.
            for turn in range(round(math.log(self.length / 5, 4 / 3))):
                turns.append(turns[-1].pairs(turn))
        sizes = np.maximum(self.counts - self.length + 1, 0)
        window = np.arange(sizes.sum()) + np.repeat(self.begin - (np.cumsum(sizes) - sizes), sizes)
        anchor, symbol = np.full(len(window), -1), np.zeros(len(window), np.uint64)
        open_, before = np.arange(len(window)), 0
        for turn in reversed(range(len(turns))):
            found = turns[turn]
            at = np.minimum(np.searchsorted(found.low, window[open_]), len(found.low) - 1)
            inside = (found.low[at] >= window[open_]) & (found.high[at] <= window[open_] + self.length)
            anchor[open_[inside]] = at[inside] + before
            symbol[open_[inside]] = mix(found.name[at[inside]] + np.uint64(turn))
            open_, before = open_[~inside], before + len(found.name)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(window) != 1)])[:len(window)])
        first = window[new]
        self.text = np.searchsorted(self.begin, first, "right") - 1
        self.first, self.more = first - self.begin[self.text], np.diff(new, append=len(window)) - 1
        self.symbol = symbol[new]
        self.content = mix(self.hashes(first, self.length + self.more) + self.more.astype(np.uint64))

    def hashes(self, place: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return (self.sums[place + size] - self.sums[place]) * self.inverse[place]


def _units(rows: DataFrame, length: int) -> DataFrame:
    """The units of all texts: ``symbol, content, doc, twin, first, more``."""
    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, texts in slices(batch):
                found = Windows(texts, length)
                yield pd.DataFrame({
                    "symbol": found.symbol.view(np.int64), "content": found.content.view(np.int64),
                    "doc": part["doc"].values[found.text], "twin": part["twin"].values[found.text],
                    "first": found.first.astype(np.int32), "more": found.more.astype(np.int32)})
    return settled(rows.mapInPandas(units, "symbol long, content long, doc long, twin long, first int, more int"), "units")


def _single_windows(rows: DataFrame, units: DataFrame, length: int) -> DataFrame:
    """``doc, twin, first, stop`` of the windows in ``units`` that a smaller document has in one of its own."""
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, texts in slices(batch):
                hashes, counts = word_hashes(texts)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers(BASE, len(hashes) + 1)[:-1], dtype=np.uint64)])
                inverse = powers(INVERSE, len(hashes) + 1)
                for doc, twin, own, begin in zip(part["doc"], part["twin"], part["units"], np.cumsum(counts) - counts):
                    first = np.unique(np.concatenate([np.arange(u["first"], u["first"] + u["more"] + 1) for u in own]))
                    at = first + begin
                    yield pd.DataFrame({"window": mix((sums[at + length] - sums[at]) * inverse[at]).view(np.int64), "doc": doc,
                                        "twin": twin, "first": first.astype(np.int32)})

    chosen = units.groupBy("doc", "twin").agg(F.collect_list(F.struct("first", "more")).alias("units"))
    texts = rows.where(may_match(units, F.col("doc"))(F.col("doc"))).join(chosen, ["doc", "twin"])
    found = settled(texts.mapInPandas(windows, "window long, doc long, twin long, first int"), "windows")
    return with_group_facts(found, ["window"], "doc", earliest=F.min("doc")).where("doc > earliest").select(
        "doc", "twin", "first", (F.col("first") + length).alias("stop"))


def remove_repeated_words(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts less the word sequences that a document with a smaller id has.

    Words are separated by ASCII white space and compared as they are. A word goes if a window of ``length``
    words covers it that also starts in a document with a smaller id, as both texts are in ``docs``. Returns
    ``<id_col>, n_words, n_removed, kept_sha256`` and ``kept``, the remaining words joined by single spaces.

    A null text has no words. Ids must be whole numbers; rows without one come last, all in one place. Rows
    that share an id, or have none, lose nothing to each other. An empty table gives an empty result.
    """
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, spans in zip(batch["doc"], batch["text"], batch["spans"]):
                words = text.encode().split()
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, [s["first"] for s in spans], 1)
                np.add.at(edges, [s["stop"] for s in spans], -1)
                stays = np.cumsum(edges[:-1]) == 0
                kept = b" ".join(words[k] for k in np.flatnonzero(stays))
                out.append((doc, len(words), int(len(words) - stays.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
            yield pd.DataFrame(out, columns=["doc", "n_words", "n_removed", "kept_sha256", "kept"])

    # Where an id may repeat, a hash of the text tells its rows apart.
    order, text = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)), F.coalesce(text_col, F.lit(""))
    repeated = may_match(docs, order, times=2)(order)
    rows = docs.select(order.alias("doc"), F.when(repeated, F.xxhash64(text)).otherwise(0).alias("twin"), text.alias("text"))

    shared = settled(with_group_facts(
        _units(rows, length), ["symbol"], "doc", low=F.min("doc"), high=F.max("doc"),
        several=F.min("content") != F.max("content")).where("low < high").drop("low", "high"), "shared-symbols")
    graded = settled(with_group_facts(shared, ["symbol", "content"], "doc", earliest=F.min("doc"))
                     .select("doc", "twin", "first", "more", "several", (F.col("doc") > F.col("earliest")).alias("whole")), "graded")
    whole = graded.where("whole").select("doc", "twin", "first", (F.col("first") + F.col("more") + length).alias("stop"))
    single = _single_windows(rows, graded.where("several and not whole"), length)
    spans = settled(whole.union(single).groupBy("doc", "twin").agg(F.collect_list(F.struct("first", "stop")).alias("spans")), "spans")

    touched = may_match(spans, F.col("doc"))(F.col("doc"))
    joined = rows.where(touched).join(spans, ["doc", "twin"], "left")
    changed = joined.where("spans is not null").mapInPandas(
        remove, "doc long, n_words long, n_removed long, kept_sha256 string, kept string")
    words = F.filter(F.split("text", WHITE_SPACE, -1), lambda w: w != "")
    same = (rows.where(~touched).select("doc", "text").unionByName(joined.where("spans is null").select("doc", "text"))
            .select("doc", words.alias("words")).withColumn("kept", F.array_join("words", " ")).select(
                "doc", F.size("words").cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
                F.sha2("kept", 256).alias("kept_sha256"), "kept"))
    return changed.union(same).withColumn("doc", F.when(F.col("doc") != LAST, F.col("doc"))).withColumnRenamed("doc", id_col)
