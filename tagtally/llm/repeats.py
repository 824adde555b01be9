"""Removal of repeated passages by a depth-limited radix sort of suffixes.

A suffix array would order the suffixes of all texts in full. To find strings of ``length`` bytes that
occur in more than one document, it is enough to order them through that many bytes; suffixes that are
equal so far are the repeats. The sort goes from the most significant digits on, and what stands alone
after a digit drops out of the next one.

Not every suffix takes part. Within any ``length`` bytes, the run of ``DIGIT`` bytes with the smallest
hash is the same wherever these bytes occur, so only the suffixes that start at such runs are sorted.
The strings that share one form a unit. The digits are

1. the run itself,
2. the whole unit, which settles the inside of a repeated passage at once,
3. single strings, for units at the edge of a passage, where only some of them repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.llm.common import may_match, settled
from tagtally.llm.shingles import BASE, INVERSE, mix, powers

#: Bytes of the first digit. Fewer take part in the sort with a shorter one, but more of them share it by chance.
DIGIT = 24

#: Bytes of text handled at a time; a longer text is handled alone. A place in them fits in PLACE_BITS.
SLICE_BYTES, PLACE_BITS = 1 << 20, np.uint64(32)

VALUES = mix(np.arange(1001, 1257))

#: Order of a document without an id: after all others.
LAST = (1 << 63) - 1


class Units:
    """The units of some texts: for each the text it is in, its number there, its first and last string.

    ``run`` hashes the first digit and ``content`` the whole unit. Places count from the start of the
    text. Texts shorter than ``length`` have no units.
    """

    def __init__(self, texts: list[bytes], length: int):
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts], np.int64)
        starts = np.cumsum(sizes) - sizes
        self.length, self.inverse = length, powers(INVERSE, len(data) + 1)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(VALUES[data] * powers(BASE, len(data) + 1)[:-1], dtype=np.uint64)])
        self.base = starts
        if len(data) < length:
            self.text = self.first = self.last = self.number = np.zeros(0, np.int64)
            self.run = self.content = np.zeros(0, np.uint64)
            return
        runs = mix(self._hash(np.arange(len(data) - DIGIT + 1), DIGIT))
        low = runs >> PLACE_BITS << PLACE_BITS | np.arange(len(runs), dtype=np.uint64)
        wide, span = length - DIGIT + 1, 1
        while span * 2 <= wide:
            low, span = np.minimum(low[:-span], low[span:]), span * 2
        if span < wide:
            low = np.minimum(low[:span - wide], low[wide - span:])
        inside = np.zeros(len(low) + 1, np.int64)
        long = sizes >= length
        np.add.at(inside, starts[long], 1)
        np.add.at(inside, starts[long] + sizes[long] - length + 1, -1)
        strings = np.flatnonzero(np.cumsum(inside[:-1]))
        place = (low[strings] & np.uint64((1 << 32) - 1)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else place
        first, last = strings[new], strings[np.concatenate([new[1:], [len(place)]]) - 1] if len(new) else strings[new]
        place = place[new]
        self.text = np.searchsorted(starts, first, "right") - 1
        self.number = np.arange(len(new)) - np.searchsorted(self.text, self.text)
        self.run = runs[place]
        shape = (place - first << 20 | last - first).astype(np.uint64)
        self.content = mix(self._hash(first, last - first + length) ^ mix(shape))
        self.first, self.last = first - starts[self.text], last - starts[self.text]

    def _hash(self, at: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return (self.sums[at + size] - self.sums[at]) * self.inverse[at]

    def strings(self, unit: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all strings of a unit."""
        places = np.arange(self.first[unit], self.last[unit] + 1)
        return places, mix(self._hash(places + self.base[self.text[unit]], self.length))


def slices(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """The rows of a batch in slices of about :data:`SLICE_BYTES`, with their encoded texts."""
    texts = [t.encode() for t in batch["text"]]
    ends = np.cumsum([len(t) for t in texts]) // SLICE_BYTES
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
        yield batch.iloc[part], [texts[k] for k in part]


def _shared_units(rows: DataFrame, length: int) -> DataFrame:
    """``run, content, doc, twin, unit`` of all units whose run occurs in more than one document."""
    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, texts in slices(batch):
                found = Units(texts, length)
                yield pd.DataFrame({
                    "run": found.run.view(np.int64), "doc": part["doc"].values[found.text], "twin": part["twin"].values[found.text],
                    "unit": found.number.astype(np.int32), "content": found.content.view(np.int64)})

    same = Window.partitionBy("run")
    found = rows.mapInPandas(units, "run long, doc long, twin long, unit int, content long")
    return settled(found.withColumn("low", F.min("doc").over(same)).withColumn("high", F.max("doc").over(same))
                   .where("low < high").drop("low", "high"), "shared-units")


def _sorted_units(shared: DataFrame) -> DataFrame:
    """Per document, its units that are ``whole`` repeats and those at an ``edge``, to be looked into.

    A unit repeats if a smaller document has its content. Of the others, the first of each content,
    those need a look whose run has more than one content.
    """
    contents = shared.groupBy("run", "content").agg(F.min("doc").alias("first"))
    several = contents.groupBy("run").agg((F.count(F.lit(1)) > 1).alias("several"))
    contents = settled(contents.join(several, "run"), "contents")
    units = shared.join(contents, ["run", "content"]).where(F.col("several") | (F.col("doc") > F.col("first")))
    whole = F.col("doc") > F.col("first")
    return settled(units.groupBy("doc", "twin").agg(
        F.collect_set(F.when(whole, F.col("unit"))).alias("whole"),
        F.collect_set(F.when(~whole, F.col("unit"))).alias("edge")), "sorted-units")


def _repeated_strings(rows: DataFrame, units: DataFrame, length: int) -> DataFrame:
    """Per document, the places of single strings in edge units that a smaller document has too."""
    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, texts in slices(batch):
                found = Units(texts, length)
                begin = np.searchsorted(found.text, np.arange(len(texts)))
                out = [(doc, twin, *found.strings(begin[k] + unit))
                       for k, (doc, twin, edge) in enumerate(zip(part["doc"], part["twin"], part["edge"])) for unit in edge]
                if out:
                    docs, twins, places, hashes = zip(*out)
                    sizes = [len(p) for p in places]
                    yield pd.DataFrame({
                        "string": np.concatenate(hashes).view(np.int64), "doc": np.repeat(np.array(docs, np.int64), sizes),
                        "twin": np.repeat(np.array(twins, np.int64), sizes), "place": np.concatenate(places)})

    edges = units.where(F.size("edge") > 0).select("doc", "twin", "edge")
    chosen = rows.where(may_match(edges, F.col("doc"))(F.col("doc"))).join(edges, ["doc", "twin"])
    found = chosen.mapInPandas(strings, "string long, doc long, twin long, place long")
    first = F.first("doc").over(Window.partitionBy("string").orderBy("doc"))
    return settled(found.withColumn("first", first).where("doc > first")
                   .groupBy("doc", "twin").agg(F.collect_set("place").alias("places")), "repeated-strings")


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts less the passages that a document with a smaller id has.

    A byte of the UTF-8 text goes if a string of ``length`` bytes covers it that also starts in a
    document with a smaller id, as both texts are in ``docs``. Returns ``<id_col>, n_bytes, n_removed,
    n_spans`` (removed runs), ``kept_sha256`` (of the remaining bytes) and ``kept``, the bytes.

    A null text is empty. Ids must be whole numbers; rows without one come last, all in one place. Rows
    that share an id, or have none, lose nothing to each other. An empty table gives an empty result.
    """
    if length < 2 * DIGIT:
        raise ValueError(f"length must be at least {2 * DIGIT}")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, texts in slices(batch):
                found = Units(texts, length)
                begin = np.searchsorted(found.text, np.arange(len(texts)))
                out = []
                for k, (doc, whole, places) in enumerate(zip(part["doc"], part["whole"], part["places"])):
                    inner = begin[k] + np.array(whole, np.int64)
                    edge = np.zeros(len(texts[k]) + 1, np.int64)
                    np.add.at(edge, np.concatenate([found.first[inner], places]).astype(np.int64), 1)
                    np.add.at(edge, np.concatenate([found.last[inner], places]).astype(np.int64) + length, -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    kept = np.frombuffer(texts[k], np.uint8)[~gone].tobytes()
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                    out.append((doc, len(gone), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
                yield pd.DataFrame(out, columns=["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    # Where an id may repeat, a hash of the text tells its rows apart.
    order, text = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)), F.coalesce(text_col, F.lit(""))
    repeated = may_match(docs, order, times=2)(order)
    rows = docs.select(order.alias("doc"), F.when(repeated, F.xxhash64(text)).otherwise(0).alias("twin"), text.alias("text"))
    units = _sorted_units(_shared_units(rows, length))
    strings = _repeated_strings(rows, units, length)
    none = F.array().cast("array<int>")
    parts = settled(units.where(F.size("whole") > 0).select("doc", "twin", "whole").join(strings, ["doc", "twin"], "full").select(
        "doc", "twin", F.coalesce("whole", none).alias("whole"),
        F.coalesce("places", none.cast("array<long>")).alias("places")), "repeats")

    touched = may_match(parts, F.col("doc"))(F.col("doc"))
    joined = rows.where(touched).join(parts, ["doc", "twin"], "left")
    changed = joined.where("whole is not null").mapInPandas(
        remove, "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    zero = F.lit(0).cast("long")
    same = rows.where(~touched).select("doc", "text").unionByName(joined.where("whole is null").select("doc", "text")).select(
        "doc", F.octet_length("text").cast("long").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"), F.encode("text", "UTF-8").alias("kept"))
    return changed.union(same).withColumn("doc", F.when(F.col("doc") != LAST, F.col("doc"))).withColumnRenamed("doc", id_col)
