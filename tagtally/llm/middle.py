"""Fill-in-middle: texts cut in three and put into an order that a model learns to fill gaps from.

Where a text is cut follows from its id alone, so every run gives the same result. The texts of a batch
are cut and put together by array operations: a list of characters for each text, the place of each
character in its text, the part that it belongs to, and the characters of a part joined again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import without

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

#: Bytes of text taken apart into characters at a time, whether of many texts or of a part of one.
BLOCK_BYTES = 1 << 18

ADDED = ("n", "form", "prefix_chars", "middle_chars")
FIRST, LAST = "__first_cut", "__last_cut"


def _heads(data: np.ndarray) -> np.ndarray:
    """Which bytes of a UTF-8 text begin a character."""
    return data & 0xC0 != 0x80


def _characters(data: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """The characters of each text, given the texts' bytes and the places where they begin and end."""
    data = data[bounds[0]:bounds[-1]]
    starts = np.flatnonzero(_heads(data))
    places = np.append(starts, len(data)).astype(np.int32)
    characters = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, bounds - bounds[0]), pa.int32()), characters)


def _joined(strings: pa.Array, owners: np.ndarray, n: int) -> pa.Array:
    """The strings of each of ``n`` owners put together; ``owners`` ascend."""
    offsets = np.searchsorted(owners, np.arange(n + 1))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), strings), "")


def split_at(texts: pa.StringArray, first: np.ndarray, last: np.ndarray) -> list[pa.Array]:
    """Each text's characters before ``first``, from there to ``last``, and the rest.

    Texts are taken apart in blocks of :data:`BLOCK_BYTES`, so one of any length needs no more memory.
    """
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    cuts = np.arange(offsets[0] + BLOCK_BYTES, offsets[-1], BLOCK_BYTES)
    while len(inside := np.flatnonzero(~_heads(data[cuts]))):
        cuts[inside] += 1
        cuts = cuts[cuts < offsets[-1]]
    bounds = np.sort(np.concatenate([offsets, cuts]))
    owners = np.minimum(np.searchsorted(offsets, bounds[:-1], "right"), len(texts)) - 1
    seen, owner_before, parts = 0, -1, [[], [], []]
    for low, high in pairwise([0, *np.searchsorted(bounds, cuts), len(bounds) - 1]):
        if low == high:
            continue
        block, owner = _characters(data, bounds[low:high + 1]), owners[low:high]
        flat, parent = pc.list_flatten(block), pc.list_parent_indices(block)
        # A text that a block before this one began goes on counting its characters.
        base = np.asarray(block.offsets)[np.searchsorted(owner, owner)] - np.where(owner == owner_before, seen, 0)
        ordinal = pc.subtract(pa.array(np.arange(len(flat))), pc.take(pa.array(base), parent))
        in_prefix = pc.less(ordinal, pc.take(pa.array(first[owner]), parent))
        in_suffix = pc.greater_equal(ordinal, pc.take(pa.array(last[owner]), parent))
        roles = in_prefix, pc.invert(pc.or_(in_prefix, in_suffix)), in_suffix
        for part, role in zip(parts, roles):
            part.append(_joined(pc.filter(flat, role), np.asarray(pc.filter(parent, role)), high - low))
        owner_before, seen = owner[-1], len(flat) - base[-1]
    if not parts[0]:
        return [pa.array([""] * len(texts), pa.string())] * 3
    return [_joined(pa.concat_arrays(part), owners, len(texts)) for part in parts]


def draws(seed: str, key: Column) -> list[Column]:
    """Four whole numbers below 2 to the 32nd that depend on nothing but the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def move_middles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 90,
                 percent_suffix_first: int = 20, seed: str = "1") -> DataFrame:
    """``docs`` with most texts turned into prefix, suffix and middle, each after its mark.

    Both cuts are drawn evenly from all places between characters. ``percent`` of the texts are
    rearranged: to ``psm`` (prefix, suffix, middle), or ``percent_suffix_first`` of them to ``spm``
    (suffix, prefix, middle). The others, empty texts and those that hold a mark stay ``plain``.
    Adds ``n`` (characters of the text), ``form``, ``prefix_chars`` and ``middle_chars`` (null where
    plain). :func:`restored` gives the texts back.

    A null text counts as empty and becomes an empty one. A null id draws like an empty one; rows that
    repeat an id draw the same numbers. An empty table gives an empty result. Columns of ``docs`` named
    like an added one are replaced.
    """
    docs = without(docs, [*ADDED, FIRST, LAST], (id_col, text_col))
    text, (a, b, change, order) = F.coalesce(text_col, F.lit("")), draws(seed, F.col(id_col))
    length = F.char_length(text).cast("long")
    marked = F.lit(False)
    for mark in MARKS:
        marked |= F.contains(text, F.lit(mark))
    form = (F.when((length == 0) | marked | (change % 100 >= percent), "plain")
            .when(order % 100 < percent_suffix_first, "spm").otherwise("psm"))
    first, last = (pick(a % (length + 1), b % (length + 1)) for pick in (F.least, F.greatest))
    cut = (docs.withColumns({"n": length, "form": form, FIRST: first, LAST: last, text_col: text})
           .withColumns({"prefix_chars": F.when(F.col("form") != "plain", F.col(FIRST)),
                         "middle_chars": F.when(F.col("form") != "plain", F.col(LAST) - F.col(FIRST))}))
    place = cut.columns.index(text_col)

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, form = batch.column(place), batch.column("form")
            changed = pc.not_equal(form, "plain")
            chosen = batch.filter(changed)
            prefix, middle, suffix = split_at(
                chosen.column(place), *(chosen.column(c).to_numpy(zero_copy_only=False) for c in (FIRST, LAST)))
            prefix, suffix, middle = (
                pc.binary_join_element_wise(mark, part, "") for mark, part in zip(MARKS, (prefix, suffix, middle)))
            suffix_first = pc.equal(chosen.column("form"), "spm")
            arranged = pc.binary_join_element_wise(
                pc.if_else(suffix_first, suffix, prefix), pc.if_else(suffix_first, prefix, suffix), middle, "")
            texts = pc.replace_with_mask(texts, changed, arranged)
            yield pa.RecordBatch.from_arrays(
                [texts if k == place else batch.column(k) for k in range(batch.num_columns)], schema=batch.schema)

    return cut.mapInArrow(arrange, cut.schema).drop(FIRST, LAST)


def restored(text: str | Column, form: str | Column) -> Column:
    """The text that :func:`move_middles` was given, from its result."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    part = F.split(text, "|".join(MARKS), -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(text))
