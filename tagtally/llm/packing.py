"""Packing documents into fixed-length training sequences by minimum bin slack.

A sequence is filled with the combination of pieces that leaves the least room, found by a
subset-sum search over the lengths still available; the pieces are removed and the next sequence is
filled. Pieces of one length are interchangeable, so the search works on the number of pieces of
each length, a table no longer than a sequence however large the corpus is, and uses a combination
as often as the numbers allow. Which piece goes where is then a matter of its rank among the pieces
of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.llm.common import settled
from tagtally.llm.tokens import encoder

PIECE_SCHEMA = "id {}, piece int, start long, length long, ids_crc32 long"

#: Rows of one length that are ranked in one task, on average.
RANKED_TOGETHER = 100_000


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths, with the largest in it, that fills ``capacity`` best.

    Bit ``s`` of ``sums`` tells whether some combination of the lengths so far adds up to ``s``.
    """
    lengths = sorted(counts, reverse=True)
    first = lengths[0]
    sums, steps = 1 << first, []
    room = (1 << (capacity + 1)) - 1
    for length in lengths:
        for _ in range(min(counts[length] - (length == first), (capacity - first) // length)):
            grown = (sums | sums << length) & room
            if grown == sums:
                break
            steps.append((length, sums))
            sums = grown
            if sums >> capacity:
                break
        if sums >> capacity:
            break
    at, chosen = sums.bit_length() - 1, {first: 1}
    for length, before in reversed(steps):
        if not before >> at & 1:
            at -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, by rank.

    ``counts`` has the number of pieces of each length. Pieces of ``length`` with a rank from ``low``
    up to ``high`` lie ``each`` to a sequence, from sequence ``sequence`` on, starting at ``at``.
    """
    counts, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while counts:
        chosen = fullest(counts, capacity)
        times = min(counts[length] // n for length, n in chosen.items())
        at = 0
        for length, n in chosen.items():
            rows.append((length, used[length], used[length] + n * times, n, sequence, at))
            at += n * length
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "low", "high", "each", "sequence", "at"], dtype="int64")


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents' ids, each closed by ``end_id``, cut into pieces of at most ``capacity``.

    Only longer documents are cut; their first piece is the shorter one.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for key, ids in zip(batch["id"], encode(batch["text"])):
                data = ids.astype("<u4").tobytes() + end
                size = len(data) // 4
                start, stop = 0, size % capacity or min(size, capacity)
                for piece in range(-(-size // capacity)):
                    rows.append((key, piece, start, stop - start, zlib.crc32(data[4 * start:4 * stop])))
                    start, stop = stop, stop + capacity
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(cut, PIECE_SCHEMA.format(rows.schema["id"].dataType.simpleString()))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's place in sequences of at most ``capacity`` tokens.

    One row per piece: ``<id_col>, piece, start`` (the document's ids before it), ``length,
    ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its
    place there; pieces follow each other without gaps).

    A null or empty text is a document of the end id alone. Rows with equal or null ids are packed
    one by one like any others. An empty table gives an empty result.
    """
    pieces = settled(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                             F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    plan = docs.sparkSession.createDataFrame(packing_plan(counts, capacity))

    # Ranks within a length: inside a block of its pieces, after all earlier blocks.
    blocks = max(counts.values()) // RANKED_TOGETHER + 16
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("id", "piece"), F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "block").count().select(
        "length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    in_block = Window.partitionBy("length", "block").orderBy("id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(in_block) - 1)
              .join(sizes, ["length", "block"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    place = F.col("rank") - F.col("low")
    return (ranked.join(F.broadcast(plan), "length")
            .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
                    (F.col("at") + F.pmod(place, F.col("each")) * F.col("length")).alias("offset")))
