"""Keywords that occur together, and words that are used alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.joins import maybe_broadcast
from tagtally.functions.numbering import global_row_number
from tagtally.functions.steps import written
from tagtally.functions.text import normalized_pieces
from tagtally.operators.reports import FULL_KEY, N, count_items
from tagtally.operators.words import TEXT_FIELDS

#: Sums that a task keeps in memory, one for each of its words and keywords, and products that it makes at a time.
SUMS, PRODUCTS = 8_000_000, 500_000


def keyword_associations(keywords: DataFrame, item_count: DataFrame) -> DataFrame:
    """How many items have each pair of keywords, and how much more often than by chance.

    ``keywords`` has the sorted list of distinct ``keywords`` of each item, ``item_count`` one row and one
    column, the number of all items. Returns ``keyword_a, keyword_b`` (in binary order), ``items_both``,
    ``items_a``, ``items_b`` and ``lift``.

    Pairs are summed up before the shuffle, so each task sends at most one row for a pair of keywords. A
    keyword is paired with itself too, which counts its items in the same pass.
    """
    first = keywords.select("keywords", F.posexplode("keywords").alias("at", "keyword_a"))
    pairs = first.select("keyword_a", F.explode(F.expr("slice(keywords, at + 1, size(keywords))")).alias("keyword_b"))
    counts = pairs.groupBy("keyword_a", "keyword_b").agg(F.count(F.lit(1)).alias("items_both"))
    own = F.when(F.col("keyword_a") == F.col("keyword_b"), F.col("items_both"))
    # Both windows hold one keyword's pairs, at most one for each keyword of the lexicon.
    counts = counts.withColumn("items_a", F.max(own).over(Window.partitionBy("keyword_a"))).withColumn(
        "items_b", F.max(own).over(Window.partitionBy("keyword_b")))
    lift = F.col("items_both") * item_count.scalar() / (F.col("items_a").cast("double") * F.col("items_b"))
    return counts.where("keyword_a < keyword_b").select("keyword_a", "keyword_b", "items_both", "items_a", "items_b", lift.alias("lift"))


def neighbour_counts(items: DataFrame, stopwords: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """``rev_word, neighbour, times``: how often two words follow each other, stopwords left out.

    Either word counts the other, so a word next to itself counts it twice.
    """
    # A hand-kept list; as literals they are looked up inside the row, which keeps its words in order.
    stops = [r.word for r in stopwords.select("word").distinct().collect()]
    pairs = []
    for field in fields:
        words = F.filter(F.coalesce(normalized_pieces(field), F.array().cast("array<string>")), lambda w: (w != "") & ~w.isin(stops))
        pairs.append(F.transform(F.array(words), lambda w: F.arrays_zip(
            F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))).alias("a"), F.slice(w, 2, F.size(w)).alias("b")))[0])
    near = items.select(F.explode(F.concat(*pairs)).alias("pair")).select(F.upper("pair.a").alias("a"), F.upper("pair.b").alias("b"))
    # Each pair is summed up in the order found, then counted from both sides.
    counts = near.groupBy("a", "b").agg(F.count(F.lit(1)).alias("times"))
    both = F.explode(F.array(F.struct(F.col("a").alias("rev_word"), F.col("b").alias("neighbour")),
                             F.struct(F.col("b").alias("rev_word"), F.col("a").alias("neighbour"))))
    return counts.select(both.alias("way"), "times").select("way.*", "times").groupBy("rev_word", "neighbour").agg(
        F.sum("times").alias("times"))


def neighbour_products(batches: Iterator[pa.RecordBatch], words: int, keywords: int) -> Iterator[pa.RecordBatch]:
    """For each of a block's ``words``, the sum over all neighbours of its count times each keyword's count.

    A row has a neighbour's words (``slots`` with ``times``) and keywords (``keyword_ids`` with ``own``), numbered
    from 0. Returns ``block, slot, products``, with one product for each keyword.
    """
    sums, block = None, None
    for batch in batches:
        for start in range(0, batch.num_rows, max(1, SUMS // 2 // keywords)):
            part = batch.slice(start, max(1, SUMS // 2 // keywords))
            rows = np.arange(part.num_rows)
            own = np.zeros((part.num_rows, keywords))
            own[np.repeat(rows, part["keyword_ids"].value_lengths()), part["keyword_ids"].flatten()] = part["own"].flatten()
            slots, times = part["slots"].flatten().to_numpy(), part["times"].flatten().to_numpy()
            row = np.repeat(rows, part["slots"].value_lengths())
            if sums is None:
                sums, block = np.zeros((words, keywords)), part["block"][0].as_py()
            order = np.argsort(slots, kind="stable")
            for some in np.split(order, range(step := max(1, PRODUCTS // keywords), len(order), step)):
                found, first = np.unique(slots[some], return_index=True)
                sums[found] += np.add.reduceat(own[row[some]] * times[some, None], first, axis=0)
    if sums is not None:
        used = np.flatnonzero(sums.any(axis=1))
        for some in np.split(used, range(step := max(1, PRODUCTS // keywords), len(used), step)):
            products = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * keywords, pa.int32()), pa.array(sums[some].ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), block), pa.int32()), pa.array(some, pa.int32()), products],
                                             ["block", "slot", "products"])


def synonym_candidates(items: DataFrame, word_sets: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                       best: int = 5, fewest_items: int = 10) -> DataFrame:
    """For each lexicon keyword in the texts, the ``best`` untagged words with the most similar neighbours.

    Returns ``keyword, rank, candidate, similarity``: the cosine of both words' neighbour counts, to six
    decimals and above 0; equal ones in binary order. A candidate occurs in ``fewest_items`` items or more.
    """
    tagged = lexicon.select("rev_word").where("rev_word is not null").distinct().withColumn("tagged", F.lit(True))
    words = (count_items(word_sets, ["rev_word"], FULL_KEY, distinct_rows=True).join(maybe_broadcast(tagged), "rev_word", "left")
             .where(F.col("tagged") | (F.col(N) >= fewest_items)))
    # Numbers stand for the words from here on: keywords and other words are each counted from 0.
    words = written(words.select("rev_word", F.coalesce("tagged", F.lit(False)).alias("tagged")), "words")
    sizes = {r.tagged: r["count"] for r in words.groupBy("tagged").count().collect()}
    known, others = sizes.get(True, 0), sizes.get(False, 0)
    # A task has one block of the words and sums up their products with all keywords in memory.
    blocks = max(items.sparkSession.sparkContext.defaultParallelism, -(-others * known // SUMS))
    numbered = [global_row_number(words.where(F.col("tagged") == F.lit(tagged)), "rev_word", "id").withColumn("id", F.col("id") - 1)
                for tagged in (True, False)]
    words = written(numbered[0].unionByName(numbered[1]), "numbered-words")
    counts = written(neighbour_counts(items, stopwords).join(words, "rev_word").drop("rev_word"), "neighbour-counts")
    norms = written(counts.groupBy("id", "tagged").agg(F.sqrt(F.sum(F.col("times").cast("double") * F.col("times"))).alias("norm"))
                    .join(words, ["id", "tagged"]), "norms")

    # A neighbour's keywords, never more than the lexicon has, go once to each block that has words next to it.
    keywords = counts.where("tagged").groupBy("neighbour").agg(F.collect_list(F.struct("id", "times")).alias("keywords"))
    near = (counts.where("not tagged").withColumn("block", F.pmod("id", F.lit(blocks)).cast("int"))
            .groupBy("neighbour", "block").agg(F.collect_list(F.struct(F.floor(F.col("id") / blocks).cast("int").alias("slot"), "times")).alias("words")))
    shared = near.join(keywords, "neighbour").select(
        "block", F.col("words.slot").alias("slots"), F.col("words.times").alias("times"),
        F.col("keywords.id").alias("keyword_ids"), F.col("keywords.times").alias("own"))
    products = shared.repartitionById(blocks, "block").mapInArrow(
        lambda batches: neighbour_products(batches, -(-others // blocks), known), "block int, slot int, products array<double>")
    products = products.select((F.col("slot") * blocks + F.col("block")).alias("id"), "products").join(
        norms.where("not tagged").select("id", F.col("rev_word").alias("candidate"), "norm"), "id")
    products = products.select("candidate", "norm", F.posexplode("products").alias("keyword_id", "product")).where("product > 0")
    own = norms.where("tagged").select(F.col("id").alias("keyword_id"), F.col("rev_word").alias("keyword"), F.col("norm").alias("own_norm"))
    scored = (products.join(maybe_broadcast(own), "keyword_id")
              .withColumn("similarity", F.round(F.col("product") / (F.col("norm") * F.col("own_norm")), 6)).where("similarity > 0"))
    order = Window.partitionBy("keyword").orderBy(F.desc("similarity"), "candidate")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("keyword", "rank", "candidate", "similarity")
