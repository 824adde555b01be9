"""Categories for items that lack one, learned from the words of those that have one.

A naive Bayes model: how often each word occurs in each category, with one added to every count. Training
is a grouped count; scoring joins the words to be judged with these counts and adds up logarithms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.steps import written
from tagtally.functions.text import normalized_pieces
from tagtally.operators.words import TEXT_FIELDS, remove_stopwords


def word_occurrences(items: DataFrame, stopwords: DataFrame, keep, fields=TEXT_FIELDS, small: bool | None = None) -> DataFrame:
    """One row per word of both texts without stopwords, repeats included: the ``keep`` columns and ``word``."""
    none = F.array().cast("array<string>")
    pieces = F.concat(*[F.coalesce(normalized_pieces(f), none) for f in fields])
    return remove_stopwords(items.select(*keep, F.explode(pieces).alias("word")).where("word != ''"), stopwords, small)


def suggest_categories(items: DataFrame, unsorted: DataFrame, stopwords: DataFrame, fields=TEXT_FIELDS,
                       small: bool | None = None) -> DataFrame:
    """``sheet_id, item_id, known_words, suggested_category`` for every row of ``unsorted``.

    ``known_words`` counts the words, repeats included, that ``items`` have too; without any there is no
    suggestion. Scores are compared to six decimals, ties go to the first category in binary order.
    """
    key = ["sheet_id", "item_id"]
    counts = written(word_occurrences(items, stopwords, ["category"], fields, small)
                     .groupBy("word", "category").agg(F.count(F.lit(1)).alias("n")), "category-words")
    model = counts.groupBy("word").agg(F.collect_list(F.struct("category", "n")).alias("seen"))
    words = word_occurrences(unsorted, stopwords, key, fields, small).groupBy(*key, "word").agg(F.count(F.lit(1)).alias("times"))

    # A word adds to the score of each category that it occurs in; the row without a category counts the word.
    seen = F.concat("seen", F.array(F.struct(F.lit(None).cast("string").alias("category"), F.lit(0).cast("long").alias("n"))))
    gains = (words.join(model, "word").select(*key, "times", F.inline(seen)).groupBy(*key, "category")
             .agg(F.sum(F.col("times") * F.log(F.col("n") + 1.0)).alias("gain"), F.sum("times").alias("times")))
    known = gains.groupBy(*key).agg(
        F.max(F.when(F.col("category").isNull(), F.col("times"))).alias("known_words"),
        F.map_from_entries(F.collect_list(F.when(F.col("category").isNotNull(), F.struct("category", "gain")))).alias("gains"))

    sizes = items.groupBy("category").agg(F.count(F.lit(1)).alias("items"))
    totals = counts.groupBy("category").agg(F.sum("n").alias("words"))
    share = F.log(F.col("items") / items.select(F.count(F.lit(1))).scalar())
    weight = F.log(F.coalesce("words", F.lit(0)) + counts.select(F.count_distinct("word")).scalar())
    # The list of categories, one short row for each: every row to be judged is compared with all of them.
    categories = sizes.join(totals, "category", "left").select(F.sort_array(F.collect_list(F.struct(
        "category", share.alias("share"), weight.alias("weight")))).alias("categories"))

    def score(category, place):
        gain = F.coalesce(F.col("gains")[category["category"]], F.lit(0.0))
        return F.struct(F.round(category["share"] - F.col("known_words") * category["weight"] + gain, 6).alias("score"),
                        (-place).alias("place"), category["category"].alias("category"))

    judged = known.withColumn("categories", categories.scalar()).select(
        *key, "known_words", F.array_max(F.transform("categories", score))["category"].alias("suggested_category"))
    return (unsorted.select(*key).join(judged, key, "left")
            .select(*key, F.coalesce("known_words", F.lit(0)).cast("long").alias("known_words"), "suggested_category"))
