"""Distinct-item counts per word, keyword or tag, and the presentation steps after them.

Every report is one pattern: filter, group, count distinct items, sort. ``item_key`` names the
columns that identify an item: ``("sheet_id", "item_id")`` counts true items; ``("item_id",)``
reproduces the historic reports that counted ids alone, which merges items of different sheets
that share an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.joins import maybe_broadcast
from tagtally.functions.text import label

N = "number_items_containing"
FULL_KEY = ("sheet_id", "item_id")
ITEM_ID_ONLY = ("item_id",)

#: The nine attribute sub-tags of the lexicon.
ATTRIBUTE_SUB_TAGS = ("Colour", "Pattern", "Material", "Structure", "Look", "Person", "Style",
                      "Shape", "Part")


def count_items(rows: DataFrame, by, item_key=FULL_KEY, distinct_rows: bool = False,
                out: str = N) -> DataFrame:
    """Number of distinct items per ``by`` group.

    ``distinct_rows=True`` states that each (group, item) occurs at most once, as in keyword pairs
    built from item word sets; the count is then a plain ``count`` with map-side partial
    aggregation and no de-duplicating shuffle. Hot groups are safe either way, since both forms
    pre-aggregate before the shuffle on the group key.
    """
    by = list(by)
    if distinct_rows and tuple(item_key) == FULL_KEY:
        agg = F.count(F.lit(1))
    else:
        agg = F.count_distinct(*item_key)
    return rows.groupBy(*by).agg(agg.cast("long").alias(out))


def word_frequency(words: DataFrame, item_key=FULL_KEY, by=("word",),
                   distinct_rows: bool = False) -> DataFrame:
    """Items containing each word."""
    return count_items(words, by, item_key, distinct_rows)


def keyword_item_count(matches: DataFrame, word: str, item_key=FULL_KEY,
                       distinct_rows: bool = False) -> DataFrame:
    """Items mentioning one keyword; no row when it never matches."""
    return count_items(matches.where(F.col("rev_word") == F.lit(word)), ["rev_word"], item_key,
                       distinct_rows)


def variant_item_counts(matches: DataFrame, variants, item_key=ITEM_ID_ONLY,
                        distinct_rows: bool = False) -> DataFrame:
    """Items per spelling in ``variants``, one row per spelling that occurs (not merged)."""
    return count_items(matches.where(F.col("rev_word").isin(list(variants))), ["rev_word"],
                       item_key, distinct_rows)


def attribute_frequency(matches: DataFrame, sub_tags=None, item_key=FULL_KEY,
                        distinct_rows: bool = False) -> DataFrame:
    """Items per ``(sub_tag, rev_word)``, optionally for some sub-tags only (exact spelling)."""
    if sub_tags is not None:
        matches = matches.where(F.col("sub_tag").isin(list(sub_tags)))
    return count_items(matches, ["sub_tag", "rev_word"], item_key, distinct_rows)


def attribute_frequency_by_item_id(matches: DataFrame, sub_tags=None) -> DataFrame:
    """:func:`attribute_frequency` counting item ids alone, as the historic exports do."""
    return attribute_frequency(matches, sub_tags, ITEM_ID_ONLY)


def subtag_coverage(matches: DataFrame, sheet_id: int | None = None,
                    main_tag: str | None = "Attributes", by_sheet: bool = False) -> DataFrame:
    """Items carrying at least one keyword of each sub-tag (item ids within a sheet).

    With ``by_sheet`` the result has one row per sheet and sub-tag. An item with several keywords
    of a sub-tag counts once, so this is not the sum of the keyword counts.
    """
    if sheet_id is not None:
        matches = matches.where(F.col("sheet_id") == F.lit(sheet_id))
    if main_tag is not None:
        matches = matches.where(F.col("main_tag") == F.lit(main_tag))
    by = ["sheet_id", "sub_tag"] if by_sheet else ["sub_tag"]
    return count_items(matches, by, ITEM_ID_ONLY)


def sheet_attribute_frequency(matches: DataFrame, sheet_id: int | None,
                              sub_tags=ATTRIBUTE_SUB_TAGS, distinct_rows: bool = False) -> DataFrame:
    """Within one sheet (or, with ``sheet_id=None``, each sheet), items per sub-tag and keyword.

    Inside a sheet an item id is an item, so the count of ids is the count of items.
    """
    if sheet_id is not None:
        matches = matches.where(F.col("sheet_id") == F.lit(sheet_id))
    if sub_tags is not None:
        matches = matches.where(F.col("sub_tag").isin(list(sub_tags)))
    by = ["sub_tag", "rev_word"] if sheet_id is not None else ["sheet_id", "sub_tag", "rev_word"]
    return count_items(matches, by, FULL_KEY, distinct_rows)


def keyword_sheet_spread(pairs: DataFrame) -> DataFrame:
    """Per ``(sub_tag, rev_word)``: sheets it appears in, items, first and last sheet id.

    Two-level aggregation over distinct (item, keyword, tag) pairs: per sheet first, then per
    keyword, so no step needs a distinct count.
    """
    per_sheet = pairs.groupBy("sub_tag", "rev_word", "sheet_id").agg(
        F.count(F.lit(1)).alias("__items"))
    return per_sheet.groupBy("sub_tag", "rev_word").agg(
        F.count(F.lit(1)).cast("long").alias("sheets"),
        F.sum("__items").cast("long").alias(N),
        F.min("sheet_id").alias("first_sheet_id"),
        F.max("sheet_id").alias("last_sheet_id"))


def item_keyword_profile(pairs: DataFrame) -> DataFrame:
    """Per item and sub-tag: the sorted list of its distinct keywords.

    A group is one item's keywords, bounded by the length of its texts.
    """
    return pairs.groupBy("sheet_id", "item_id", "sub_tag").agg(
        F.array_sort(F.collect_set("rev_word")).alias("keywords"))


def spelling_variant_counts(pairs: DataFrame, variants: DataFrame,
                            small: bool | None = None) -> DataFrame:
    """Items per ``(group_name, spelling)`` of a variants table, exact comparison with keywords.

    ``pairs`` must hold each (item, keyword) once. A spelling repeated within a group counts once.
    """
    spellings = variants.select("group_name", "spelling").distinct()
    items = pairs.select("sheet_id", "item_id", "rev_word").distinct() if "sub_tag" in pairs.columns \
        else pairs
    joined = items.join(maybe_broadcast(spellings, small), F.col("rev_word") == F.col("spelling"))
    return count_items(joined, ["group_name", "spelling"], FULL_KEY, distinct_rows=True)


def add_label(report: DataFrame, key_col: str = "rev_word", count_col: str = N) -> DataFrame:
    """Add ``label``: ``KEY, count``."""
    return report.withColumn("label", label(key_col, count_col))


def sort_by_frequency(report: DataFrame, key_cols=("rev_word",), count_col: str = N) -> DataFrame:
    """Largest count first; ties by the key columns in binary order."""
    return report.orderBy(F.desc(count_col), *[F.asc(k) for k in key_cols])


def rank_report(report: DataFrame, key_col: str = "rev_word", count_col: str = N) -> DataFrame:
    """Add ``rank`` (1..n, unique) by count descending then key, and return rows in rank order.

    A report has at most one row per lexicon keyword, so one window ranks it.
    """
    by_count = Window.orderBy(F.desc(count_col), F.asc(key_col))
    ranked = report.withColumn("rank", F.row_number().over(by_count))
    return ranked.select("rank", *report.columns).orderBy("rank")


def treemap_data(report: DataFrame, group_cols=(), key_col: str = "rev_word",
                 count_col: str = N) -> DataFrame:
    """The table behind a treemap: ``label``, the count (tile size and colour) and ``area_share``.

    Shares are taken within ``group_cols`` (the whole report when empty). A report row is a
    keyword, so each share window holds at most the lexicon's keywords of one sub-tag.
    """
    window = Window.partitionBy(*group_cols)
    return (add_label(report, key_col, count_col)
            .withColumn("area_share", F.col(count_col) / F.sum(count_col).over(window)))
