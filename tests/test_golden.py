"""The ten-row golden catalog: every text, id and matching rule on hand-checked rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagtally.operators.matching import filter_matches, match_lexicon_distinct
from tagtally.operators.reports import (
    FULL_KEY,
    ITEM_ID_ONLY,
    attribute_frequency,
    keyword_item_count,
    sheet_attribute_frequency,
    subtag_coverage,
    variant_item_counts,
    word_frequency,
)
from tagtally.operators.words import distinct_item_words, max_word_count, token_counts
from tagtally.plans.inputs import KeywordJob


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_item_load(golden):
    items = golden.items
    assert items.count() == 7
    assert rows(items, "sheet_id", "item_id") == [(1, 1), (1, 3), (2, 1), (3, 1), (4, 1), (5, 1),
                                                  (5, 2)]
    assert rows(golden.load.quarantine, "sheet_id", "item_id", "category_raw") == [
        (1, 2, None), (2, 2, "")]


def test_word_counts(golden):
    assert rows(max_word_count(golden.items), "field", "max_pieces") == [
        ("product_description", 6), ("style_name", 3)]
    assert rows(token_counts(golden.items, golden.stopwords), "field", "words_before",
                "words_after") == [("product_description", 29, 24), ("style_name", 14, 14)]


def test_positions_and_normalisation(golden):
    style = golden.style_words
    assert rows(style.where("sheet_id = 1 and item_id = 3"), "word_position", "word") == [
        (1, "offtheshoulder"), (3, "top")]
    desc = golden.description_words
    assert rows(desc.where("sheet_id = 2 and item_id = 1"), "word_position", "word") == [
        (3, "shoulder"), (5, "cold"), (6, "shoulder")]
    assert rows(desc.where("sheet_id = 3"), "word_position", "word") == [
        (2, "100"), (3, "cottonlace"), (4, "dont"), (5, "iron")]
    assert rows(desc.where("sheet_id = 4"), "word_position", "word") == [
        (1, "crpe"), (2, "aline"), (3, "maxi")]


def test_table_sizes(golden):
    assert word_frequency(golden.style_words, ITEM_ID_ONLY).count() == 11
    assert word_frequency(golden.description_words, ITEM_ID_ONLY).count() == 19
    assert golden.all_words.count() == 38
    assert distinct_item_words(golden.all_words).count() == 34
    assert golden.matches.count() == 30
    assert match_lexicon_distinct(golden.all_words, golden.lexicon).count() == 27
    assert golden.word_sets().count() == 34


def test_dead_lexicon_entries_never_match(golden):
    keys = {r.rev_word for r in golden.matches.select("rev_word").distinct().collect()}
    assert not keys & {"red", "CREPE", "OFF THE SHOULDER", "COLD SHOULDER"}
    lace = golden.matches.where(F.col("rev_word") == "LACE")
    occurrences = golden.all_words.where(F.col("rev_word") == "LACE").count()
    assert lace.count() == 2 * occurrences


def test_pattern_reports(golden):
    matches = golden.matches
    by_id = attribute_frequency(matches, ["Pattern"], ITEM_ID_ONLY)
    assert rows(by_id, "rev_word", "number_items_containing") == [("FLORAL", 2), ("PAISLEY", 1)]
    full = attribute_frequency(matches, ["Pattern"], FULL_KEY)
    assert rows(full, "rev_word", "number_items_containing") == [("FLORAL", 3), ("PAISLEY", 1)]
    fast = attribute_frequency(golden.pairs(), ["Pattern"], FULL_KEY, distinct_rows=True)
    assert rows(fast, "rev_word", "number_items_containing") == [("FLORAL", 3), ("PAISLEY", 1)]


def test_keyword_lookups(golden):
    matches = golden.matches
    assert rows(keyword_item_count(matches, "TUNIC"), "number_items_containing") == [(3,)]
    assert rows(keyword_item_count(matches, "TUNIC", ITEM_ID_ONLY),
                "number_items_containing") == [(2,)]
    off = variant_item_counts(matches, ["OFF THE SHOULDER", "OFFSHOULDER", "OFFTHESHOULDER",
                                        "OFF-THE-SHOULDER"])
    assert rows(off, "rev_word", "number_items_containing") == [("OFFTHESHOULDER", 1)]
    cold = variant_item_counts(matches, ["COLD SHOULDER", "COLDSHOULDER"])
    assert rows(cold, "rev_word", "number_items_containing") == [("COLDSHOULDER", 1)]
    assert keyword_item_count(matches, "NOSUCHWORD").count() == 0


def test_sheet_five_reports(golden):
    matches = golden.matches
    coverage = rows(subtag_coverage(matches, 5), "sub_tag", "number_items_containing")
    assert coverage == [("Colour", 2), ("Look", 1), ("Material", 2), ("Part", 2), ("Pattern", 2),
                        ("Person", 1), ("Shape", 1), ("Structure", 2), ("Style", 1)]
    assert sheet_attribute_frequency(matches, 5).count() == 12
    sliced = filter_matches(matches, main_tag="Attributes", sub_tags=["Colour"], sheet_id=5)
    assert {r.rev_word for r in sliced.collect()} == {"BLUE"}


def test_limit_reads_first_workbooks_only(spark, golden_dir):
    everything = KeywordJob.from_folder(spark, golden_dir)
    assert everything.items.count() == 8
    assert everything.catalog.count() == 6
