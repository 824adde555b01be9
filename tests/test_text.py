"""Word normalisation, cell cleaning and date parsing against plain-Python restatements."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagtally.operators.words import token_counts
from tagtally.functions.text import clean_cell, normalized_pieces, space_count, strict_date

ALPHABET = st.sampled_from(list("aZ9  -\t\n,.'éİß😀&/"))


def python_pieces(text):
    return [re.sub(r"[^a-zA-Z0-9]", "", p).lower() for p in text.split(" ")]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=40))
def test_pieces_match_split_then_clean(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.t, r.p, r.n) for r in df.select("t", normalized_pieces("t").alias("p"),
                                              space_count("t").alias("n")).collect()]
    for text, pieces, spaces in got:
        assert pieces == python_pieces(text)
        assert spaces == text.count(" ")
        assert all(re.fullmatch(r"[a-z0-9]*", p) for p in pieces)


def test_cell_cleaning_and_dates(spark):
    # Made-up cell values covering padding, blanks and date layouts.
    values = [(" \tDresses\n", "2024-04-06"), ("   ", " 2024-04-06 "), ("", "2024-02-30"),
              (None, "04/07/2024"), ("x y", "2024-04-06 04:48:00"), ("a", "45383"),
              ("b", "n/a"), ("c", None), ("d", "2024-04-06 25:00:00")]
    df = spark.createDataFrame(values, "c string, d string")
    got = [(r.c, r.d) for r in df.select(clean_cell("c").alias("c"),
                                         strict_date("d").alias("d")).collect()]
    assert got == [("Dresses", dt.date(2024, 4, 6)), (None, dt.date(2024, 4, 6)), (None, None),
                   (None, None), ("x y", dt.date(2024, 4, 6)), ("a", None), ("b", None),
                   ("c", None), ("d", None)]


def test_piecewise_normalizing_equals_whole_text_normalizing(spark):
    from tagtally.operators.words import normalize_words, raw_pieces, sort_by_position, split_words

    # Made-up texts: double spaces, tabs, hyphens, accents, a dotted capital I and emoji.
    rows = [(1, 1, "Off-The-Shoulder  Top"), (1, 2, "Crêpe\tA-line İnk 😀 maxi "),
            (2, 1, None), (2, 2, ""), (2, 3, "  ")]
    items = spark.createDataFrame(rows, "sheet_id int, item_id int, t string")
    whole = sort_by_position(split_words(items, "t")).collect()
    piecewise = sort_by_position(normalize_words(raw_pieces(items, "t"))).collect()
    assert whole == piecewise
    assert [tuple(r) for r in whole] == [(1, 1, 1, "offtheshoulder"), (1, 1, 3, "top"),
                                         (1, 2, 1, "crpealine"), (1, 2, 2, "nk"),
                                         (1, 2, 4, "maxi")]


def test_union_sheets_keeps_duplicates(spark):
    from tagtally.sources.listings import union_sheets

    a = spark.createDataFrame([("a.xlsx", 1, "x")], "sheet_name string, row_index int, c string")
    b = spark.createDataFrame([("a.xlsx", 1, "x"), ("b.xlsx", 1, None)],
                              "sheet_name string, row_index int, c string")
    assert sorted(tuple(r) for r in union_sheets(a, b).collect()) == [
        ("a.xlsx", 1, "x"), ("a.xlsx", 1, "x"), ("b.xlsx", 1, None)]


def test_token_counts_from_extracted_words(golden):
    extracted = {"style_name": golden.style_words, "product_description": golden.description_words}
    counted = token_counts(golden.items, golden.stopwords, extracted=extracted)
    assert sorted(counted.collect()) == sorted(token_counts(golden.items, golden.stopwords).collect())
    none = golden.items.where("false")
    nothing = {field: words.where("false") for field, words in extracted.items()}
    assert sorted(map(tuple, token_counts(none, golden.stopwords, extracted=nothing).collect())) == [
        ("product_description", 0, 0), ("style_name", 0, 0)]
