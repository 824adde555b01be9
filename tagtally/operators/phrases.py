"""Lexicon entries of several words, found in the texts of items.

A phrase is compared as a whole: every sequence of as many neighbouring words as some phrase has is looked
up in the lexicon by one join. An item is one row, so its sequences are made and de-duplicated inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.functions.joins import maybe_broadcast
from tagtally.operators.reports import FULL_KEY, count_items
from tagtally.operators.words import TEXT_FIELDS

#: What separates the words of a phrase: anything but ASCII letters and digits.
SEPARATORS = "[^A-Za-z0-9]+"


def phrase_words(text: str | Column) -> Column:
    """The runs of ASCII letters and digits of a text, in upper case; none for a null text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # Other characters go before the case changes, since some of them have an ASCII letter as upper case.
    return F.filter(F.split(F.upper(F.regexp_replace(text, SEPARATORS, " ")), " ", -1), lambda w: w != "")


def lexicon_phrases(lexicon: DataFrame) -> DataFrame:
    """Distinct ``sub_tag, phrase, size`` of the entries that have two words or more."""
    words = lexicon.select("sub_tag", phrase_words("rev_word").alias("words"))
    return words.where(F.size("words") > 1).select(
        "sub_tag", F.array_join("words", " ").alias("phrase"), F.size("words").alias("size")).distinct()


def _sequences(words: Column, size: int) -> Column:
    """All runs of ``size`` neighbours in an array of words, each joined by spaces."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1)))
    return F.coalesce(F.transform(starts, lambda k: F.array_join(F.slice(words, k, size), " ")), F.array().cast("array<string>"))


def phrase_frequency(items: DataFrame, lexicon: DataFrame, fields=TEXT_FIELDS, small: bool | None = None) -> DataFrame:
    """Items per ``(sub_tag, phrase)``: those with the phrase's words one after another in one field.

    Case and the characters between words don't matter; stopwords count like any other word. A phrase
    that no item has gives no row.
    """
    phrases = lexicon_phrases(lexicon)
    # One row for each length that a phrase of the hand-kept lexicon has.
    sizes = sorted(r["size"] for r in phrases.select("size").distinct().collect())
    # Each text is split once: the inner function binds the words before the sequences use them.
    found = [F.transform(F.array(phrase_words(f)), lambda w: F.concat(F.array().cast("array<string>"), *[_sequences(w, n) for n in sizes]))[0]
             for f in fields]
    sequences = items.select(*FULL_KEY, F.explode(F.array_distinct(F.concat(*found))).alias("phrase"))
    tagged = sequences.join(maybe_broadcast(phrases.drop("size"), small), "phrase")
    return count_items(tagged, ["sub_tag", "phrase"], FULL_KEY, distinct_rows=True)
