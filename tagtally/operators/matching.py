"""Tagging words with lexicon entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.joins import maybe_broadcast
from tagtally.operators.words import WORD_COLUMNS, distinct_item_words

#: A lexicon keyword with any other character can never equal a match key.
UNMATCHABLE_CHARACTER = "[^A-Z0-9]"


def _entry_columns(lexicon: DataFrame) -> list[str]:
    return [c for c in lexicon.columns if c != "rev_word"]


def match_lexicon(all_words: DataFrame, lexicon: DataFrame, small: bool | None = None) -> DataFrame:
    """Pair every keyed word occurrence with each lexicon entry of the same key.

    Byte-exact equality: lower-case, padded or phrase entries never match, and a keyword with ``k``
    entries gives ``k`` rows per occurrence. Columns: the word columns, ``rev_word``, then every
    other lexicon column.
    """
    word_cols = [c for c in all_words.columns if c != "rev_word"]
    return (all_words.join(maybe_broadcast(lexicon, small), "rev_word")
            .select(*word_cols, "rev_word", *_entry_columns(lexicon)))


def match_lexicon_distinct(all_words: DataFrame, lexicon: DataFrame,
                           small: bool | None = None) -> DataFrame:
    """Each item's distinct keywords paired with their lexicon entries."""
    return (distinct_item_words(all_words).join(maybe_broadcast(lexicon, small), "rev_word")
            .select("sheet_id", "item_id", "rev_word", *_entry_columns(lexicon)))


def keyword_tags(lexicon: DataFrame, tag_cols=("sub_tag",), main_tag: str | None = None) -> DataFrame:
    """Distinct ``rev_word`` and ``tag_cols`` of the lexicon, optionally for one main tag.

    Joining item word sets with this gives each (item, keyword, tag) once however often the entry
    is repeated, so item counts need no de-duplication.
    """
    lex = lexicon.where(F.col("rev_word").isNotNull())
    if main_tag is not None:
        lex = lex.where(F.col("main_tag") == F.lit(main_tag))
    return lex.select("rev_word", *tag_cols).distinct()


def keyword_pairs(word_sets: DataFrame, lexicon: DataFrame, tag_cols=("sub_tag",),
                  main_tag: str | None = None, small: bool | None = None) -> DataFrame:
    """Distinct (item, keyword, tags) rows: item word sets joined to :func:`keyword_tags`."""
    tags = keyword_tags(lexicon, tag_cols, main_tag)
    keep = [c for c in word_sets.columns if c not in ("word", "rev_word")]
    return word_sets.join(maybe_broadcast(tags, small), "rev_word").select(
        *keep, "rev_word", *tag_cols)


def item_keywords(word_sets: DataFrame, lexicon: DataFrame, small: bool | None = None) -> DataFrame:
    """Per item with any: ``keywords``, the sorted list of its distinct lexicon keywords.

    The words are matched first, so only keywords are brought together, a few short rows for each item.
    """
    pairs = keyword_pairs(word_sets, lexicon, (), small=small)
    return pairs.groupBy(*[c for c in pairs.columns if c != "rev_word"]).agg(F.array_sort(F.collect_list("rev_word")).alias("keywords"))


def filter_matches(matches: DataFrame, main_tag: str | None = None, sub_tags=None,
                   sheet_id: int | None = None, words=None) -> DataFrame:
    """Rows meeting every given condition, by exact case-sensitive equality; ``None`` skips one.

    A row with a null tag fails a tag condition. Duplicates stay.
    """
    cond = F.lit(True)
    if main_tag is not None:
        cond &= F.col("main_tag") == F.lit(main_tag)
    if sub_tags is not None:
        cond &= F.col("sub_tag").isin(list(sub_tags))
    if sheet_id is not None:
        cond &= F.col("sheet_id") == F.lit(sheet_id)
    if words is not None:
        cond &= F.col("rev_word").isin(list(words))
    return matches.where(cond)


def unmatchable_entries(lexicon: DataFrame) -> DataFrame:
    """Lexicon rows whose keyword can never equal a match key, with the ``reason``.

    ``null`` for a missing or empty keyword, ``lower_case`` when it has a lower-case ASCII letter,
    ``other_character`` for anything else outside A-Z and 0-9 (spaces, hyphens, accents).
    """
    key = F.col("rev_word")
    reason = (F.when(key.isNull() | (key == F.lit("")), F.lit("null"))
              .when(key.rlike("[a-z]"), F.lit("lower_case"))
              .when(key.rlike(UNMATCHABLE_CHARACTER), F.lit("other_character")))
    return (lexicon.select("rev_word", "main_tag", "sub_tag", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


__all__ = ["WORD_COLUMNS", "filter_matches", "item_keywords", "keyword_pairs", "keyword_tags", "match_lexicon",
           "match_lexicon_distinct", "unmatchable_entries"]
