"""From item texts to word tables.

Two shapes are produced. Occurrence tables keep one row per word piece with its 1-based position
(the style-word and description-word snapshots, the union, the matches). Word sets keep one row per
distinct word of an item; because an item is a single row, that de-duplication happens inside the
row with ``array_distinct`` and needs no shuffle, and every distinct-item count over it becomes a
plain map-side-combined ``count``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.joins import maybe_broadcast
from tagtally.functions.text import match_key, normalized_piece, normalized_pieces, space_count

WORD_COLUMNS = ["sheet_id", "item_id", "word_position", "word"]
TEXT_FIELDS = ("style_name", "product_description")


def _empty():
    return F.array().cast("array<string>")


def _tag(field: str):
    """Element function pairing a word with the name of the field it came from."""
    return lambda w: F.struct(F.lit(field).alias("field"), w.alias("word"))


def split_words(items: DataFrame, text_col: str) -> DataFrame:
    """One row per non-empty normalized piece of ``text_col``: sheet, item, position, word.

    Positions count every piece, empty ones included, so they have gaps where punctuation-only
    pieces, double spaces or (later) stopwords were. Null texts give no rows.
    """
    return (items.select("sheet_id", "item_id",
                         F.posexplode(normalized_pieces(text_col)).alias("pos", "word"))
            .where(F.col("word") != F.lit(""))
            .select("sheet_id", "item_id", (F.col("pos") + 1).cast("int").alias("word_position"),
                    "word"))


def raw_pieces(items: DataFrame, text_col: str) -> DataFrame:
    """One row per U+0020-separated piece of ``text_col`` as written, empty ones included."""
    return items.select("sheet_id", "item_id",
                        F.posexplode(F.split(text_col, " ", -1)).alias("pos", "word")).select(
        "sheet_id", "item_id", (F.col("pos") + 1).cast("int").alias("word_position"), "word")


def normalize_words(pieces: DataFrame) -> DataFrame:
    """Clean each raw piece (see :func:`normalized_piece`) and drop pieces left empty.

    ``normalize_words(raw_pieces(items, c))`` equals :func:`split_words`, which cleans the whole
    text once before splitting instead of every piece.
    """
    return (pieces.withColumn("word", normalized_piece("word"))
            .where(F.col("word") != F.lit("")).select(*WORD_COLUMNS))


def sort_by_position(words_or_items: DataFrame) -> DataFrame:
    """Rows by sheet and item, and word tables also by position: a global sort, for output only."""
    keys = [c for c in ("sheet_id", "item_id", "word_position") if c in words_or_items.columns]
    return words_or_items.orderBy(*keys)


def remove_stopwords(words: DataFrame, stopwords: DataFrame, small: bool | None = None) -> DataFrame:
    """Drop words equal, byte for byte, to a stopword as stored; survivors keep their positions."""
    cols = words.columns
    return words.join(maybe_broadcast(stopwords.select("word"), small), "word",
                      "left_anti").select(*cols)


def extract_words(items: DataFrame, text_col: str, stopwords: DataFrame,
                  small: bool | None = None) -> DataFrame:
    """:func:`split_words` then :func:`remove_stopwords`."""
    return remove_stopwords(split_words(items, text_col), stopwords, small)


def add_match_key(words: DataFrame) -> DataFrame:
    """Add ``rev_word``, the upper-case lexicon key."""
    return words.withColumn("rev_word", match_key("word"))


def union_fields(style_words: DataFrame, description_words: DataFrame) -> DataFrame:
    """All style words then all description words (UNION ALL, no field column), keyed."""
    return add_match_key(style_words).unionByName(add_match_key(description_words))


def distinct_item_words(all_words: DataFrame) -> DataFrame:
    """Distinct ``sheet_id, item_id, rev_word`` of an occurrence table."""
    return all_words.select("sheet_id", "item_id", "rev_word").distinct()


def item_word_sets(items: DataFrame, stopwords: DataFrame, fields=TEXT_FIELDS,
                   keep: tuple[str, ...] = ("sheet_id", "item_id"),
                   small: bool | None = None) -> DataFrame:
    """One row per item and distinct non-stopword word of ``fields``: ``keep`` columns, word, key.

    Equal to the distinct ``(item, word)`` pairs of the occurrence tables, computed inside each row.
    """
    arrays = [F.coalesce(normalized_pieces(f), _empty()) for f in fields]
    words = F.array_distinct(F.concat(*arrays) if len(arrays) > 1 else arrays[0])
    exploded = (items.select(*keep, F.explode(words).alias("word"))
                .where(F.col("word") != F.lit("")))
    return add_match_key(remove_stopwords(exploded, stopwords, small))


def max_word_count(items: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """Per field: the largest number of U+0020-separated pieces (null when every value is null)."""
    aggs = [(F.max(space_count(f)) + 1).cast("int").alias(f) for f in fields]
    stack = ", ".join(f"'{f}', `{f}`" for f in fields)
    return items.agg(*aggs).select(F.expr(f"stack({len(fields)}, {stack})")
                                   .alias("field", "max_pieces"))


def field_word_sets(items: DataFrame, stopwords: DataFrame, fields=TEXT_FIELDS,
                    keep: tuple[str, ...] = ("sheet_id", "item_id"),
                    small: bool | None = None) -> DataFrame:
    """One row per item, field and distinct non-stopword word: ``keep``, ``field``, ``word``.

    All fields come from a single pass over the items (an array of tagged words per row).
    """
    tagged = F.concat(*[F.transform(F.array_distinct(F.coalesce(normalized_pieces(f), _empty())),
                                    _tag(f)) for f in fields])
    exploded = items.select(*keep, F.inline(tagged)).where(F.col("word") != F.lit(""))
    return remove_stopwords(exploded, stopwords, small)


def token_counts(items: DataFrame, stopwords: DataFrame, fields=TEXT_FIELDS,
                 small: bool | None = None, extracted: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per field: normalized words before (``words_before``) and after stopword removal.

    One pass over the items: every non-empty piece of every field is flagged by a left join
    against the distinct stopwords, then both counts come from one global aggregate.

    ``extracted`` may have each field's :func:`extract_words`, where those are saved: their rows are then counted
    and no piece of the texts is looked up again.
    """
    if extracted is not None:
        pieces = [F.coalesce(F.sum(F.array_size(F.array_remove(normalized_pieces(f), ""))), F.lit(0)).alias(f) for f in fields]
        stack = ", ".join(f"'{f}', `{f}`" for f in fields)
        before = items.agg(*pieces).select(F.expr(f"stack({len(fields)}, {stack})").alias("field", "words_before"))
        after = [extracted[f].agg(F.count(F.lit(1)).alias("words_after")).withColumn("field", F.lit(f)) for f in fields]
        return before.join(reduce(DataFrame.unionByName, after), "field")
    tagged = F.concat(*[F.transform(F.coalesce(normalized_pieces(f), _empty()), _tag(f))
                        for f in fields])
    pieces = items.select(F.inline(tagged)).where(F.col("word") != F.lit(""))
    flags = stopwords.select("word").distinct().withColumn("__stop", F.lit(True))
    flagged = pieces.join(maybe_broadcast(flags, small), "word", "left")
    aggs = []
    for i, f in enumerate(fields):
        this = F.col("field") == F.lit(f)
        aggs += [F.count_if(this).alias(f"b{i}"),
                 F.count_if(this & F.col("__stop").isNull()).alias(f"a{i}")]
    stack = ", ".join(f"'{f}', b{i}, a{i}" for i, f in enumerate(fields))
    return flagged.agg(*aggs).select(F.expr(f"stack({len(fields)}, {stack})")
                                     .alias("field", "words_before", "words_after"))
