"""Column expressions for spreadsheet cells and words.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters a spreadsheet reader strips from both ends of a text cell: space, tab, line feed and
#: carriage return.
CELL_PADDING = " \t\n\r"

#: The characters of a word, one by one: Java looks single characters up in a table, which cleans a text about
#: eight times as fast as testing the ranges ``a-zA-Z0-9``.
_WORD_CHARACTERS = string.ascii_letters + string.digits

#: Everything but ASCII letters, digits and the space character. Deleting these from a whole text
#: leaves the spaces, so splitting afterwards gives the same pieces at the same positions as
#: splitting first and cleaning each piece.
NOT_WORD_OR_SPACE = f"[^{_WORD_CHARACTERS} ]"

#: Everything but ASCII letters and digits, deleted from a single piece.
NOT_WORD = f"[^{_WORD_CHARACTERS}]"

DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_cell(c: str | Column) -> Column:
    """Trim :data:`CELL_PADDING` from both ends; an empty result becomes null."""
    trimmed = F.trim(_c(c), F.lit(CELL_PADDING))
    return F.when(trimmed != F.lit(""), trimmed)


def normalized_text(c: str | Column) -> Column:
    """Delete all but ASCII letters, digits and spaces, then lower-case.

    Deleting first matters: lower-casing first would turn a non-ASCII capital such as the dotted
    capital I into an ASCII letter that survives.
    """
    return F.lower(F.regexp_replace(_c(c), NOT_WORD_OR_SPACE, ""))


def normalized_piece(c: str | Column) -> Column:
    """One piece cleaned: all but ASCII letters and digits deleted, then lower-cased."""
    return F.lower(F.regexp_replace(_c(c), NOT_WORD, ""))


def normalized_pieces(c: str | Column) -> Column:
    """The normalized text split at every single U+0020, empty pieces included.

    Only the space separates pieces: tabs, line breaks, hyphens and punctuation are deleted and so
    fuse their neighbours (``a-line`` gives ``aline``). Piece ``i`` of the result is piece ``i`` of
    the raw text, cleaned. A null text gives a null array.
    """
    return F.split(normalized_text(c), " ", -1)


def match_key(c: str | Column) -> Column:
    """The lexicon join key of a normalized word: the word in upper case."""
    return F.upper(_c(c))


def space_count(c: str | Column) -> Column:
    """Number of U+0020 characters in the text (tabs and line breaks do not count)."""
    col = _c(c)
    return F.length(col) - F.length(F.replace(col, F.lit(" "), F.lit("")))


def label(word: str | Column, count: str | Column) -> Column:
    """Display label ``WORD, count``, the count in plain decimal."""
    return F.concat(_c(word), F.lit(", "), _c(count).cast("string"))


def strict_date(c: str | Column) -> Column:
    """Calendar date of a trimmed ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text, else null.

    Other layouts (``MM/dd/yyyy``, serial numbers, free text) and impossible dates give null
    instead of failing the job.
    """
    text = F.trim(_c(c), F.lit(CELL_PADDING))
    return (F.when(text.rlike(DATE_ONLY), F.try_to_date(text, "yyyy-MM-dd"))
             .when(text.rlike(DATE_TIME),
                   F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))))
