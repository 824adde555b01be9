"""Exact de-duplication by progressive refinement.

Texts can only be equal if their lengths are, and then their first characters. Each level looks at
a little more of the texts that the level before could not tell apart; only texts that still have a
possible twin are read and hashed in full.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import may_match, with_group_facts, without

#: Characters compared at the second level.
PREFIX_CHARS = 64


def normalized(text: str | Column) -> Column:
    """The compared form of a text: A-Z in lower case, all else as it is; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _marked(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`mark_exact_copies`: those that surely have no twin, and the others."""
    docs = without(docs, ["keep_id", "group_size", "kept", "text_sha256"], (id_col, text_col))
    text = F.coalesce(F.col(text_col), F.lit(""))
    length = F.octet_length(text)
    start = F.struct(length, normalized(F.substring(text, 1, PREFIX_CHARS)))
    same_length = may_match(docs, length, times=2)(length)
    same_start = may_match(docs.where(same_length), start, times=2)(start)
    open_ = same_length & same_start

    alone = docs.where(~open_).select(
        "*", F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.lit(None).cast("string").alias("text_sha256"))
    hashed = docs.where(open_).withColumn("text_sha256", F.sha2(normalized(text_col), 256))
    grouped = with_group_facts(hashed, ["text_sha256"], id_col,
                               keep_id=F.max(id_col), group_size=F.count(F.lit(1)))
    grouped = grouped.withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
    return alone, grouped


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the group of equal texts that each row belongs to.

    Adds ``keep_id`` (the largest id of the group), ``group_size``, ``kept`` (whether this row is the
    one that stays) and ``text_sha256`` (of the normalized text; null where the text has no twin and
    so was never hashed). Texts are equal when :func:`normalized` makes them so.

    A null text equals an empty one. A null id is smaller than any other. Rows that repeat an id and
    a text are copies like any others and are all kept or dropped together. An empty table gives an
    empty result. Columns of ``docs`` named like an added one are replaced.
    """
    alone, grouped = _marked(docs, id_col, text_col)
    return alone.unionByName(grouped)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of :func:`mark_exact_copies`, with the columns of ``docs``.

    It is the one with the largest id; of rows that repeat this id, the one whose text sorts first.
    """
    alone, grouped = _marked(docs, id_col, text_col)
    one = grouped.where("kept").groupBy("text_sha256").agg(
        F.min_by(F.struct(*docs.columns), F.struct(text_col)).alias("row"))
    return alone.select(*docs.columns).union(one.select("row.*"))
