"""The keyword lexicon: keyword-to-tag entries kept by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.sources.tables import read_table

LEXICON_KEY = "rev_word"
LEXICON_REQUIRED = ["rev_word", "main_tag", "sub_tag"]


def read_lexicon(spark: SparkSession, path: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """The lexicon as stored: no trimming, case folding or de-duplication; extra columns kept."""
    return read_table(spark, path, required=LEXICON_REQUIRED, fmt=fmt, options=options)


def lexicon_tag_counts(lexicon: DataFrame) -> DataFrame:
    """Per ``(main_tag, sub_tag)``: ``entries`` (rows, repeats included) and ``keywords``
    (distinct non-null keywords). Null tags form their own group; case separates groups."""
    return lexicon.groupBy("main_tag", "sub_tag").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct(LEXICON_KEY).alias("keywords"))
