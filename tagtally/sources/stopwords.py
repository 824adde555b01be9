"""Stopword lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tagtally.sources.tables import read_table

#: Words of Spark's English stopword list that the classic 174-word English list does not have.
NOT_IN_CLASSIC_LIST = ("s", "t", "can", "will", "just", "don", "now")


def default_stopwords(spark: SparkSession) -> DataFrame:
    """The classic 174-word English list as a ``word`` table, derived from Spark's own list.

    Entries with apostrophes are kept as they are; they can never equal a normalized word, which is
    the behaviour analyses built on that list rely on.
    """
    from pyspark.ml.feature import StopWordsRemover

    words = [w for w in StopWordsRemover.loadDefaultStopWords("english")
             if w not in NOT_IN_CLASSIC_LIST]
    return spark.createDataFrame([(w,) for w in words], "word string")


STOPWORD_SCHEMA = StructType([StructField("word", StringType())])


def read_stopwords(spark: SparkSession, path: str, fmt: str = "parquet",
                   trusted: bool = False) -> DataFrame:
    """A stored stopword table with a ``word`` column, taken exactly as stored."""
    return read_table(spark, path, STOPWORD_SCHEMA, fmt=fmt, trusted=trusted)
