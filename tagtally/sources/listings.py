"""Listing rows as a spreadsheet reader returns them, one row per data row of a workbook."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tagtally.sources.tables import read_table

LISTING_SCHEMA = StructType([
    StructField("sheet_name", StringType()),
    StructField("row_index", IntegerType()),
    StructField("category", StringType()),
    StructField("brand", StringType()),
    StructField("retailer", StringType()),
    StructField("style_name", StringType()),
    StructField("color", StringType()),
    StructField("currency", StringType()),
    StructField("original_price", DoubleType()),
    StructField("markdown_pct", DoubleType()),
    StructField("extract_date_raw", StringType()),
    StructField("product_description", StringType()),
])


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Listing rows of ``path`` by :data:`LISTING_SCHEMA`; a missing column fails naming the file."""
    return read_table(spark, path, LISTING_SCHEMA)


def union_sheets(*frames: DataFrame) -> DataFrame:
    """Rows of separately loaded workbooks appended by column name, duplicates kept.

    A folder read in one scan needs no union; this is for frames loaded one by one. A frame that lacks
    a column of the others fails.
    """
    return reduce(lambda a, b: a.unionByName(b), frames)
