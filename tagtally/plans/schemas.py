"""Schemas of the written snapshots and exports, used to read them back with exact types."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ITEM_SCHEMA = StructType([
    StructField("sheet_id", IntegerType()),
    StructField("sheet_name", StringType()),
    StructField("modified_date", TimestampType()),
    StructField("item_id", IntegerType()),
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

QUARANTINE_SCHEMA = StructType([
    StructField("sheet_id", IntegerType()),
    StructField("item_id", IntegerType()),
    StructField("sheet_name", StringType()),
    StructField("category_raw", StringType()),
    StructField("style_name", StringType()),
    StructField("product_description", StringType()),
])

WORD_SCHEMA = StructType([
    StructField("sheet_id", IntegerType()),
    StructField("item_id", IntegerType()),
    StructField("word_position", IntegerType()),
    StructField("word", StringType()),
])

MATCH_SCHEMA = StructType([
    StructField("sheet_id", IntegerType()),
    StructField("item_id", IntegerType()),
    StructField("word_position", IntegerType()),
    StructField("word", StringType()),
    StructField("rev_word", StringType()),
    StructField("main_tag", StringType()),
    StructField("sub_tag", StringType()),
    StructField("entry_note", StringType()),
])



def match_schema(lexicon) -> StructType:
    """Columns of a match table: the word columns, ``rev_word``, then the other lexicon columns."""
    extra = [f for f in lexicon.schema.fields if f.name != "rev_word"]
    return StructType(list(WORD_SCHEMA.fields) + [StructField("rev_word", StringType())] + extra)


REPORT_EXPORT_SCHEMA = StructType([
    StructField("sub_tag", StringType()),
    StructField("rev_word", StringType()),
    StructField("number_items_containing", LongType()),
    StructField("label", StringType()),
])
