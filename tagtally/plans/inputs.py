"""The input tables of a keyword analysis and the steps derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tagtally.functions.joins import fits_broadcast, spread_small_input
from tagtally.operators.items import ItemLoad, load_items
from tagtally.operators.matching import keyword_pairs, match_lexicon
from tagtally.operators.words import TEXT_FIELDS, extract_words, item_word_sets, union_fields
from tagtally.sources.catalog import FILES_SCHEMA, sheet_catalog
from tagtally.sources.lexicon import read_lexicon
from tagtally.sources.listings import read_listings
from tagtally.sources.stopwords import read_stopwords
from tagtally.sources.tables import read_table

VARIANT_SCHEMA = StructType([StructField("group_name", StringType()),
                             StructField("spelling", StringType())])

#: File names of the input tables inside a table folder.
TABLE_FILES = {
    "sheet_files": "sheet_files.parquet",
    "listings": "listings.parquet",
    "lexicon": "lexicon_entries.parquet",
    "stopwords": "stopword_list.parquet",
    "variants": "spelling_variants.parquet",
}


class KeywordJob:
    """Inputs of one analysis and its derived tables, each built once and lazily.

    ``sheet_files`` lists the export folder (``sheet_name, modified_date, size_bytes``),
    ``listings`` holds the workbook rows, ``lexicon`` the keyword entries and ``stopwords`` the
    word list. ``limit`` restricts the load to the first workbooks of the catalog, ``sheet_ids`` to
    those named; only their listing rows are read then.
    ``listing_files`` names the Parquet files behind ``listings``, whose columns a full run checks
    file by file.
    """

    def __init__(self, spark: SparkSession, sheet_files: DataFrame, listings: DataFrame,
                 stopwords: DataFrame, lexicon: DataFrame, variants: DataFrame | None = None,
                 limit: int | None = None, listing_files: str | None = None,
                 sheet_ids: list[int] | None = None):
        self.spark = spark
        self.sheet_files = sheet_files
        self.listings = listings
        self.stopwords = stopwords
        self.lexicon = lexicon
        self.variants = variants
        self.limit = limit
        self.sheet_ids = sheet_ids
        #: Where the listing rows are stored as Parquet, when they come from files.
        self.listing_files = listing_files

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, limit: int | None = None,
                    sheet_ids: list[int] | None = None) -> "KeywordJob":
        """Load the five input tables from ``folder`` (see :data:`TABLE_FILES`)."""
        folder = folder.rstrip("/")
        path = {k: f"{folder}/{v}" for k, v in TABLE_FILES.items()}
        return cls(spark,
                   sheet_files=read_table(spark, path["sheet_files"], FILES_SCHEMA, trusted=True),
                   listings=read_listings(spark, path["listings"]),
                   stopwords=read_stopwords(spark, path["stopwords"], trusted=True),
                   lexicon=read_lexicon(spark, path["lexicon"]),
                   variants=read_table(spark, path["variants"], VARIANT_SCHEMA, trusted=True),
                   limit=limit, listing_files=path["listings"], sheet_ids=sheet_ids)

    # -- sizes of the small sides, checked once ------------------------------------------------
    @cached_property
    def stopwords_small(self) -> bool:
        return fits_broadcast(self.stopwords)

    @cached_property
    def lexicon_small(self) -> bool:
        return fits_broadcast(self.lexicon)

    # -- load -----------------------------------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        # Not cached: the catalog is one row per workbook and cheap to recompute, and a cached plan
        # would be reused by Spark for a later read of the same folder after its files changed.
        catalog = sheet_catalog(self.sheet_files, self.limit)
        return catalog if self.sheet_ids is None else catalog.where(F.col("sheet_id").isin(self.sheet_ids))

    @cached_property
    def load(self) -> ItemLoad:
        listings = self.listings
        if self.limit is not None or self.sheet_ids is not None:
            # A few names, looked up first: as literals they reach the scan of the listings.
            names = [r.sheet_name for r in self.catalog.select("sheet_name").collect()]
            listings = listings.where(F.col("sheet_name").isin(names))
        return load_items(listings, self.catalog)

    @cached_property
    def items(self) -> DataFrame:
        """Items, spread over all cores when the listing input is small (see
        :func:`tagtally.functions.joins.spread_small_input`)."""
        return spread_small_input(self.load.items, self.listings, ["sheet_id", "item_id"])

    # -- occurrence tables ------------------------------------------------------------------------
    def words(self, field: str, items: DataFrame | None = None) -> DataFrame:
        return extract_words(self.items if items is None else items, field, self.stopwords,
                             self.stopwords_small)

    @property
    def style_words(self) -> DataFrame:
        return self.words("style_name")

    @property
    def description_words(self) -> DataFrame:
        return self.words("product_description")

    @property
    def all_words(self) -> DataFrame:
        return union_fields(self.style_words, self.description_words)

    @property
    def matches(self) -> DataFrame:
        return match_lexicon(self.all_words, self.lexicon, self.lexicon_small)

    # -- per-item word sets ------------------------------------------------------------------------
    def word_sets(self, fields=TEXT_FIELDS, keep=("sheet_id", "item_id"),
                  items: DataFrame | None = None) -> DataFrame:
        return item_word_sets(self.items if items is None else items, self.stopwords, fields, keep,
                              self.stopwords_small)

    def pairs(self, tag_cols=("sub_tag",), main_tag: str | None = None,
              keep=("sheet_id", "item_id")) -> DataFrame:
        """Distinct (item, keyword, tags) rows; ``keep`` may add item columns such as brand."""
        return keyword_pairs(self.word_sets(keep=keep), self.lexicon, tag_cols, main_tag,
                             self.lexicon_small)
