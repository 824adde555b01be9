"""Running items-per-keyword counts while listing rows stream in.

The counts are kept per workbook, beside the item table that :class:`~tagtally.streaming.items.ItemStream`
maintains. A batch recounts the workbooks in the folders it touched, from their items, so a row that is delivered again
or late changes nothing it should not, and no state grows with the rows seen. The catalog is applied when
the counts are read: a workbook may be listed after its rows have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.joins import maybe_broadcast
from tagtally.operators.matching import keyword_pairs
from tagtally.operators.reports import N
from tagtally.operators.words import item_word_sets
from tagtally.streaming.items import FOLDER, FOLDERS, ItemStream, replace_folders

COUNTS_SCHEMA = f"sheet_name string, sub_tag string, rev_word string, {N} long, {FOLDER} int"


class KeywordCountStream(ItemStream):
    """The item table under ``out_dir`` and its items per keyword and workbook."""

    def __init__(self, spark: SparkSession, out_dir: str, stopwords: DataFrame, lexicon: DataFrame,
                 folders: int = FOLDERS):
        super().__init__(spark, out_dir, folders)
        self.stopwords, self.lexicon = stopwords, lexicon
        self.counts = f"{self.root}/counts"

    def rebuild(self, touched: list[int]) -> None:
        super().rebuild(touched)
        words = item_word_sets(self.items(touched), self.stopwords, keep=(FOLDER, "sheet_name", "item_id"))
        pairs = keyword_pairs(words, self.lexicon)
        replace_folders(pairs.groupBy(FOLDER, "sheet_name", "sub_tag", "rev_word").agg(F.count(F.lit(1)).alias(N)), self.counts)

    def current(self, catalog: DataFrame) -> DataFrame:
        """``sub_tag, rev_word, number_items_containing`` over the workbooks of ``catalog``."""
        counts = self.spark.read.schema(COUNTS_SCHEMA).parquet(self.counts)
        return (counts.join(maybe_broadcast(catalog.select("sheet_name")), "sheet_name", "left_semi")
                .groupBy("sub_tag", "rev_word").agg(F.sum(N).alias(N)))
