"""Streaming ingest and running counts equal the batch results, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tagtally.operators.items import load_items
from tagtally.operators.reports import FULL_KEY, attribute_frequency
from tagtally.streaming.frequency import KeywordCountStream
from tagtally.streaming.items import ItemStream, listing_stream


def arrive(listings, source, part):
    chunk = F.pmod(F.xxhash64("sheet_name", "row_index"), F.lit(3))
    listings.where(chunk == F.lit(part)).coalesce(1).write.mode("append").parquet(source)


# The second case delivers part 1 again in a file of its own: copies of rows already seen.
@pytest.mark.parametrize("arrivals", [([2, 0], [1]), ([0, 1, 2], [1])])
def test_item_stream_and_counts(spark, golden, scratch, arrivals):
    source = f"{scratch}/source"
    counts = KeywordCountStream(spark, f"{scratch}/table", golden.stopwords, golden.lexicon)
    for parts in arrivals:
        for part in parts:
            arrive(golden.listings, source, part)
        counts.start(listing_stream(spark, source, files_per_batch=1), f"{scratch}/checkpoint",
                     available_now=True).awaitTermination()
    assert sorted(counts.current_items(golden.catalog).collect()) == sorted(golden.items.collect())
    batch = attribute_frequency(golden.matches, None, FULL_KEY)
    assert sorted(counts.current(golden.catalog).collect()) == sorted(batch.collect())
    # A workbook that the catalog lists only after its rows arrived counts from then on.
    some = golden.catalog.where("sheet_id < 4")
    fewer = attribute_frequency(golden.matches.where("sheet_id < 4"), None, FULL_KEY)
    assert sorted(counts.current(some).collect()) == sorted(fewer.collect())


def test_late_rows_renew_ids_but_copy_no_texts(spark, golden, scratch):
    items = ItemStream(spark, f"{scratch}/table")
    late = F.col("row_index") == 2
    first = golden.listings.where(~late)
    for batch_id, (batch, arrived) in enumerate([(first.unionByName(first), first), (golden.listings.where(late), golden.listings)]):
        items.process_batch(batch, batch_id)
        expected = load_items(arrived, golden.catalog).items
        assert sorted(items.current_items(golden.catalog).collect()) == sorted(expected.collect())
        assert "product_description" not in spark.read.parquet(items.stored).columns


def test_streams_without_results(spark, golden, scratch):
    # Made-up arrivals: first a batch without any category, then items whose words match nothing.
    source = f"{scratch}/source"
    no_words = golden.lexicon.where("rev_word = 'none'")
    counts = KeywordCountStream(spark, f"{scratch}/table", golden.stopwords, no_words)
    blank = golden.listings.where("sheet_name = 'sheet1.xlsx'").withColumn("category", F.lit(" "))
    for rows, expected in ((blank, 0), (golden.listings.where("sheet_name = 'sheet2.xlsx'"), 1)):
        rows.write.mode("append").parquet(source)
        counts.start(listing_stream(spark, source), f"{scratch}/checkpoint", available_now=True).awaitTermination()
        assert counts.current_items(golden.catalog).count() == expected
        assert counts.current(golden.catalog).collect() == []


def test_files_do_not_grow_with_workbooks(spark, golden, scratch):
    source, folders = f"{scratch}/source", 2
    counts = KeywordCountStream(spark, f"{scratch}/table", golden.stopwords, golden.lexicon, folders)
    golden.listings.repartition(4).write.parquet(source)
    counts.start(listing_stream(spark, source), f"{scratch}/checkpoint", available_now=True).awaitTermination()
    for path in (f"{counts.landing}/batch_id=0", counts.stored, counts.counts):
        files = [name for _, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
        assert 0 < len(files) <= folders
    assert sorted(counts.current_items(golden.catalog).collect()) == sorted(golden.items.collect())
