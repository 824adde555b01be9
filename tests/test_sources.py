"""Sources and sinks: catalog listing, schema checks, snapshots and CSV exports round trip."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tagtally.functions.numbering import global_row_number
from tagtally.sources.listings import union_sheets

from tagtally.operators.reports import N
from tagtally.plans.schemas import ITEM_SCHEMA
from tagtally.sources.catalog import list_workbook_files, sheet_catalog
from tagtally.sources.snapshots import (
    export_matches_csv,
    export_reports,
    load_snapshot,
    read_matches_csv,
    read_reports,
    save_snapshot,
)
from tagtally.sources.tables import read_table
from tagtally.plans.schemas import REPORT_EXPORT_SCHEMA


def test_catalog_from_a_folder(spark, scratch):
    for name, size in [("b.xlsx", 10), ("a.xlsx", 10), ("~$a.xlsx", 5), ("notes.csv", 10),
                       ("empty.xlsx", 0), ("A.xlsx", 3), ("c.XLSX", 4)]:
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(b"x" * size)
    catalog = sheet_catalog(list_workbook_files(spark, scratch)).collect()
    assert [(r.sheet_id, r.sheet_name) for r in sorted(catalog)] == [
        (1, "A.xlsx"), (2, "a.xlsx"), (3, "b.xlsx")]


def test_catalog_numbers_many_workbooks_in_name_order(spark):
    count = 500_000
    # Made-up names in no particular order, each with its rank behind it.
    name = F.format_string("%06d.xlsx", "id")
    files = (spark.range(0, count, 1, 7).orderBy(F.xxhash64("id"))
             .select(name.alias("sheet_name"), F.timestamp_seconds("id").alias("modified_date"),
                     F.lit(1).cast("long").alias("size_bytes")))
    numbered = global_row_number(files, "sheet_name", "sheet_id", num_parts=9, small=False)
    rank = F.substring("sheet_name", 1, 6).cast("int") + 1
    row = numbered.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("sheet_id") != rank).alias("wrong"),
                       F.count_if(F.unix_timestamp("modified_date") != rank - 1).alias("moved")).first()
    assert (row.n, row.wrong, row.moved) == (count, 0, 0)


def test_numbering_with_nulls_and_an_empty_table(spark):
    rows = spark.createDataFrame([("b",), (None,), ("a",)], "name string")
    got = {r.name: r.n for r in global_row_number(rows, "name", "n", num_parts=3, small=False).collect()}
    assert got == {None: 1, "a": 2, "b": 3}
    assert not global_row_number(rows.where("false"), "name", "n", small=False).count()


def test_separately_loaded_sheets_need_the_same_columns(spark):
    one = spark.createDataFrame([(1, "x")], "a int, b string")
    assert union_sheets(one, one.select("b", "a")).count() == 2
    with pytest.raises(AnalysisException):
        union_sheets(one, one.select("a"))


def test_missing_column_names_the_file(spark, scratch):
    path = f"{scratch}/listings.parquet"
    spark.createDataFrame([("a.xlsx", 1)], "sheet_name string, row_index int").write.parquet(path)
    from tagtally.sources.listings import read_listings
    with pytest.raises(ValueError, match="listings.parquet.*category"):
        read_listings(spark, path)
    assert read_table(spark, path, required=["sheet_name"]).count() == 1


def test_snapshot_overwrites_and_prunes(spark, golden, scratch):
    items = golden.items
    path = f"{scratch}/items"
    save_snapshot(items, path)
    save_snapshot(items, path)
    back = load_snapshot(spark, path, ITEM_SCHEMA)
    assert back.schema == ITEM_SCHEMA
    assert sorted(back.collect()) == sorted(items.collect())
    one = load_snapshot(spark, path, ITEM_SCHEMA, sheet_id=5)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sheet_id" in plan
    assert {r.sheet_id for r in one.collect()} == {5}
    assert load_snapshot(spark, path, ITEM_SCHEMA, sheet_id=99).count() == 0


def test_match_csv_round_trip(spark, scratch):
    # Made-up match rows whose texts need quoting, doubling or exact white space.
    rows = [(1, 2, 3, "plain", "PLAIN", "Attributes", "Colour", None),
            (1, 2, 4, "w", "W", "Attr, with comma", 'quote "inside"', "line\nbreak"),
            (2, 1, 1, "x", "X", "  padded  ", "", "NA-ish"),
            (3, 1, 7, "y", "Y", None, None, None)]
    cols = ["sheet_id", "item_id", "word_position", "word", "rev_word", "main_tag", "sub_tag",
            "entry_note"]
    df = spark.createDataFrame(rows, "sheet_id int, item_id int, word_position int, word string, "
                                     "rev_word string, main_tag string, sub_tag string, "
                                     "entry_note string")
    export_matches_csv(df, f"{scratch}/csv")
    back = read_matches_csv(spark, f"{scratch}/csv", cols).collect()
    expected = [tuple(None if v is None else str(v) for v in r) for r in rows]
    assert sorted(map(tuple, back), key=str) == sorted(expected, key=str)
    text = "".join(open(p).read() for p in glob.glob(f"{scratch}/csv/*.csv"))
    assert text.startswith(",".join(cols) + "\n")
    assert '"quote ""inside"""' in text and ",NA\n" in text and "  padded  " in text


def test_report_export_sorted_per_sub_tag(spark, scratch):
    report = spark.createDataFrame(
        [("Pattern", "B", 3), ("Pattern", "A", 3), ("Pattern", "C", 9), ("Part", "Z", 1),
         ("Part", "Y", 2)], f"sub_tag string, rev_word string, {N} bigint")
    report = report.withColumn("label", F.concat_ws(", ", "rev_word", F.col(N).cast("string")))
    export_reports(report, f"{scratch}/reports")
    export_reports(report, f"{scratch}/reports")
    for tag, order in [("Pattern", ["C", "A", "B"]), ("Part", ["Y", "Z"])]:
        files = sorted(glob.glob(f"{scratch}/reports/sub_tag={tag}/*.csv"))
        lines = [ln for p in files for ln in open(p).read().splitlines()[1:]]
        assert [ln.split(",")[0] for ln in lines] == order
    back = read_reports(spark, f"{scratch}/reports", REPORT_EXPORT_SCHEMA)
    assert back.count() == 5
    assert {(r.sub_tag, r.rev_word, r.label) for r in back.collect()} >= {("Pattern", "C", "C, 9")}


def test_a_listing_file_without_a_column_fails_by_name(spark, scratch):
    from tagtally.sources.tables import missing_columns_by_file, require_columns_in_every_file

    folder = f"{scratch}/listings.parquet"
    full = spark.createDataFrame([("a.xlsx", 1, "x")], "sheet_name string, row_index int, brand string")
    full.write.parquet(f"{folder}/part=1")
    full.drop("brand").write.parquet(f"{folder}/part=2")
    required = ["sheet_name", "row_index", "brand"]
    bad = missing_columns_by_file(spark, folder, required).collect()
    assert bad and all("part=2" in r.path and r.missing == ["brand"] for r in bad)
    with pytest.raises(ValueError, match=r"part=2/.*\.parquet: missing required column\(s\) brand"):
        require_columns_in_every_file(spark, folder, required)
    require_columns_in_every_file(spark, f"{folder}/part=1", required)
