"""What jobs read, and the order in which reports return."""

from __future__ import annotations

import re

import pytest

from tagtally.operators.items import attach_provenance
from tagtally.operators.matching import unmatchable_entries
from tagtally.operators.reports import N, sort_by_frequency
from tagtally.plans import jobs
from tagtally.sources.catalog import list_workbook_files, sheet_catalog


@pytest.mark.parametrize("job", ["first_sheets_ingest", "filter_matches", "sheet_subtag_coverage", "sheet_attribute_frequency",
                                 "sheet_colour_frequency", "sheet_part_frequency", "sheet_part_treemap_data"])
def test_only_the_wanted_workbooks_are_scanned(spark, golden_dir, job):
    plan = getattr(jobs, job)(spark, golden_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "product_description" in line]
    assert scans and all(re.search(r"PushedFilters: \[.*(In|EqualTo)\(sheet_name", line) for line in scans)


def test_listings_are_scanned_once(spark, golden_dir):
    plan = jobs.pattern_frequency(spark, golden_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and re.search("row_index|product_description", line)]
    assert len(scans) == 1


def test_provenance_is_repeated_on_every_row(golden):
    rows = attach_provenance(golden.listings, golden.catalog, small=False)
    assert {(r.sheet_id, r.sheet_name) for r in rows.collect()} == {(k, f"sheet{k}.xlsx") for k in range(1, 6)}
    assert rows.count() == golden.listings.where("sheet_name != 'sheet6.xlsx'").count()


def test_reports_return_in_order(spark, golden_dir):
    rows = jobs.sorted_keyword_report(spark, golden_dir).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.rev_word, r[N]) for r in rows] == sorted(((r.rev_word, r[N]) for r in rows), key=lambda r: (-r[1], r[0]))
    report = spark.createDataFrame([("B", 2), ("C", 5), ("A", 2)], f"rev_word string, {N} long")
    assert [r.rev_word for r in sort_by_frequency(report).collect()] == ["C", "A", "B"]


def test_a_saved_snapshot_is_used_again(spark, golden_dir, scratch):
    jobs.save_item_snapshot(spark, golden_dir, scratch)
    saved = spark.read.parquet(scratch).inputFiles()
    assert jobs.load_sheet_snapshot(spark, golden_dir, scratch).count() == 1
    assert sorted(spark.read.parquet(scratch).inputFiles()) == sorted(saved)


def test_keywords_that_end_in_a_line_break_never_match(spark):
    lexicon = spark.createDataFrame([("TUNIC\n", "Product", "Type"), ("TUNIC", "Product", "Type")],
                                    "rev_word string, main_tag string, sub_tag string")
    assert [(r.rev_word, r.reason) for r in unmatchable_entries(lexicon).collect()] == [("TUNIC\n", "other_character")]


def test_workbooks_with_an_underscore_are_listed(spark, tmp_path):
    for name in ("_x.xlsx", "a.xlsx"):
        (tmp_path / name).write_bytes(b"made up")
    catalog = sheet_catalog(list_workbook_files(spark, str(tmp_path)))
    assert [(r.sheet_id, r.sheet_name) for r in catalog.orderBy("sheet_id").collect()] == [(1, "_x.xlsx"), (2, "a.xlsx")]
