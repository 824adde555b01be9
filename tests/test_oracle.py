"""Every named job against its reference SQL, on the small table folder and the odd one."""

from __future__ import annotations

import pytest

from tagtally.plans import jobs
from tagtally.plans import reference_sql as sql
from tests.oracle import assert_same_rows, duck

CASES = {
    jobs.sheet_catalog: sql.SHEET_CATALOG_SQL,
    jobs.ingest_listings: sql.ITEMS_SQL,
    jobs.first_sheets_ingest: sql.FIRST_SHEETS_ITEMS_SQL,
    jobs.sheet_row_reconciliation: sql.SHEET_ROW_RECONCILIATION_SQL,
    jobs.quarantine_blank_category: sql.QUARANTINE_SQL,
    jobs.save_item_snapshot: sql.ITEMS_SQL,
    jobs.load_sheet_snapshot: sql.SHEET_FOUR_ITEMS_SQL,
    jobs.parse_extract_date: sql.PARSED_EXTRACT_DATES_SQL,
    jobs.read_lexicon: sql.LEXICON_TAG_COUNTS_SQL,
    jobs.lexicon_unmatchable_entries: sql.UNMATCHABLE_ENTRIES_SQL,
    jobs.build_keyword_matches: sql.MATCHES_SQL,
    jobs.export_matches_csv: sql.MATCHES_AS_TEXT_SQL,
    jobs.match_lexicon_distinct: sql.DISTINCT_ITEM_MATCHES_SQL,
    jobs.filter_matches: sql.SHEET_FIVE_COLOUR_PART_MATCHES_SQL,
    jobs.tunic_item_count: sql.TUNIC_ITEM_COUNT_SQL,
    jobs.off_shoulder_variant_counts: sql.OFF_SHOULDER_COUNTS_SQL,
    jobs.cold_shoulder_variant_counts: sql.COLD_SHOULDER_COUNTS_SQL,
    jobs.spelling_variant_counts: sql.SPELLING_VARIANT_COUNTS_SQL,
    jobs.item_keyword_profile: sql.ITEM_KEYWORD_PROFILE_SQL,
    jobs.add_report_labels: sql.STYLE_LABELS_SQL,
    jobs.sorted_keyword_report: sql.RANKED_PATTERN_ITEMS_SQL,
    jobs.pattern_treemap_data: sql.PATTERN_TREEMAP_SQL,
    jobs.attribute_treemap_data: sql.ATTRIBUTE_TREEMAP_SQL,
    jobs.sheet_part_treemap_data: sql.SHEET_PART_TREEMAP_SQL,
    jobs.export_attribute_reports: sql.EXPORTED_REPORTS_SQL,
    jobs.keyword_analysis_run: sql.PATTERN_ITEMS_SQL,
    jobs.pattern_frequency_by_item_id: sql.PATTERN_BY_ITEM_ID_SQL,
    jobs.pattern_frequency: sql.PATTERN_ITEMS_SQL,
    jobs.material_frequency_by_item_id: sql.MATERIAL_BY_ITEM_ID_SQL,
    jobs.structure_frequency_by_item_id: sql.STRUCTURE_BY_ITEM_ID_SQL,
    jobs.look_frequency_by_item_id: sql.LOOK_BY_ITEM_ID_SQL,
    jobs.person_frequency_by_item_id: sql.PERSON_BY_ITEM_ID_SQL,
    jobs.style_frequency_by_item_id: sql.STYLE_BY_ITEM_ID_SQL,
    jobs.shape_frequency_by_item_id: sql.SHAPE_BY_ITEM_ID_SQL,
    jobs.part_frequency: sql.PART_ITEMS_SQL,
    jobs.attribute_frequency_all_subtags: sql.ALL_SUBTAG_ITEMS_SQL,
    jobs.attribute_frequency_by_item_id_all: sql.ALL_SUBTAG_BY_ITEM_ID_SQL,
    jobs.approx_attribute_frequency: sql.ALL_SUBTAG_ESTIMATE_SQL,
    jobs.sheet_subtag_coverage: sql.SHEET_FIVE_SUBTAG_COVERAGE_SQL,
    jobs.subtag_coverage_by_sheet: sql.SUBTAG_COVERAGE_BY_SHEET_SQL,
    jobs.sheet_attribute_frequency: sql.SHEET_FIVE_ATTRIBUTES_SQL,
    jobs.sheet_colour_frequency: sql.SHEET_FIVE_COLOUR_SQL,
    jobs.sheet_part_frequency: sql.SHEET_FIVE_PART_SQL,
    jobs.keyword_frequency_by_sheet: sql.KEYWORDS_BY_SHEET_SQL,
    jobs.attribute_frequency_by_brand: sql.KEYWORDS_BY_BRAND_SQL,
    jobs.attribute_frequency_by_category: sql.KEYWORDS_BY_CATEGORY_SQL,
    jobs.keyword_sheet_spread: sql.KEYWORD_SHEET_SPREAD_SQL,
    jobs.extract_style_words: sql.STYLE_WORDS_SQL,
    jobs.extract_description_words: sql.DESCRIPTION_WORDS_SQL,
    jobs.max_word_count: sql.MAX_PIECES_SQL,
    jobs.token_counts: sql.TOKEN_COUNTS_SQL,
    jobs.style_word_frequency: sql.STYLE_WORD_BY_ITEM_ID_SQL,
    jobs.description_word_frequency: sql.DESCRIPTION_WORD_BY_ITEM_ID_SQL,
    jobs.word_frequency_by_item: sql.WORD_ITEMS_BY_FIELD_SQL,
    jobs.union_item_words: sql.ALL_WORDS_SQL,
    jobs.distinct_item_words: sql.DISTINCT_ITEM_WORDS_SQL,
    jobs.approx_description_word_frequency: sql.DESCRIPTION_WORD_ESTIMATE_SQL,
}

#: Jobs also checked on the table copy with nulls, repeated rows and repeated keys.
ODD_CASES = (jobs.ingest_listings, jobs.sheet_row_reconciliation, jobs.quarantine_blank_category,
             jobs.read_lexicon, jobs.lexicon_unmatchable_entries, jobs.build_keyword_matches,
             jobs.spelling_variant_counts, jobs.attribute_frequency_all_subtags,
             jobs.attribute_frequency_by_brand, jobs.token_counts, jobs.word_frequency_by_item,
             jobs.parse_extract_date)


@pytest.fixture(scope="module")
def small(data_root):
    folder = f"{data_root}/sf0.001"
    return folder, duck(folder)


@pytest.fixture(scope="module")
def odd(data_root):
    folder = f"{data_root.rstrip('/')}/odd"
    return folder, duck(folder)


@pytest.mark.parametrize("job", list(CASES), ids=lambda f: f.__name__)
def test_matches_reference_sql(spark, small, job):
    folder, con = small
    assert_same_rows(job(spark, folder), con, CASES[job])


@pytest.mark.parametrize("job", ODD_CASES, ids=lambda f: f.__name__)
def test_odd_tables(spark, odd, job):
    folder, con = odd
    assert_same_rows(job(spark, folder), con, CASES[job])
