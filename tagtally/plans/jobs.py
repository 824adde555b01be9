"""Named jobs: each takes a session and a folder of input tables and returns a DataFrame.

The folder holds ``sheet_files``, ``listings``, ``lexicon_entries``, ``stopword_list`` and
``spelling_variants`` as Parquet (see :data:`tagtally.plans.inputs.TABLE_FILES`). Jobs that write
snapshots or exports take an optional ``out_dir``; by default they write to a fresh folder under
the session's checkpoint folder and return what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators.items import ITEM_COLUMNS, parse_extract_date as parse_dates
from tagtally.operators.matching import (
    filter_matches as filter_rows,
    keyword_pairs,
    unmatchable_entries,
)
from tagtally.operators.reports import (
    ATTRIBUTE_SUB_TAGS,
    FULL_KEY,
    ITEM_ID_ONLY,
    N,
    add_label,
    attribute_frequency,
    count_items,
    item_keyword_profile as profile,
    keyword_item_count,
    keyword_sheet_spread as spread,
    rank_report,
    sheet_attribute_frequency as sheet_frequency,
    spelling_variant_counts as variant_counts,
    subtag_coverage,
    treemap_data,
    variant_item_counts,
)
from tagtally.operators.words import (
    WORD_COLUMNS,
    field_word_sets,
    max_word_count as max_pieces,
    token_counts as tokens,
    union_fields,
)
from tagtally.plans.inputs import KeywordJob
from tagtally.plans.pipeline import EXPORTED_BY_FULL_KEY, EXPORTED_BY_ITEM_ID, KeywordRun
from tagtally.plans.schemas import ITEM_SCHEMA, QUARANTINE_SCHEMA, WORD_SCHEMA, match_schema
from tagtally.session import new_work_dir
from tagtally.sources.lexicon import lexicon_tag_counts
from tagtally.sources.listings import LISTING_SCHEMA
from tagtally.sources.snapshots import (
    export_matches_csv as write_matches_csv,
    export_reports,
    is_complete,
    load_snapshot,
    read_matches_csv,
    read_reports,
    save_snapshot,
)
from tagtally.plans.schemas import REPORT_EXPORT_SCHEMA
from tagtally.sources.tables import require_columns_in_every_file

#: Spellings analysts look up together for off-the-shoulder and cold-shoulder styles.
OFF_SHOULDER_SPELLINGS = ("OFF THE SHOULDER", "OFFSHOULDER", "OFFTHESHOULDER", "OFF-THE-SHOULDER")
COLD_SHOULDER_SPELLINGS = ("COLD SHOULDER", "COLDSHOULDER")

#: Sub-tags charted as treemaps over all sheets (Part is charted from its full-key report).
CHARTED_BY_ITEM_ID = ("Pattern", "Material", "Structure", "Look", "Style", "Shape")

FIRST_SHEETS = 5
INSPECTED_SHEET = 4
REPORTED_SHEET = 5


def _job(spark: SparkSession, data_dir: str, limit: int | None = None,
         sheet_ids: list[int] | None = None) -> KeywordJob:
    return KeywordJob.from_folder(spark, data_dir, limit, sheet_ids)


def _reported(spark: SparkSession, data_dir: str) -> KeywordJob:
    return _job(spark, data_dir, sheet_ids=[REPORTED_SHEET])


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, name)


def _by_item_id(spark, data_dir, sub_tag: str) -> DataFrame:
    pairs = _job(spark, data_dir).pairs()
    return attribute_frequency(pairs, [sub_tag], ITEM_ID_ONLY).select("rev_word", N)


def _full_key(spark, data_dir, sub_tag: str) -> DataFrame:
    pairs = _job(spark, data_dir).pairs()
    return attribute_frequency(pairs, [sub_tag], FULL_KEY, distinct_rows=True).select(
        "rev_word", N)


# -- catalog and items ------------------------------------------------------------------------------

def sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item workbooks of the folder with their 1-based id and modification time."""
    return _job(spark, data_dir).catalog


def ingest_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All workbook rows as items; writes the item snapshot and returns it read back.

    Every listing file is first checked for the declared columns, so a file written without one
    fails the load by name instead of reading as nulls.
    """
    job = _job(spark, data_dir)
    require_columns_in_every_file(spark, job.listing_files, LISTING_SCHEMA.fieldNames())
    path = _out(spark, out_dir, "items")
    save_snapshot(job.items, path)
    return load_snapshot(spark, path, ITEM_SCHEMA)


def first_sheets_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the first five workbooks only; later workbooks are never read."""
    return _job(spark, data_dir, limit=FIRST_SHEETS).items


def sheet_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook: rows read, items kept and rows dropped for a missing category."""
    return _job(spark, data_dir).load.reconciliation


def quarantine_blank_category(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Rows dropped for a missing category, with their would-be ids, written to their own table."""
    path = _out(spark, out_dir, "quarantine")
    save_snapshot(_job(spark, data_dir).load.quarantine, path)
    return load_snapshot(spark, path, QUARANTINE_SCHEMA)


def save_item_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the item snapshot, replacing an earlier one, and read it back whole."""
    path = _out(spark, out_dir, "items")
    save_snapshot(_job(spark, data_dir).items, path)
    return load_snapshot(spark, path, ITEM_SCHEMA)


def load_sheet_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        sheet_id: int = INSPECTED_SHEET) -> DataFrame:
    """The saved items of one sheet, reading only that sheet's partition.

    A finished snapshot in ``out_dir`` is used as it is; without one, the items are saved first.
    """
    path = _out(spark, out_dir, "items")
    if not is_complete(spark, path):
        save_snapshot(_job(spark, data_dir).items, path)
    return load_snapshot(spark, path, ITEM_SCHEMA, sheet_id=sheet_id)


def parse_extract_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's extraction stamp with its parsed date (null when not a valid date)."""
    return parse_dates(_job(spark, data_dir).items)


# -- lexicon and matches --------------------------------------------------------------------------

def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and distinct keywords per (main tag, sub-tag) of the lexicon as stored."""
    return lexicon_tag_counts(_job(spark, data_dir).lexicon)


def lexicon_unmatchable_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon entries that can never match a word, with the reason."""
    return unmatchable_entries(_job(spark, data_dir).lexicon)


def build_keyword_matches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every word occurrence tagged with each entry of its key; saved and exported as CSV."""
    root = _out(spark, out_dir, "matches")
    job = _job(spark, data_dir)
    save_snapshot(job.matches, f"{root}/matches")
    matches = load_snapshot(spark, f"{root}/matches", match_schema(job.lexicon))
    write_matches_csv(matches, f"{root}/matches_csv")
    return matches


def export_matches_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The match CSV export read back as text."""
    path = _out(spark, out_dir, "matches_csv")
    job = _job(spark, data_dir)
    write_matches_csv(job.matches, path)
    return read_matches_csv(spark, path, match_schema(job.lexicon).fieldNames())


def match_lexicon_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's distinct keywords paired with every lexicon entry of the keyword."""
    job = _job(spark, data_dir)
    lex = job.lexicon
    extra = [c for c in lex.columns if c != "rev_word"]
    sets = job.word_sets()
    return (sets.join(F.broadcast(lex) if job.lexicon_small else lex, "rev_word")
            .select("sheet_id", "item_id", "rev_word", *extra))


def filter_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of sheet 5 under main tag Attributes and sub-tags Colour or Part."""
    return filter_rows(_reported(spark, data_dir).matches, main_tag="Attributes",
                       sub_tags=["Colour", "Part"], sheet_id=REPORTED_SHEET)


# -- keyword lookups --------------------------------------------------------------------------------

def tunic_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items mentioning the keyword TUNIC."""
    pairs = _job(spark, data_dir).pairs(tag_cols=())
    return keyword_item_count(pairs, "TUNIC", FULL_KEY, distinct_rows=True)


def off_shoulder_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per off-the-shoulder spelling, by item id alone."""
    return variant_item_counts(_job(spark, data_dir).pairs(tag_cols=()), OFF_SHOULDER_SPELLINGS)


def cold_shoulder_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per cold-shoulder spelling, by item id alone."""
    return variant_item_counts(_job(spark, data_dir).pairs(tag_cols=()), COLD_SHOULDER_SPELLINGS)


def spelling_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per spelling for every list of the variants table."""
    job = _job(spark, data_dir)
    return variant_counts(job.pairs(tag_cols=()), job.variants)


def item_keyword_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and sub-tag, the sorted distinct keywords."""
    return profile(_job(spark, data_dir).pairs())


# -- sub-tag reports over all sheets ----------------------------------------------------------------

def pattern_frequency_by_item_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per Pattern keyword, by item id alone."""
    return _by_item_id(spark, data_dir, "Pattern")


def pattern_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per Pattern keyword, counting true items."""
    return _full_key(spark, data_dir, "Pattern")


def material_frequency_by_item_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per Material keyword, by item id alone."""
    return _by_item_id(spark, data_dir, "Material")


def structure_frequency_by_item_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per Structure keyword, by item id alone."""
    return _by_item_id(spark, data_dir, "Structure")


def look_frequency_by_item_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per Look keyword, by item id alone."""
    return _by_item_id(spark, data_dir, "Look")


def person_frequency_by_item_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per Person keyword, by item id alone."""
    return _by_item_id(spark, data_dir, "Person")


def style_frequency_by_item_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per Style keyword, by item id alone."""
    return _by_item_id(spark, data_dir, "Style")


def shape_frequency_by_item_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per Shape keyword, by item id alone."""
    return _by_item_id(spark, data_dir, "Shape")


def part_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per Part keyword, counting true items."""
    return _full_key(spark, data_dir, "Part")


def attribute_frequency_all_subtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per keyword for every sub-tag in one pass, counting true items."""
    return attribute_frequency(_job(spark, data_dir).pairs(), None, FULL_KEY, distinct_rows=True)


def attribute_frequency_by_item_id_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per keyword for every sub-tag in one pass, by item id alone."""
    return attribute_frequency(_job(spark, data_dir).pairs(), None, ITEM_ID_ONLY)


def approx_attribute_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per sub-tag and keyword for dashboards.

    The count is exact: each (item, keyword, tag) row occurs once, so the count is a map-side
    combined ``count``, which is cheaper than per-keyword sketches (a dense sketch per keyword and
    task outweighs the few counters it replaces).
    """
    report = attribute_frequency_all_subtags(spark, data_dir)
    return report.select("sub_tag", "rev_word", F.col(N).cast("double").alias(
        "number_items_estimate"))


def keyword_sheet_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword: sheets it appears in, items, first and last sheet."""
    return spread(_job(spark, data_dir).pairs())


def attribute_frequency_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per brand, sub-tag and keyword."""
    pairs = _job(spark, data_dir).pairs(keep=("sheet_id", "item_id", "brand"))
    return count_items(pairs, ["brand", "sub_tag", "rev_word"], FULL_KEY, distinct_rows=True)


def attribute_frequency_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per category, sub-tag and keyword."""
    pairs = _job(spark, data_dir).pairs(keep=("sheet_id", "item_id", "category"))
    return count_items(pairs, ["category", "sub_tag", "rev_word"], FULL_KEY, distinct_rows=True)


# -- one-sheet reports ------------------------------------------------------------------------------

def sheet_subtag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """In sheet 5, items with at least one Attributes keyword of each sub-tag."""
    pairs = _reported(spark, data_dir).pairs(tag_cols=("main_tag", "sub_tag"))
    return subtag_coverage(pairs, REPORTED_SHEET, "Attributes")


def subtag_coverage_by_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every sheet, items with at least one Attributes keyword of each sub-tag."""
    pairs = _job(spark, data_dir).pairs(tag_cols=("main_tag", "sub_tag"))
    return subtag_coverage(pairs, None, "Attributes", by_sheet=True)


def sheet_attribute_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """In sheet 5, items per keyword of each of the nine attribute sub-tags."""
    return sheet_frequency(_reported(spark, data_dir).pairs(), REPORTED_SHEET, ATTRIBUTE_SUB_TAGS,
                           distinct_rows=True)


def sheet_colour_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """In sheet 5, items per Colour keyword found in the texts."""
    return sheet_frequency(_reported(spark, data_dir).pairs(), REPORTED_SHEET, ["Colour"],
                           distinct_rows=True).select("rev_word", N)


def sheet_part_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """In sheet 5, items per Part keyword."""
    return sheet_frequency(_reported(spark, data_dir).pairs(), REPORTED_SHEET, ["Part"],
                           distinct_rows=True).select("rev_word", N)


def keyword_frequency_by_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per keyword and sub-tag for every sheet at once."""
    return sheet_frequency(_job(spark, data_dir).pairs(), None, None, distinct_rows=True)


# -- presentation ------------------------------------------------------------------------------------

def add_report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Style report with a ``KEYWORD, count`` label."""
    return add_label(style_frequency_by_item_id(spark, data_dir))


def sorted_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Pattern report ranked by count, ties by keyword."""
    return rank_report(pattern_frequency(spark, data_dir))


def pattern_treemap_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles of the Pattern treemap: label, count, share of the total."""
    return treemap_data(pattern_frequency_by_item_id(spark, data_dir)).select(
        "label", N, "area_share")


def attribute_treemap_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treemap tables of every charted sub-tag, shares within each sub-tag."""
    pairs = _job(spark, data_dir).pairs()
    by_id = attribute_frequency(pairs, CHARTED_BY_ITEM_ID, ITEM_ID_ONLY)
    part = attribute_frequency(pairs, ["Part"], FULL_KEY, distinct_rows=True)
    return treemap_data(by_id.unionByName(part), ["sub_tag"]).select(
        "sub_tag", "rev_word", "label", N, "area_share")


def sheet_part_treemap_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles of the one-sheet Part treemap."""
    return treemap_data(sheet_part_frequency(spark, data_dir)).select("label", N, "area_share")


def export_attribute_reports(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write the six exported sub-tag reports, one CSV folder per sub-tag, and read them back."""
    path = _out(spark, out_dir, "reports")
    pairs = _job(spark, data_dir).pairs()
    by_id = attribute_frequency(pairs, EXPORTED_BY_ITEM_ID, ITEM_ID_ONLY)
    part = attribute_frequency(pairs, EXPORTED_BY_FULL_KEY, FULL_KEY, distinct_rows=True)
    export_reports(add_label(by_id.unionByName(part)), path)
    return read_reports(spark, path, REPORT_EXPORT_SCHEMA)


# -- words ------------------------------------------------------------------------------------------

def extract_style_words(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numbered, normalized style-name words without stopwords; saved and read back."""
    path = _out(spark, out_dir, "style_words")
    save_snapshot(_job(spark, data_dir).style_words.select(*WORD_COLUMNS), path)
    return load_snapshot(spark, path, WORD_SCHEMA)


def extract_description_words(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Numbered, normalized description words without stopwords; saved and read back."""
    path = _out(spark, out_dir, "description_words")
    save_snapshot(_job(spark, data_dir).description_words.select(*WORD_COLUMNS), path)
    return load_snapshot(spark, path, WORD_SCHEMA)


def max_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text field, the largest number of space-separated pieces."""
    return max_pieces(_job(spark, data_dir).items)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text field, normalized words before and after stopword removal."""
    job = _job(spark, data_dir)
    return tokens(job.items, job.stopwords, small=job.stopwords_small)


def _field_sets(spark, data_dir) -> DataFrame:
    job = _job(spark, data_dir)
    return field_word_sets(job.items, job.stopwords, small=job.stopwords_small)


def style_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per style-name word, by item id alone."""
    sets = _field_sets(spark, data_dir).where(F.col("field") == F.lit("style_name"))
    return count_items(sets, ["word"], ITEM_ID_ONLY)


def description_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per description word, by item id alone."""
    sets = _field_sets(spark, data_dir).where(F.col("field") == F.lit("product_description"))
    return count_items(sets, ["word"], ITEM_ID_ONLY)


def word_frequency_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per word and text field, counting true items."""
    return count_items(_field_sets(spark, data_dir), ["field", "word"], FULL_KEY,
                       distinct_rows=True)


def approx_description_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per description word over the whole catalog, for vocabulary exploration.

    Exact for the same reason as :func:`approx_attribute_frequency`: per-item word sets make the
    distinct count a map-side combined ``count``; a sketch per word would cost more, since most
    words of a long-tailed vocabulary occur in few items.
    """
    sets = _field_sets(spark, data_dir).where(F.col("field") == F.lit("product_description"))
    return count_items(sets, ["word"], FULL_KEY, distinct_rows=True).select(
        "word", F.col(N).cast("double").alias("number_items_estimate"))


def union_item_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Style then description words with their upper-case key, duplicates kept."""
    return _job(spark, data_dir).all_words


def distinct_item_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct keys each item mentions in either field."""
    return _job(spark, data_dir).word_sets().select("sheet_id", "item_id", "rev_word")


# -- whole run ----------------------------------------------------------------------------------------

def keyword_analysis_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole run (snapshots, match export, report export); returns the Pattern report."""
    run = KeywordRun(_job(spark, data_dir), _out(spark, out_dir, "run"))
    run.run()
    return run.pattern_report()


__all__ = [name for name in dir() if not name.startswith("_")
           and callable(globals()[name]) and globals()[name].__module__ == __name__]
__all__ += ["ITEM_COLUMNS", "keyword_pairs", "union_fields"]
