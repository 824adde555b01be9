"""Inputs and outputs: workbook catalog, listing rows, lexicon, stopwords, snapshots and exports."""

from tagtally.sources.catalog import first_sheets, is_workbook, list_workbook_files, sheet_catalog
from tagtally.sources.lexicon import lexicon_tag_counts, read_lexicon
from tagtally.sources.listings import LISTING_SCHEMA, read_listings
from tagtally.sources.snapshots import (
    export_matches_csv,
    export_reports,
    load_snapshot,
    read_matches_csv,
    read_reports,
    save_snapshot,
)
from tagtally.sources.stopwords import default_stopwords, read_stopwords
from tagtally.sources.tables import read_table

__all__ = [
    "LISTING_SCHEMA", "default_stopwords", "export_matches_csv", "export_reports", "first_sheets",
    "is_workbook", "lexicon_tag_counts", "list_workbook_files", "load_snapshot", "read_lexicon",
    "read_listings", "read_matches_csv", "read_reports", "read_stopwords",
    "read_table", "save_snapshot", "sheet_catalog",
]
