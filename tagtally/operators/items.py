"""From listing rows to the item table: provenance, per-sheet ids, clean cells, kept rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.joins import fits_broadcast, maybe_broadcast
from tagtally.functions.numbering import DENSE, LO, group_order_stats, number_within_groups
from tagtally.functions.text import clean_cell, strict_date

ITEM_COLUMNS = [
    "sheet_id", "sheet_name", "modified_date", "item_id", "category", "brand", "retailer",
    "style_name", "color", "currency", "original_price", "markdown_pct", "extract_date_raw",
    "product_description",
]

#: Text cells that lose their padding; prices, markdowns and the raw extraction stamp are carried
#: unchanged.
TRIMMED_CELLS = ["category", "brand", "retailer", "style_name", "color", "currency",
                 "product_description"]

#: Largest estimated size, in bytes, of a workbook catalog that may be broadcast. Beyond it the listings are
#: shuffled with their full texts, so the bound is higher than for other tables: some millions of workbooks.
CATALOG_MAX_BYTES = 256 * 1024 * 1024

_ROWS = "__rows"


@dataclass
class ItemLoad:
    """The numbered candidate rows of one load and the per-workbook row counts behind them.

    ``candidates`` has one row per workbook position with the provenance columns, ``item_id`` and
    the listing cells as stored. Items, the quarantine and the reconciliation all derive from it.
    """

    candidates: DataFrame
    catalog: DataFrame
    row_counts: DataFrame

    @property
    def items(self) -> DataFrame:
        """Rows with a category, cells trimmed; ids keep the gaps of dropped rows."""
        return drop_blank_category(project_items(self.candidates))

    @property
    def quarantine(self) -> DataFrame:
        """Rows the item table drops for a null, empty or blank category, cells as stored."""
        return (self.candidates.where(clean_cell("category").isNull())
                .select("sheet_id", "item_id", "sheet_name",
                        F.col("category").alias("category_raw"), "style_name",
                        "product_description"))

    @property
    def reconciliation(self) -> DataFrame:
        """Per workbook: rows read, items kept and rows dropped (0 for workbooks without rows)."""
        kept = (self.candidates.where(clean_cell("category").isNotNull())
                .groupBy("sheet_id").agg(F.count(F.lit(1)).alias("items_kept")))
        return (self.catalog.join(self.row_counts, "sheet_name", "left")
                .join(kept, "sheet_id", "left")
                .select("sheet_id", "sheet_name",
                        F.coalesce(_ROWS, F.lit(0)).cast("long").alias("rows_read"),
                        F.coalesce("items_kept", F.lit(0)).cast("long").alias("items_kept"))
                .withColumn("rows_dropped", F.col("rows_read") - F.col("items_kept")))


def load_items(listings: DataFrame, catalog: DataFrame) -> ItemLoad:
    """Attach catalog provenance to every listing row of a workbook and number it in its sheet.

    ``item_id`` is the rank of ``row_index`` within the workbook, assigned before any row is
    dropped. Rows naming no workbook of ``catalog`` are ignored; repeated copies of one position
    are one row. Per-workbook statistics are read from the two key columns alone, once, before the load
    is planned. Where every workbook counts its positions from 1 without gaps or repeats, the position
    is the id and the load needs no statistics. Otherwise a sheet is numbered arithmetically or by a
    blockwise sort; the statistics are then computed again rather than cached, since Spark would hand
    a cached result to any later read of the same files, even after the files changed.
    """
    keys = listings.select("sheet_name", "row_index").join(
        maybe_broadcast(catalog.select("sheet_name")), "sheet_name", "left_semi")
    stats = group_order_stats(keys, "sheet_name", "row_index")
    row_counts = keys.groupBy("sheet_name").agg(F.count(F.lit(1)).alias(_ROWS))
    enriched = catalog.join(stats, "sheet_name")
    sparse, shifted = enriched.agg(F.bool_or(~F.col(DENSE)), F.bool_or(F.col(LO) != 1)).first()
    if not (sparse or shifted):
        numbered = attach_provenance(listings, catalog).withColumn("item_id", F.col("row_index").cast("int"))
    else:
        rows = attach_provenance(listings, enriched, fits_broadcast(catalog, CATALOG_MAX_BYTES))
        numbered = number_within_groups(rows, "sheet_id", "row_index", "item_id", sparse)
    return ItemLoad(numbered, catalog, row_counts)


def attach_provenance(rows: DataFrame, catalog: DataFrame, small: bool | None = None) -> DataFrame:
    """Repeat each workbook's catalog row (id, name, time) on every one of its rows.

    The catalog is broadcast up to :data:`CATALOG_MAX_BYTES`, or if it is stated to be ``small``.
    """
    return rows.join(maybe_broadcast(catalog, small, CATALOG_MAX_BYTES), "sheet_name")


def number_items(rows: DataFrame, group_col: str = "sheet_id",
                 order_col: str = "row_index") -> DataFrame:
    """Add ``item_id``: the rank of ``order_col`` within ``group_col``, from 1."""
    stats = group_order_stats(rows.select(group_col, order_col), group_col, order_col)
    any_sparse = stats.where(~F.col(DENSE)).limit(1).count() > 0
    joined = rows.join(maybe_broadcast(stats.select(group_col, LO, DENSE)), group_col)
    return number_within_groups(joined, group_col, order_col, "item_id", any_sparse)


def project_items(rows: DataFrame) -> DataFrame:
    """The 14 item columns in order, text cells trimmed (empty becomes null)."""
    return rows.select(*[clean_cell(c).alias(c) if c in TRIMMED_CELLS else F.col(c)
                         for c in ITEM_COLUMNS])


def drop_blank_category(items: DataFrame) -> DataFrame:
    """Drop rows whose category is missing or blank."""
    return items.where(clean_cell("category").isNotNull())


def parse_extract_date(items: DataFrame) -> DataFrame:
    """``sheet_id, item_id, extract_date_raw, extract_date``; unparseable text gives null."""
    return items.select("sheet_id", "item_id", "extract_date_raw",
                        strict_date("extract_date_raw").alias("extract_date"))


def clean_cells(rows: DataFrame) -> DataFrame:
    """Trim the text cells present in ``rows`` (empty becomes null); other columns unchanged."""
    return rows.select(*[clean_cell(c).alias(c) if c in TRIMMED_CELLS else F.col(c)
                         for c in rows.columns])


def sheet_item_counts(catalog: DataFrame, items: DataFrame) -> DataFrame:
    """Per catalog workbook: ``sheet_id, sheet_name, modified_date, items`` (0 when none)."""
    counts = items.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("items"))
    return (catalog.join(counts, "sheet_id", "left")
            .select("sheet_id", "sheet_name", "modified_date",
                    F.coalesce("items", F.lit(0)).cast("long").alias("items")))
