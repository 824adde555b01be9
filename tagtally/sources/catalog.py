"""The workbook catalog: which files of the export folder are item workbooks, and their ids."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tagtally.functions.numbering import global_row_number

#: Name suffix of an item workbook (case-sensitive) and the prefix of office lock files.
WORKBOOK_SUFFIX = ".xlsx"
LOCK_PREFIX = "~$"

FILES_SCHEMA = StructType([
    StructField("sheet_name", StringType()),
    StructField("modified_date", TimestampType()),
    StructField("size_bytes", LongType()),
])

CATALOG_COLUMNS = ["sheet_id", "sheet_name", "modified_date"]


def list_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of ``folder``: name, modification time and size (``FILES_SCHEMA``).

    Every file is listed, also those whose names Spark's readers skip (``_`` or ``.`` in front).
    """
    store, path = fs.FileSystem.from_uri(folder)
    files = [f for f in store.get_file_info(fs.FileSelector(path)) if f.is_file]
    return spark.createDataFrame([(f.base_name, f.mtime, f.size) for f in files], FILES_SCHEMA)


def is_workbook(name: str | Column = "sheet_name", size: str | Column = "size_bytes") -> Column:
    """A non-empty ``.xlsx`` file that is not an office lock file."""
    name = F.col(name) if isinstance(name, str) else name
    size = F.col(size) if isinstance(size, str) else size
    return (name.endswith(WORKBOOK_SUFFIX) & ~name.startswith(LOCK_PREFIX)
            & (size > 0))


def sheet_catalog(files: DataFrame, limit: int | None = None) -> DataFrame:
    """``sheet_id, sheet_name, modified_date`` for every workbook among ``files``.

    ``sheet_id`` is the 1-based rank of the name in binary (code point) order, so it is stable for a
    given folder but a new name that sorts early renumbers the later sheets. ``limit`` keeps only
    the first ``limit`` workbooks of that order.
    """
    workbooks = files.where(is_workbook()).select("sheet_name", "modified_date")
    catalog = global_row_number(workbooks, "sheet_name", "sheet_id").select(*CATALOG_COLUMNS)
    return first_sheets(catalog, limit) if limit is not None else catalog


def first_sheets(catalog: DataFrame, limit: int = 5) -> DataFrame:
    """The first ``limit`` catalog entries; fewer workbooks simply give fewer rows."""
    return catalog.where(F.col("sheet_id") <= F.lit(limit))
