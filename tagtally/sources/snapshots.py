"""Columnar snapshots, the CSV match export and the per-sub-tag report export.

Every writer overwrites its target folder: a rerun replaces the previous output instead of adding a
second copy, and partitions of an earlier run never survive. Spark's commit protocol writes a
``_SUCCESS`` marker only when the whole job has committed, which the restartable run uses to tell
finished outputs from interrupted ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: CSV dialect of the exports: header row, ``NA`` for null, values with commas, quotes or line
#: breaks quoted, embedded quotes doubled, and white space written and read exactly as it is.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def save_snapshot(df: DataFrame, path: str, partition_by: str | None = "sheet_id") -> None:
    """Write ``df`` as Parquet under ``path``, partitioned by ``partition_by``, replacing it.

    Rows are first rebalanced on the partition column, so each task writes few sheet folders
    instead of one file per task and sheet; adaptive execution coalesces small partitions and
    splits a skewed sheet over several tasks, with no sampling pass over the input.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def load_snapshot(spark: SparkSession, path: str, schema: StructType | None = None,
                  sheet_id: int | None = None, partition_col: str = "sheet_id") -> DataFrame:
    """Read a snapshot back, columns in ``schema`` order; ``sheet_id`` reads only that partition.

    A sheet with no partition gives an empty result, not an error.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if sheet_id is not None:
        df = df.where(F.col(partition_col) == F.lit(sheet_id))
    return df.select(*schema.fieldNames()) if schema is not None else df


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds an output whose write job committed (its ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def export_matches_csv(matches: DataFrame, path: str) -> None:
    """Write every match row, duplicates included, as headed CSV part files under ``path``."""
    matches.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_matches_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a match export back with every value as text, ``NA`` as null."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def export_reports(report: DataFrame, path: str, partition_col: str = "sub_tag",
                   count_col: str = "number_items_containing", key_col: str = "rev_word") -> None:
    """Write one headed CSV folder per ``partition_col`` value, rows by count then key.

    Each report row is a keyword, so a report is bounded by the lexicon and one task per sub-tag
    writes its folder already sorted; the writer needs no further sort.
    """
    (report.repartition(partition_col)
     .sortWithinPartitions(partition_col, F.desc(count_col), key_col)
     .write.mode("overwrite").partitionBy(partition_col).options(**CSV_OPTIONS).csv(path))


def read_reports(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report export back; the partition column comes from the folder names."""
    return (spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("basePath", path)
            .csv(path).select(*schema.fieldNames()))
