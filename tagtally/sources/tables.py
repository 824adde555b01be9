"""Reading stored tables by a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               required: list[str] | None = None, fmt: str = "parquet",
               options: dict[str, str] | None = None, trusted: bool = False) -> DataFrame:
    """Read ``path`` and fail, naming it, when a required column is missing.

    With ``schema`` the declared columns are selected and cast, in the declared order; columns the
    file has beyond those are dropped. ``required`` defaults to every declared column.
    ``trusted=True`` reads by ``schema`` directly, skipping the column check and the schema
    inference it needs.
    """
    if trusted and schema is not None:
        return spark.read.format(fmt).options(**(options or {})).schema(schema).load(path)
    df = spark.read.format(fmt).options(**(options or {})).load(path)
    names = set(df.columns)
    needed = required if required is not None else (schema.fieldNames() if schema else [])
    missing = [c for c in needed if c not in names]
    if missing:
        raise ValueError(f"{path}: missing required column(s) {', '.join(missing)}")
    if schema is None:
        return df
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in names else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def _local_or_uri(path: str) -> tuple[object, str]:
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def missing_columns_by_file(spark: SparkSession, path: str, required: list[str]) -> DataFrame:
    """``path, missing``: every Parquet file under ``path`` that lacks a ``required`` column.

    Spark takes a folder's schema from one file, so a file written without a column would read as
    nulls. This reads each file's footer on the executors (never its data) and lists the files
    whose own schema misses a required column.
    """
    import pandas as pd
    import pyarrow.parquet as pq

    def check(batches):
        for batch in batches:
            rows = []
            for file_path in batch["path"]:
                filesystem, local = _local_or_uri(file_path)
                with filesystem.open_input_file(local) as handle:
                    names = set(pq.read_schema(handle).names)
                missing = [c for c in required if c not in names]
                if missing:
                    rows.append((file_path, missing))
            yield pd.DataFrame(rows, columns=["path", "missing"])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(path).select("path"))
    return files.mapInPandas(check, "path string, missing array<string>")


def require_columns_in_every_file(spark: SparkSession, path: str, required: list[str]) -> None:
    """Fail, naming the file, when any Parquet file under ``path`` lacks a required column."""
    bad = missing_columns_by_file(spark, path, required).limit(1).collect()
    if bad:
        raise ValueError(f"{bad[0].path}: missing required column(s) {', '.join(bad[0].missing)}")
