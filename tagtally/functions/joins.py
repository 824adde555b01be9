"""Joins against small tables: broadcast only after the size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest estimated size, in bytes, of a side that may be broadcast. Lexicon, stopword and variant
#: tables are a few kilobytes; the workbook catalog grows with the data and takes a shuffle join
#: beyond this bound.
BROADCAST_MAX_BYTES = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes for scans); runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` is estimated to be at most ``max_bytes``.

    The estimate is the one Spark's own broadcast threshold uses: file sizes for scans, carried
    through filters and projections, which only shrink the real size.
    """
    return estimated_bytes(df) <= max_bytes


def maybe_broadcast(df: DataFrame, small: bool | None = None,
                    max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when it is known (or checked) to be small, else unchanged.

    Without the hint the planner picks a shuffle join, and adaptive execution may still turn it
    into a broadcast at run time or split skewed partitions.
    """
    if small is None:
        small = fits_broadcast(df, max_bytes)
    return F.broadcast(df) if small else df


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               is_small: bool | None = None, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when its size allows."""
    return big.join(maybe_broadcast(small, is_small, max_bytes), on, how)


def spread_small_input(df: DataFrame, source: DataFrame, keys: list[str],
                       max_partition_bytes: int | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` over all cores when ``source`` is a small input.

    A small file has few row groups, so its scan has fewer tasks than there are cores and the
    heavy per-row work after it would idle most of them. Inputs of at least
    ``cores x maxPartitionBytes`` already split into enough tasks and are left alone, so large runs
    pay no extra shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if max_partition_bytes is None:
        conf = spark.conf.get("spark.sql.files.maxPartitionBytes", "134217728")
        max_partition_bytes = int(str(conf).rstrip("bB")) if str(conf).rstrip("bB").isdigit() \
            else 128 * 1024 * 1024
    if estimated_bytes(source) < cores * max_partition_bytes:
        return df.repartition(cores, *keys)
    return df
