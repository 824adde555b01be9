"""Exact row numbering without pulling a whole table or group into one task.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into a single task, and
``Window.partitionBy(group)`` moves a whole group into one; either breaks when one workbook holds a
third of all rows. These helpers number rows exactly while every task sees a bounded share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.joins import fits_broadcast

_PART, _LOCAL, _SIZE, _OFFSET, _BLOCK = "__part", "__local", "__size", "__offset", "__block"

#: Column names the group statistics of :func:`group_order_stats` add.
LO, DENSE = "__lo", "__dense"

#: Positions per block when a group must be numbered by sorting.
BLOCK_SIZE = 1 << 16


def global_row_number(df: DataFrame, order_col: str, out_col: str,
                      num_parts: int | None = None, small: bool | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in the order of ``order_col``.

    The rows are cut into ranges at boundaries picked from the values themselves. The boundaries are
    fixed once, as literals, so that the numbering inside a range and the count of the rows before it
    always speak of the same ranges. Ties are numbered in an arbitrary order; nulls come first.

    When ``df`` is checked (or stated, ``small=True``) to be small enough to broadcast, one task
    numbers it directly, with the same result.
    """
    if small is None:
        small = fits_broadcast(df)
    if small:
        return df.withColumn(out_col, F.row_number().over(Window.orderBy(order_col)).cast("int"))
    n = num_parts or df.sparkSession.sparkContext.defaultParallelism
    picked = df.select(order_col).where(F.col(order_col).isNotNull()).orderBy(F.xxhash64(order_col)).limit(n - 1)
    bounds = F.array(*[F.lit(r[0]) for r in picked.collect()])
    part = F.coalesce(F.size(F.filter(bounds, lambda bound: bound <= F.col(order_col))), F.lit(0))
    ranged = df.withColumn(_PART, part)
    numbered = ranged.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PART).orderBy(order_col)))
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE))
    offsets = sizes.select(_PART, F.coalesce(F.sum(_SIZE).over(
        Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFFSET))
    return (numbered.join(F.broadcast(offsets), _PART)
            .withColumn(out_col, (F.col(_OFFSET) + F.col(_LOCAL)).cast("int"))
            .drop(_PART, _LOCAL, _OFFSET))


def group_order_stats(keys: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Per group: the smallest position (``__lo``) and whether the positions are dense.

    A group is dense when its positions are distinct and run without gaps, so the rank of a
    position is simply ``position - lo + 1``. Distinct positions are counted in bitmaps, which are
    filled before the shuffle: what crosses the network is a few kilobytes for every 32,768
    positions, not a row for each.
    """
    bitmaps = keys.groupBy(group_col, F.bitmap_bucket_number(order_col).alias("__bucket")).agg(
        F.count(F.lit(1)).alias("__n"), F.min(order_col).alias(LO), F.max(order_col).alias("__hi"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(order_col))).alias("__nd"))
    stats = bitmaps.groupBy(group_col).agg(
        F.sum("__n").alias("__n"), F.min(LO).alias(LO), F.max("__hi").alias("__hi"), F.sum("__nd").alias("__nd"))
    dense = (F.col("__n") == F.col("__nd")) & (F.col("__n") == F.col("__hi") - F.col(LO) + 1)
    return stats.select(group_col, LO, dense.alias(DENSE))


def number_within_groups(rows: DataFrame, group_col: str, order_col: str, out_col: str,
                         any_sparse: bool, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out_col``: the dense rank of ``order_col`` within ``group_col``, one row per position.

    ``rows`` must carry the ``__lo`` and ``__dense`` columns of :func:`group_order_stats`. Dense
    groups are numbered arithmetically with no shuffle. Other groups (gaps or repeated positions)
    are cut into blocks of ``block_size`` positions: rows are de-duplicated on their position and
    numbered within their block, then shifted by the sizes of the earlier blocks of the group.
    ``any_sparse=False`` skips that branch entirely.
    """
    keep = [c for c in rows.columns if c not in (LO, DENSE)]
    dense = (rows.where(F.col(DENSE))
             .withColumn(out_col, (F.col(order_col) - F.col(LO) + 1).cast("int")))
    if not any_sparse:
        return dense.select(*keep, out_col)
    block = F.floor((F.col(order_col) - F.col(LO)) / F.lit(block_size)).cast("long")
    sparse = (rows.where(~F.col(DENSE)).withColumn(_BLOCK, block)
              .repartition(group_col, _BLOCK)
              .dropDuplicates([group_col, _BLOCK, order_col])
              .withColumn(_LOCAL, F.row_number().over(
                  Window.partitionBy(group_col, _BLOCK).orderBy(order_col))))
    sizes = sparse.groupBy(group_col, _BLOCK).agg(F.count(F.lit(1)).alias(_SIZE))
    offsets = sizes.select(group_col, _BLOCK, F.coalesce(F.sum(_SIZE).over(
        Window.partitionBy(group_col).orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFFSET))
    sparse = (sparse.join(offsets, [group_col, _BLOCK])
              .withColumn(out_col, (F.col(_OFFSET) + F.col(_LOCAL)).cast("int")))
    return dense.select(*keep, out_col).unionByName(sparse.select(*keep, out_col))
