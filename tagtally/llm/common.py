"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.functions.joins import estimated_bytes
from tagtally.session import new_work_dir

#: ASCII white space, the only characters that separate words.
WORD = r"[^\x20\x09-\x0D]+"

#: Spark's setting that removes a query's shuffle files when it is done.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: From here on a size estimate only says that Spark knows nothing.
UNKNOWN_BYTES = 1 << 60

#: Slots of the table that :func:`may_match` marks keys in, one bit each.
SLOTS = 1 << 24

#: Ways in which one hot group is split over tasks, and the name of the column that splits it.
SALTS = 512
SALT = "__group_salt"

#: Name of the column with the :func:`row_key`.
ROW = "__row"


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then start from the files, so a lost executor costs no recomputation of ``df``, and
    the shuffle files behind ``df`` can go at once.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, name)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        # The plan takes the setting from the session when it is made, and so is made anew here.
        df.select("*").write.parquet(path)
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str], needed: tuple[str, ...] = ()) -> DataFrame:
    """``df`` less the columns that an operator is about to add under the same names."""
    clash = sorted(set(names) & set(needed))
    if clash:
        raise ValueError(f"rename the input columns {clash}: the result has columns of these names")
    return df.drop(*names)


def parts_for(df: DataFrame, part_bytes: int) -> int:
    """Partitions of about ``part_bytes`` each for the estimated size of ``df``; one per core at least.

    Spark takes a table of unknown size for an endless one; it gets the session's number of partitions.
    """
    size, spark = estimated_bytes(df), df.sparkSession
    parts = size // part_bytes + 1 if size < UNKNOWN_BYTES else int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, parts)


def row_key(id_col: str, text_col: str) -> Column:
    """A number for each row; those that repeat both id and text have the same."""
    return F.xxhash64(id_col, text_col)


def salt_of(*cols: str | Column) -> Column:
    """A number below :data:`SALTS` that spreads the rows of one group evenly."""
    return F.pmod(F.xxhash64(*cols), F.lit(SALTS)).cast("int")


def with_group_facts(rows: DataFrame, keys: list[str], spread_by: str, **facts: Column) -> DataFrame:
    """``rows`` with aggregates of their group, for groups of any size.

    Like a window over ``keys``, but a group's rows never meet in one task: the facts are summed up
    map-side, copied once for each salt that the group uses, and joined on key and salt.
    """
    salted = rows.withColumn(SALT, salt_of(spread_by))
    groups = (salted.groupBy(*keys)
              .agg(F.collect_set(SALT).alias(SALT), *(c.alias(n) for n, c in facts.items()))
              .withColumn(SALT, F.explode(SALT)))
    return salted.join(groups, [*keys, SALT]).drop(SALT)


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def may_match(rows: DataFrame, key: Column, times: int = 1) -> Callable[[Column], Column]:
    """A test for keys that at least ``times`` of ``rows`` have, to filter a scan with before any shuffle.

    It is true for all such keys, and for a few more that share a slot with one or two others. The
    table behind it has two megabytes for any input; on very large ones it lets more through.
    """
    slots = rows.groupBy(_slot(key).alias("slot")).count().where(F.col("count") >= times)
    words = slots.groupBy(F.shiftright("slot", 6).alias("id")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    table = (rows.sparkSession.range(SLOTS >> 6).join(words, "id", "left")
             .select(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")).alias("word"))
             .agg(F.sort_array(F.collect_list("word"))["bits"])).scalar()

    def test(key: Column) -> Column:
        word = F.element_at(table, (F.shiftright(_slot(key), 6) + 1).cast("int"))
        return F.getbit(word, _slot(key).bitwiseAND(F.lit(63)).cast("int")) == 1
    return test
