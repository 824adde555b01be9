"""Keywords month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.text import strict_date
from tagtally.operators.reports import FULL_KEY, N, count_items


def with_month(items: DataFrame) -> DataFrame:
    """Items with a valid extraction date, and the first day of its ``month``."""
    return items.withColumn("month", F.trunc(strict_date("extract_date_raw"), "month")).where("month is not null")


def keyword_trends(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Per month, sub-tag and keyword: items with it, their share of the month's items, and the share before.

    ``pairs`` has each dated item's keywords and tags once, ``items`` all dated items, both with ``month``.
    ``previous_share`` belongs to the calendar month directly before: 0 if it has items but none with the
    keyword, null if it has none at all.
    """
    months = items.groupBy("month").agg(F.count(F.lit(1)).alias("month_items"))
    # One row for each month: a calendar's worth at most.
    by_month = Window.orderBy("month")
    months = months.withColumn("follows", F.coalesce(F.add_months("month", -1) == F.lag("month").over(by_month), F.lit(False)))
    counts = count_items(pairs, ["month", "sub_tag", "rev_word"], FULL_KEY, distinct_rows=True)
    shares = counts.join(F.broadcast(months), "month").withColumn("share", F.col(N) / F.col("month_items"))
    keyword = Window.partitionBy("sub_tag", "rev_word").orderBy("month")
    before = F.when(F.lag("month").over(keyword) == F.add_months("month", -1), F.lag("share").over(keyword)).otherwise(0.0)
    return shares.select("month", "sub_tag", "rev_word", N, "month_items", "share",
                         F.when(F.col("follows"), before).alias("previous_share"))
