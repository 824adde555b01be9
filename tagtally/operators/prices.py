"""Prices and markdowns: how they change over time, and what is typical for a keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.steps import written
from tagtally.functions.text import strict_date

#: Items that agree in all of these are one product.
PRODUCT_KEY = ["brand", "retailer", "style_name", "color", "currency"]


def price_history(items: DataFrame) -> DataFrame:
    """One row per product and period in which its price and markdown stayed the same.

    Products are items with a style name that agree in :data:`PRODUCT_KEY`, null being a value like any
    other. Of a product's items on one date, the one with the largest sheet and item id counts. Returns the
    key, ``first_seen, last_seen, original_price, markdown_pct`` and the ``previous_price``.
    """
    dated = items.withColumn("date", strict_date("extract_date_raw")).where("date is not null and style_name is not null")
    # One row for each date is left before a product's rows meet, however often it is listed.
    days = dated.groupBy(*PRODUCT_KEY, "date").agg(F.max_by(
        F.struct("original_price", "markdown_pct"), F.struct("sheet_id", "item_id")).alias("price"))
    product = Window.partitionBy(*PRODUCT_KEY)
    by_date = product.orderBy("date")
    before = F.lag("price").over(by_date)
    days = (days.withColumns({"changed": before.isNull() | ~before.eqNullSafe(F.col("price")), "before": F.lag("date").over(by_date),
                              "final": F.max("date").over(product)}).where("changed"))
    return days.select(*PRODUCT_KEY, F.col("date").alias("first_seen"),
                       F.coalesce(F.lead("before").over(by_date), "final").alias("last_seen"), "price.*",
                       F.lag("price.original_price").over(by_date).alias("previous_price"))


def exact_medians(rows: DataFrame, group: str, value: str, out: str, times: str | None = None) -> DataFrame:
    """``group, <out>``: the median of the non-null values of each group, each row counted ``times``.

    ``group`` is one column, a struct for several keys. Equal values are counted first. Then the whole number
    next to the middle is found, and only values close to that are sorted, so no task holds a group's values.
    """
    near = F.rint("value")
    counts = (rows.select(F.col(group).alias("group"), F.col(value).alias("value"), (F.col(times) if times else F.lit(1)).alias("n"))
              .where("value is not null").groupBy("group", "value").agg(F.sum("n").alias("n")).withColumn("near", near))
    parts = counts.groupBy("group", "near").agg(F.sum("n").alias("size"))
    whole = Window.partitionBy("group")
    parts = parts.withColumns({"before": F.sum("size").over(whole.orderBy("near")) - F.col("size"), "total": F.sum("size").over(whole)})
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    parts = parts.where((F.col("before") < high) & (F.col("before") + F.col("size") >= low))
    ranked = counts.join(parts, ["group", "near"]).withColumn(
        "upto", F.col("before") + F.sum("n").over(Window.partitionBy("group", "near").orderBy("value")))
    first = F.col("upto") - F.col("n")
    return ranked.groupBy("group").agg(
        ((F.max(F.when((first < low) & (F.col("upto") >= low), F.col("value")))
          + F.max(F.when((first < high) & (F.col("upto") >= high), F.col("value")))) / 2).alias(out)).withColumnRenamed("group", group)


def price_profile(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Typical price and markdown of the items with each keyword, beside all items of the currency.

    ``pairs`` has each item, keyword and sub-tag once, with the item's ``currency, original_price`` and
    ``markdown_pct``. Items without a price are left out; a null currency or sub-tag is a group of its own.
    """
    # The texts are read once: what follows starts from the counted prices of each keyword.
    priced = written(pairs.where("original_price is not null")
                     .groupBy(F.struct("currency", "sub_tag", "rev_word").alias("group"), "original_price", "markdown_pct")
                     .agg(F.count(F.lit(1)).alias("n")), "keyword-prices")
    sizes = priced.groupBy("group").agg(F.sum("n").alias("priced_items"))
    prices = exact_medians(priced, "group", "original_price", "median_price", "n")
    markdowns = exact_medians(priced, "group", "markdown_pct", "median_markdown_pct", "n")
    currencies = exact_medians(items.withColumn("of", F.struct("currency")), "of", "original_price", "currency_median_price")
    return (sizes.join(prices, "group").join(markdowns, "group", "left").withColumn("of", F.struct("group.currency"))
            .join(currencies, "of").select("group.*", "priced_items", "median_price", "median_markdown_pct", "currency_median_price"))
