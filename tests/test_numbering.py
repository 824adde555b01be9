"""Exact per-workbook numbering, including gaps and repeated positions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tagtally.functions.numbering import DENSE, group_order_stats, number_within_groups
from tagtally.operators.items import number_items


def brute_force(rows):
    out = {}
    for g in {g for g, _ in rows}:
        positions = sorted({p for h, p in rows if h == g})
        for rank, p in enumerate(positions, 1):
            out[(g, p)] = rank
    return out


def test_dense_and_sparse_groups(spark):
    rng = random.Random(7)
    rows = [("dense", p) for p in range(1, 41)]
    rows += [("gaps", p) for p in rng.sample(range(1, 500), 60)]
    rows += [("repeats", p) for p in [5, 5, 6, 9, 9, 9, 12, 40, 41, 41]]
    rows += [("late_start", p) for p in range(100, 110)]
    df = spark.createDataFrame(rows, "g string, pos int")
    stats = {r.g: r[DENSE] for r in group_order_stats(df, "g", "pos").collect()}
    assert stats == {"dense": True, "gaps": False, "repeats": False, "late_start": True}
    joined = df.join(group_order_stats(df, "g", "pos"), "g")
    numbered = number_within_groups(joined, "g", "pos", "n", any_sparse=True, block_size=4)
    got = {(r.g, r.pos): r.n for r in numbered.collect()}
    assert numbered.count() == len(got)
    assert got == brute_force(rows)


def test_number_items_operator(spark):
    df = spark.createDataFrame([(1, 30), (1, 10), (1, 20), (2, 7)], "sheet_id int, row_index int")
    got = sorted((r.sheet_id, r.row_index, r.item_id) for r in number_items(df).collect())
    assert got == [(1, 10, 1), (1, 20, 2), (1, 30, 3), (2, 7, 1)]
    assert number_items(df).where(F.col("item_id").isNull()).count() == 0
