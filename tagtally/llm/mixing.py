"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix takes it. Among all rates that give each source its
target number of words, entropy balancing picks the ones closest to taking everything once. Those
rates tilt exponentially with a document's size, by one multiplier a source, and the multipliers
solve a convex dual problem. Newton's method finds them: each iteration sums up the current mix and
its slope over all documents. Rates are then rounded to whole copies.

With at most ``m`` copies of a document allowed, the tilted rate is ``m / (1 + (m - 1) exp(-z))``,
which is 1 without tilt and stays between 0 and ``m``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.llm.common import WORD, settled, without

#: Largest relative gap between a source's mix and its target that the iterations leave; rounding
#: evens out the rest.
TOLERANCE = 1e-3

#: Newton steps between two looks at the gap, and the most steps. A step halves the bracket at worst.
STEPS, MAX_STEPS = 4, 60

#: Steps into which the order of rounding is divided.
BINS = 1 << 11


def word_count(text: str) -> Column:
    """Number of words in a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """``sources`` (``source, source_size``) with the ``target`` of each.

    Sources in code point order, null last, weigh ``weights`` in turn and share the total size by
    weight. No target exceeds ``most_copies`` times its source; the others share what that leaves.
    So every target is ``weight * level`` or its bound, for one common level. Taking the sources in
    the order in which they reach their bounds, the level is the largest share by weight that is
    left after any number of them.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    bound = F.col("source_size") * most_copies
    filling = Window.orderBy(bound / F.col("weight"), F.col("source"))
    left = (F.sum("source_size").over(Window.partitionBy(F.lit(0)))
            - F.sum(bound).over(filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + bound)
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sources
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
            .withColumn("share", left / weight_left)
            .withColumn("level", F.max("share").over(Window.partitionBy(F.lit(0))))
            .withColumn("target", F.least(bound.cast("double"), F.col("weight") * F.col("level")))
            .select("source", "source_size", "target"))


def _rate(tilt: Column, most_copies: int) -> Column:
    return F.lit(float(most_copies)) / (1 + (most_copies - 1) * F.exp(-tilt))


def _newton_step(cells: DataFrame, state: DataFrame, most_copies: int) -> DataFrame:
    """Better multipliers from the present ones, kept inside the bracket known to hold the solution.

    The step is taken on the log-odds of a source's words against its ``bound``; these are a straight
    line in the multiplier when all documents are of one size, and nearly one otherwise.
    """
    rate = _rate(F.col("tilt") * F.col("scaled"), most_copies)
    words = F.col("size") * F.col("n")
    sums = cells.join(state, "key").groupBy("key", "target", "bound", "tilt", "low", "high").agg(
        F.sum(words * rate).alias("have"),
        F.sum(words * F.col("scaled") * rate * (1 - rate / most_copies)).alias("slope"))
    low = F.when(F.col("have") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
    high = F.when(F.col("have") < F.col("target"), F.col("high")).otherwise(F.col("tilt"))
    odds = F.col("target") * (F.col("bound") - F.col("have")) / (F.col("have") * (F.col("bound") - F.col("target")))
    newton = F.col("tilt") + (F.log(odds) * F.col("have") * (1 - F.col("have") / F.col("bound")) / F.col("slope"))
    gap = F.abs(F.col("have") - F.col("target")) / F.col("target")
    return sums.select(
        "key", "target", "bound",
        F.when(gap <= TOLERANCE, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("tilt"),
        low.alias("low"), high.alias("high"), gap.alias("gap"))


def _solve(cells: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """The multiplier (``tilt``) of every source whose target is below its bound."""
    bound = F.col("source_size") * float(most_copies)
    state = targets.where(F.col("target") < bound * (1 - 1e-9)).select(
        "key", "target", bound.alias("bound"), F.lit(0.0).alias("tilt"),
        F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"))
    for _ in range(0, MAX_STEPS, STEPS):
        for _ in range(STEPS):
            state = _newton_step(cells, state, most_copies)
        state = settled(state, "mix-tilt")
        if (state.agg(F.max("gap")).first()[0] or 0.0) <= TOLERANCE:
            break
    return state.select("key", F.round("tilt", 6).alias("tilt"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many copies of each document a mix with the given source weights takes.

    One row per row of ``docs``: ``<id_col>, source, size`` (words), ``source_size``, ``target`` (of
    the source, see :func:`source_targets`), ``copies`` (0 to ``most_copies``) and ``taken`` (words,
    repeats counted). Rounding goes by a hash of the id, so that reruns agree, and stops in each
    source where its sum comes closest to the target.

    A null text has no words, a null source is a source of its own that comes last, and rows with
    equal or null ids are rounded alike. An empty table gives an empty result.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sizes = settled(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        word_count(text_col).alias("size")).withColumn("key", key), "mix-sizes")
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.greatest(F.avg("size"), F.lit(1.0)).alias("mean"))
    targets = settled(source_targets(sources, weights, most_copies)
                      .withColumn("key", key)
                      .join(sources.select(key.alias("key"), "mean"), "key")
                      .select("key", "source_size", "mean", "target"), "mix-targets")
    cells = settled(sizes.groupBy("key", "size").agg(F.count(F.lit(1)).alias("n"))
                    .join(targets.select("key", "mean"), "key")
                    .select("key", "size", "n", (F.col("size") / F.col("mean")).alias("scaled")),
                    "mix-cells")
    tilts = _solve(cells, targets, most_copies)

    # A document takes all its whole copies, and one more if its turn comes before the source is full.
    rate = F.coalesce(_rate(F.col("tilt") * F.col("size") / F.col("mean"), most_copies),
                      F.lit(float(most_copies)))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rated = (sizes.join(targets.join(tilts, "key", "left"), "key")
             .withColumn("whole", F.least(F.floor(rate), F.lit(most_copies - 1)))
             .withColumn("turn", F.floor((1 - (rate - F.col("whole")) + chance) * (BINS // 2))))
    turns = rated.groupBy("key", "turn", "target").agg(
        F.sum("size").alias("extra"), F.sum(F.col("whole") * F.col("size")).alias("whole"))
    by_turn = Window.partitionBy("key").orderBy("turn")
    filled = (F.sum("whole").over(Window.partitionBy("key"))
              + F.sum("extra").over(by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    turns = turns.select("key", "turn", "extra", "target", filled.alias("filled"))
    off = F.abs(F.col("filled") - F.col("target"))
    before = F.abs(F.col("filled") - F.col("extra") - F.col("target"))
    last = turns.groupBy("key").agg(
        F.min_by("turn", F.struct(off, "turn")).alias("last"), F.min(off).alias("off"),
        F.min_by(before, "turn").alias("none"))
    last = settled(last.select(
        "key", F.when(F.col("none") < F.col("off"), -1).otherwise(F.col("last")).alias("last")), "mix-last")
    copies = (F.col("whole") + (F.col("turn") <= F.col("last")).cast("int")).cast("int")
    return (rated.join(last, "key")
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                    copies.alias("copies"), (copies * F.col("size")).alias("taken")))


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of the mix: each row of ``docs`` as often as :func:`mix_sources` takes it.

    Ids may be null or repeat. Id, source and size settle a row's number of copies, so rows find it by these.
    """
    mix = mix_sources(docs, weights, most_copies, id_col, text_col, source_col).where("copies > 0")
    copies = mix.select(F.col(id_col).alias("__id"), F.col("source").alias("__source"), F.col("size").alias("__size"),
                        F.col("copies").alias("__copies")).distinct()
    same = (F.col(id_col).eqNullSafe(F.col("__id")) & F.col(source_col).cast("string").eqNullSafe(F.col("__source"))
            & (F.col("__words") == F.col("__size")))
    return (without(docs, ["__copies"]).withColumn("__words", word_count(text_col)).join(copies, same)
            .withColumn("__copies", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns))
