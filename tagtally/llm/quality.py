"""A text quality classifier: gradient-boosted trees over statistics of each document.

The statistics need one pass over the text and fit in a few dozen numbers, so the trees are grown
from histograms of a bounded sample of labelled rows. Every tree has the same depth and lies flat in
arrays: node ``n`` has the children ``2n + 1`` and ``2n + 2``, and all documents of a batch step down
together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import ROW, row_key, settled

#: Most labelled rows that a model is fitted on.
FITTED_ROWS = 20_000

TREES, DEPTH, BINS, RATE, LEAST_LEAF = 60, 4, 64, 0.2, 20

#: Groups of bytes whose shares of a text are features. Bytes above 127 belong to other letters.
BYTE_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "space": b" \t\r\x0b\x0c", "line": b"\n", "stop": b".,;:?", "shout": b"!", "bar": b"|", "quote": b"\"'()[]{}<>",
    "mark": b"*#$%&@^~+=_\\/`-", "other": bytes(range(128, 256)),
}

FEATURES = [*BYTE_GROUPS, "log_words", "word_length", "new_words", "top_word", "repeated_word", "word_ends_in_mark",
            "upper_words", "new_lines", "words_per_line", "longest_word"]

_GROUP_OF = np.full(256, len(BYTE_GROUPS), np.int64)
for _at, _bytes in enumerate(BYTE_GROUPS.values()):
    _GROUP_OF[list(_bytes)] = _at


def text_statistics(text: str | None) -> list[float]:
    """The :data:`FEATURES` of a whole text; all 0 without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    bytes_ = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = np.bincount(_GROUP_OF, bytes_, len(BYTE_GROUPS) + 1)[:-1] / len(data)
    counts, n, lines = Counter(words), len(words), data.split(b"\n")
    return [
        *shares.tolist(), float(np.log1p(n)), sum(map(len, words)) / n, len(counts) / n,
        max(counts.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        sum(w[-1] in BYTE_GROUPS["mark"] for w in words) / n, sum(map(bytes.isupper, words)) / n,
        len(set(lines)) / len(lines), n / len(lines), float(max(map(len, counts)))]


@dataclass
class Trees:
    """Boosted trees of one depth: for every tree its inner nodes' features and limits, and its leaves."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Trees for labels ``y`` (0 or 1), grown level by level from histograms of gradients."""
    if not len(y):
        return Trees(0.0, *(np.zeros((0, 1)) for _ in range(3)))
    n, width = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f], "left") for f in range(width)], axis=1)
    share = (y.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** DEPTH - 1
    model = Trees(start, np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf),
                  np.zeros((TREES, inner + 1)))
    total = np.full(n, start)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, bend, node = y - chance, chance * (1 - chance), np.zeros(n, np.int64)
        for depth in range(DEPTH):
            first, nodes = 2 ** depth - 1, 2 ** depth
            at = (node - first)[:, None] * BINS + binned
            best, chosen = np.zeros(nodes), np.zeros((nodes, 2), np.int64) - 1
            for f in range(width):
                g, h, k = (np.bincount(at[:, f], w, nodes * BINS).reshape(nodes, BINS).cumsum(1)
                           for w in (slope, bend, None))
                gain = g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[(k < LEAST_LEAF) | (k[:, -1:] - k < LEAST_LEAF)] = 0
                top = gain.argmax(1)
                better = gain[np.arange(nodes), top] > best
                best[better], chosen[better] = gain[np.arange(nodes), top][better], np.stack([top * 0 + f, top], 1)[better]
            split = chosen[:, 0] >= 0
            model.feature[tree, first:first + nodes] = np.where(split, chosen[:, 0], 0)
            model.limit[tree, first:first + nodes] = np.where(
                split, cuts[np.minimum(chosen[:, 1], BINS - 2), chosen[:, 0]], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), model.feature[tree, node]] > model.limit[tree, node])
        leaf = node - inner
        model.leaf[tree] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        total += model.leaf[tree, leaf]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.3, fitted_rows: int = FITTED_ROWS,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """The quality of every text: ``<id_col>, held_out, score`` (0 to 1) and ``predicted`` (0 or 1).

    ``predicted`` is 1 from ``least_score`` on. The model learns from at most ``fitted_rows`` labelled
    rows, the first by a hash of their id. Every fifth id by checksum is ``held_out``: its label is
    never learnt from, so that those rows can measure the model.

    A null or empty text is scored like any other. Rows with a null id or label are not learnt from;
    rows that repeat an id count as so many rows. Without labels every score is 0.5.
    """
    return _scored(docs, labels, least_score, fitted_rows, id_col, text_col, label_col).drop("row")


def _scored(docs: DataFrame, labels: DataFrame, least_score: float, fitted_rows: int, id_col: str, text_col: str,
            label_col: str) -> DataFrame:
    """The result of :func:`score_quality` and ``row``, a number that only rows of equal id and text share."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "row": batch["row"], "x": [text_statistics(t) for t in batch["text"]]})

    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    held_out = F.coalesce(F.crc32(F.col("id").cast("string")) % 5 == 0, F.lit(False))
    measured = settled(rows.mapInPandas(measure, f"id {kind}, row long, x array<double>")
                       .withColumn("held_out", held_out), "text-statistics")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("y")).where("y is not null")
    sample = (measured.where("not held_out").join(known, "id").orderBy(F.xxhash64("id"), "id", "y")
              .limit(fitted_rows).select("x", "y").collect())
    model = fit_trees(np.array([r["x"] for r in sample]), np.array([r["y"] for r in sample], float))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch["x"].tolist()).reshape(len(batch), len(FEATURES))
            yield pd.DataFrame({"id": batch["id"], "row": batch["row"], "held_out": batch["held_out"], "score": model.score(x)})

    return (measured.mapInPandas(score, f"id {kind}, row long, held_out boolean, score double")
            .select(F.col("id").alias(id_col), "row", "held_out", "score",
                    (F.col("score") >= least_score).cast("int").alias("predicted")))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.3, fitted_rows: int = FITTED_ROWS,
                     id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """The rows of ``docs`` less those that :func:`score_quality` rejects.

    Each row is judged by its own text, also where ids are null or repeated. Without labels all rows stay,
    and an empty table gives an empty result.
    """
    scored = _scored(docs, labels, least_score, fitted_rows, id_col, text_col, label_col)
    rejected = scored.where("predicted = 0").select(F.col("row").alias(ROW)).distinct()
    rows = docs.withColumn(ROW, row_key(id_col, text_col))
    return rows.join(rejected, ROW, "left_anti").select(*docs.columns)
