"""The fill-in-middle transformation against a plain version, text by text."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagtally.llm import middle
from tagtally.llm.middle import move_middles, restored, split_at


def arranged(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, change, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or change % 100 >= 90:
        return "plain", None, None, text
    first, last = sorted([a % (len(text) + 1), b % (len(text) + 1)])
    prefix, gap, suffix = text[:first], text[first:last], text[last:]
    if order % 100 < 20:
        return "spm", first, last - first, f"<S>{suffix}<P>{prefix}<M>{gap}"
    return "psm", first, last - first, f"<P>{prefix}<S>{suffix}<M>{gap}"


@pytest.fixture(scope="module")
def odd_rows(rows):
    # Made-up texts that hold marks or parts of them, characters of every width, and repeated rows.
    texts = ["a <P> b", "<S>", "x<M", "<P<S<M", "<" * 40, "é😀́中" * 30, "\x00\n\r\t ", "one", "é" * 5000]
    own = [(1000 + k, t, "a", "clash", 1, "clash") for k, t in enumerate(texts * 12)]
    return rows + own + own[:3] + [(None, "no id at all", None, None, None, None)] * 2


def test_texts_are_rearranged_and_restored(spark, docs, odd_rows, nothing):
    table = spark.createDataFrame(odd_rows, docs.schema).withColumn("form", F.lit("clash")).repartition(3)
    moved = move_middles(table)
    assert moved.columns == [*docs.columns, "n", "form", "prefix_chars", "middle_chars"]
    result = moved.withColumn("back", restored("text", "form")).collect()
    expected = sorted((str(i), t or "", *map(str, arranged(i, t))) for i, t, *_ in odd_rows)
    assert expected == sorted((str(r.doc_id), r.back, r.form, str(r.prefix_chars), str(r.middle_chars), r.text) for r in result)
    assert all(r.n == len(r.back) and r.keep_id in ("clash", None) for r in result)
    assert {r.form for r in result} == {"plain", "psm", "spm"}
    assert not move_middles(nothing).count()


@pytest.mark.parametrize("block", [1, 7, 64, 1 << 20])
def test_long_texts_are_cut_in_blocks(monkeypatch, block):
    monkeypatch.setattr(middle, "BLOCK_BYTES", block)
    texts = ["", "é😀x" * 50, "", "", "a", "bc" * 100, "中", ""]
    rng = np.random.default_rng(3)
    cuts = np.sort([[rng.integers(0, len(t) + 1) for t in texts] for _ in range(2)], axis=0)
    parts = split_at(pa.array(["skipped", *texts]).slice(1), *cuts)
    expected = [(t[:a], t[a:b], t[b:]) for t, a, b in zip(texts, *cuts)]
    assert expected == list(zip(*(p.to_pylist() for p in parts)))
    assert [p.to_pylist() for p in split_at(pa.array([], pa.string()), *np.zeros((2, 0), int))] == [[], [], []]
