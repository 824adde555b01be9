"""Removal of repeated word sequences against a comparison of all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tagtally.llm import recompression
from tagtally.llm.recompression import Windows, remove_repeated_words, word_hashes


def left_over(rows, length):
    """``id, words, removed words, hash of the rest`` of every row, by the definition."""
    texts = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows]
    order = {i: float("inf") if i is None else i for i, _ in texts}
    first = {}
    for doc_id, words in texts:
        for k in range(len(words) - length + 1):
            window = tuple(words[k:k + length])
            first[window] = min(first.get(window, float("inf")), order[doc_id])
    for doc_id, words in texts:
        gone = set()
        for k in range(len(words) - length + 1):
            if first[tuple(words[k:k + length])] < order[doc_id]:
                gone |= set(range(k, k + length))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        yield str(doc_id), len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    # Made-up texts: shared passages of many lengths in different surroundings, repeats within a text,
    # runs of one word, and texts that repeat a few words over and over.
    rng = random.Random(5)
    words = [*"abcdefghij", *(f"word{k}" for k in range(300)), "Word1", "é", "中"]
    base = rng.choices(words, k=4000)
    out = [base[:400], base[3000:3100] * 3]
    for size in [*range(8, 14), *range(46, 56), 70, 90, 130, 250]:
        at = rng.randrange(2000)
        for _ in range(3):
            out.append([*rng.choices(words, k=rng.randrange(80)), *base[at:at + size], *rng.choices(words, k=rng.randrange(80))])
    out += [["a"] * n for n in (9, 10, 49, 50, 51, 120)] + [[*"ab"] * 60, [*"ba"] * 60, [*"abc"] * 50, ["x", *"ab" * 60, "y"]]
    out += [["a"] * 60 + base[:70], ["b"] + ["a"] * 60 + base[:70]]
    return [rng.choice(["", " "]) + "".join(w + rng.choice([" ", "\n", "  ", "\t\x0b"]) for w in t) for t in out]


@pytest.mark.parametrize("length", [10, 50])
def test_repeated_words(spark, texts, rows, length):
    table = [(k * 7 % 211, t) for k, t in enumerate(texts)] + [(1000 + k, r[1]) for k, r in enumerate(rows)]
    table += [(None, texts[0]), (None, "own words " + texts[3]), (5000, texts[4]), (5000, texts[5]), (5000, texts[5])]
    result = remove_repeated_words(spark.createDataFrame(table, "doc_id long, text string").repartition(4), length)
    assert result.columns == ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"]
    found = result.collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in found) == sorted(left_over(table, length))
    assert all(hashlib.sha256(r.kept.encode()).hexdigest() == r.kept_sha256 for r in found)


def test_no_documents(nothing):
    assert not remove_repeated_words(nothing).count()


def test_equal_windows_share_their_symbol(texts):
    found = Windows([t.encode() for t in texts], 50)
    symbols = {}
    for text, first, more, symbol in zip(found.text, found.first, found.more, found.symbol):
        words = texts[text].split()
        for k in range(first, first + more + 1):
            assert symbols.setdefault(tuple(words[k:k + 50]), symbol) == symbol
    assert (found.more + 1).sum() == sum(max(len(t.split()) - 49, 0) for t in texts)


@pytest.mark.parametrize("block", [3, 64])
def test_words_are_hashed_in_blocks(monkeypatch, texts, block):
    raw = [t.encode() for t in [*texts, "", " \n", "one"]]
    whole, counts = word_hashes(raw)
    monkeypatch.setattr(recompression, "BLOCK_BYTES", block)
    assert (word_hashes(raw)[0] == whole).all() and list(counts) == [len(t.split()) for t in raw]
