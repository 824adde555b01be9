"""The studies against their reference SQL, and rules that the tables seldom show."""

from __future__ import annotations

import pytest

from tagtally.operators import associations


def test_synonyms_do_not_depend_on_the_blocks(golden, monkeypatch):
    def found():
        return sorted(associations.synonym_candidates(golden.items, golden.word_sets(), golden.lexicon, golden.stopwords, fewest_items=1).collect())
    whole = found()
    monkeypatch.setattr(associations, "SUMS", 16)
    monkeypatch.setattr(associations, "PRODUCTS", 16)
    assert whole and found() == whole
