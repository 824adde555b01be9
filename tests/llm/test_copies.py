"""De-duplication operators against brute force over all documents."""

from __future__ import annotations

import hashlib
import re
import string
from collections import defaultdict

import numpy as np
import pytest

from tagtally.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from tagtally.llm.jaccard_join import Links, cheapest_boundary, drop_near_copies, near_copies
from tagtally.llm.repeats import remove_repeats

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_exact_copies(docs, rows, nothing):
    docs, nothing = docs.drop("keep_id"), nothing.drop("keep_id")
    groups = defaultdict(list)
    for row in rows:
        groups[(row[1] or "").translate(LOWER)].append(row[0])
    marked = {r.doc_id: r for r in mark_exact_copies(docs).collect()}
    assert len(marked) == len(rows)
    for text, ids in groups.items():
        for k in ids:
            row = marked[k]
            assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), k == max(ids))
            assert row.text_sha256 in (None, hashlib.sha256(text.encode()).hexdigest())
            assert row.text_sha256 or len(ids) == 1
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert not mark_exact_copies(nothing).count()


def test_exact_copies_without_ids(spark):
    odd = spark.createDataFrame([(None, "x"), (None, "x"), (3, "X"), (3, "X"), (None, "y")], "doc_id int, text string")
    got = sorted((str(r.doc_id), r.text.lower(), str(r.keep_id), r.group_size, r.kept) for r in mark_exact_copies(odd).collect())
    assert got == [("3", "x", "3", 4, True)] * 2 + [("None", "x", "3", 4, False)] * 2 + [("None", "y", "None", 1, True)]
    assert sorted((str(r.doc_id), r.text) for r in drop_exact_copies(odd).collect()) == [("3", "X"), ("None", "y")]


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def linked_groups(rows, size, part, whole):
    sets = {row[0]: shingles(row[1], size) for row in rows}
    name = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and whole * len(sets[a] & sets[b]) >= part * len(sets[a] | sets[b]):
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {k: new if v == old else v for k, v in name.items()}
    return {k: (len(sets[k]), name[k]) for k in sets}


@pytest.mark.parametrize("size, part", [(4, 85), (5, 80), (1, 60)])
def test_near_copies(docs, rows, nothing, size, part):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, size, (part, 100)).collect()}
    assert got == linked_groups(rows, size, part, 100)
    assert not near_copies(nothing).count()


def test_one_near_copy_stays(docs, rows):
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({name for _, name in linked_groups(rows, 5, 80, 100).values()})


def test_near_copies_are_dropped_by_row(spark):
    # Made-up rows: ids that repeat with the same or another text, and rows without an id.
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(40)) for name in ("one", "two", "three", "four"))
    rows = [(1, one), (5, one), (5, two), (None, f"{two} more"), (None, three), (None, three), (7, four), (7, four), (8, ""), (None, None)]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(kept, key=str) == sorted([(1, one), (5, two), (None, three), (7, four), (8, ""), (None, None)], key=str)


def test_linked_sets_stay_in_a_common_list():
    # Sets made up to link just so.
    links, rng = Links(80, 100), np.random.default_rng(2)
    for size in (1, 2, 5, 9, 10, 11, 50, 99, 400):
        for other in (links.partners(size)[0], size):
            common = -(-80 * (size + other) // 180)
            if common > other:
                continue
            # Shingles are named after the rank of their lists: the longest come first.
            for order in (np.arange(size + other - common), rng.permutation(size + other - common)):
                a, b = sorted(order[:size]), sorted(order[size - common:])
                assert set(a[links.left(size):]) & set(b[links.left(other):])


def test_small_sets_list_the_subsets_they_share():
    links = Links(85, 100, small=20)
    for a in range(1, 21):
        for b in range(a + 1, 21):
            common = -(-85 * (a + b) // 185)
            if common <= a:
                assert a - common in links.left_out(a) and b - common in links.left_out(b)
    assert cheapest_boundary(85, 100, {8: 100}) >= 8


def test_repeated_passages(docs, rows, nothing):
    got = {r.doc_id: r for r in remove_repeats(docs, 50).collect()}
    seen, removed = set(), 0
    for k, text, *_ in sorted(rows):
        data = (text or "").encode()
        strings = [data[at:at + 50] for at in range(len(data) - 49)]
        gone = {at + n for at, s in enumerate(strings) if s in seen for n in range(50)}
        seen.update(strings)
        kept = bytes(c for at, c in enumerate(data) if at not in gone)
        spans = sum(at - 1 not in gone for at in gone)
        row = got[k]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(data), len(gone), spans, kept)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
        removed += len(gone)
    assert removed and not remove_repeats(nothing).count()


def test_passages_of_rows_without_own_ids(spark):
    # Made-up texts: one passage, and text that occurs once.
    passage = " ".join(f"shared{k}" for k in range(20))
    once = [" ".join(f"{name}{k}" for k in range(60)) for name in ("own", "other", "third")]
    rows = [(1, passage), (None, once[0]), (None, f"{once[1]} {passage}"), (5, "short"), (5, f"{passage} {once[2]}"), (None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.n_bytes, r.n_removed) for r in remove_repeats(table).collect())
    gone = [0, 0, len(passage) + 1, 0, len(passage) + 1, 0]
    assert [n for n, _ in got] == sorted(len(t) for _, t in rows)
    assert all(abs(n - m) <= 1 for (_, n), (_, m) in zip(got, sorted((len(t), n) for (_, t), n in zip(rows, gone))))


def test_passages_with_surroundings_of_like_hashes(spark):
    # Made-up texts around one short line, chosen so that their hashes agree in 32 bits.
    line = "this line stands in very many texts alike"
    texts = [f"ahamvlmqwxqh{line}ozwdztsjtmqy", f"beuwtmluqqwq{line}qmuvsglzyeqi",
             f"jwkhrmoxbnll{line}vqiocrsxhodt", f"cnnsfgztqeho{line}awdynvhhqgjt"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(table).collect()] == [0] * 4
