"""The manifest of a dataset against a tree that is built level by level in one place."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from tagtally.llm.manifest import Node, verify_rows

FIELDS = ("doc_id", "source", "text")


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, place):
    """The root over ``nodes`` and the siblings on the way up from ``place``."""
    way = []
    while len(nodes) > 1:
        run = place // 3 * 3
        way.append((nodes[run:place], nodes[place + 1:run + 3]))
        nodes, place = [digest("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)], place // 3
    return nodes[0], way


def verified(rows, found):
    """Every row's ``id, leaf, subroot, root, proof, folded root, verified``, by the definition."""
    sources = defaultdict(list)
    for row, now in zip(rows, found):
        sources[row[1]].append((row[0], leaf(row), leaf((*row[:2], now))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for group in sources.values():
        group.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    subroots = [climb([r[1] for r in sources[n]], 0)[0] for n in names]
    for at, name in enumerate(names):
        root, above = climb(subroots, at)
        for place, (doc_id, own, now) in enumerate(sources[name]):
            way = climb([r[1] for r in sources[name]], place)[1] + above
            for left, right in way:
                now = digest("".join([*left, now, *right]))
            proof = digest("".join(d for left, right in way for d in left + right))
            yield doc_id, own, subroots[at], root, proof, now, now == root


@pytest.mark.parametrize("height", [2, 7])
def test_manifest(spark, height):
    # Made-up rows: sources of 1 to 40 rows, null values, repeated ids and repeated rows.
    rows = [(k * 3 % 101, s, f"text\n{k} é") for s, n in [("a", 40), ("b", 1), ("é", 9), ("Z", 4), (None, 10), ("", 3)] for k in range(n)]
    rows += [(1, "a", "text"), (1, "a", "text"), (None, "a", None), (None, "a", "x"), (5, None, ""), (9, "c", "\n")]
    found = [None if t is None else t.replace("\n", "") if (i or 0) % 2 else t for i, _, t in rows]
    table = spark.createDataFrame([(*r, t) for r, t in zip(rows, found)], "doc_id int, source string, text string, now string")
    result = verify_rows(table.repartition(5), {"text": "now"}, FIELDS, height=height)
    assert result.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(str, map(tuple, result.collect()))) == sorted(map(str, verified(rows, found)))


def test_one_row_and_none(spark, docs, nothing):
    one = verify_rows(docs.limit(1), fields=FIELDS).first()
    assert one.root == one.leaf == one.subroot == one.folded_root and one.verified and one.proof_sha256 == digest("")
    assert not verify_rows(nothing, fields=FIELDS).count()


def test_versions_share_unchanged_nodes():
    tree = Node.tree([str(k) for k in range(20)], 3)
    version = tree.version(10, 3, "changed")
    assert version.digest == Node.tree([str(k) if k != 10 else "changed" for k in range(20)], 3).digest != tree.digest
    assert version.below[0] is tree.below[0] and version.below[2] is tree.below[2]
    assert version.below[1].below[1] is tree.below[1].below[1]
