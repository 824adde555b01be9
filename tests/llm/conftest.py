"""Documents made up for the tests: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, source string, keep_id string, copies int, size string"
WORDS = "the of and a to in is was for on with as by at from that it an be this which or are".split()


def made_up_documents() -> list[tuple]:
    rng = random.Random(11)
    words = WORDS + ["".join(rng.choices("aeioulnrst", k=rng.randint(4, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(30, 220))) for _ in range(40)]
    for base in texts[:6]:                                  # near copies, some of copies
        for _ in range(4):
            own = base.split(" ")
            own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
    passage = " ".join(rng.choices(words, k=25))            # a passage in many texts
    texts += [f"{a[:90]} {passage} {a[90:300]}" for a in texts[10:22]]
    short = [" ".join(words[40:40 + n]) for n in (1, 2, 3, 5, 8, 9, 10, 14, 15)]
    texts += short + [t + " more" for t in short] + texts[:5] + [texts[0].upper()]
    texts += [None, "", " \t\n", "One  two\n\n three ", "é" * 60, "é" * 61, "x" * 5000, "a\tb\x0bc"]
    return [(7 * k - 20, t, rng.choice(["a", "b", "c", None]), "clash", 9, "clash") for k, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows():
    return made_up_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
