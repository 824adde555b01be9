"""Token ids of whole texts, with a memory of words already seen.

Most words of a corpus repeat, and encoding a word costs far more than looking it up. A text is cut
before each single space and around each single line break; both kinds of tokenizer files used here
never form a token across such a cut, so the ids of the words, in order, are the ids of the text. A
comma or stop after a letter is a token of its own, so a word met with one is known without it too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress, repeat

import numpy as np

#: Words that a Python worker remembers before it forgets the rarer half, and their characters.
MEMORY_WORDS, MEMORY_CHARS = 1_000_000, 16_000_000

#: Characters of text encoded at a time.
SLICE_CHARS = 1_000_000

#: Where white space follows white space, a cut could part characters that belong together.
SPACE_RUN = re.compile(r"\s\s")

STOPS = (",", ".")

#: What may part new words that are encoded together, and how many those are. Between words it must give one token.
PARTINGS, TOGETHER = ("\n", " \x01 "), 100


class WordEncoder:
    """Encodes texts with one tokenizer file. Strings of special tokens in a text are plain text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.stops = {stop: ids[0] for stop, ids in zip(STOPS, self._encode(list(STOPS)))}
        self.parting, self.parting_id = next((p, ids[0]) for p, ids in zip(PARTINGS, self._encode(list(PARTINGS)))
                                             if len(ids) == 1)
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep only the words met more often than most since the last time: half of them at most."""
        kept = self.uses > np.median(self.uses)
        words = list(compress(self.known, kept))
        ids, ends = self._recall(np.flatnonzero(kept))
        self._clear()
        if words:
            self._add(words, ids, np.diff(ends, prepend=0))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32)
                for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember ``words``, whose ids follow one another in ``ids``."""
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.chars += sum(map(len, words))
        ends = self.ends[-1] + np.cumsum(sizes)
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), ends[-1] - len(self.ids)), np.uint32)])
        self.ids[self.ends[-1]:ends[-1]] = ids
        self.ends = np.concatenate([self.ends, ends])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])

    def _recall(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the known words ``at`` these places, one after the other, and where each word's end."""
        starts, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())], ends

    def _learn(self, words: set[str]) -> None:
        """Remember ``words``; one that ends in a space opens its line and so has no space before it.

        Most are encoded many at a time. White space at the edge of a word would join the parting.
        """
        stopped = [w for w in words if w[-1:] in STOPS and w[-2:-1].isalpha()]
        plain = words.difference(stopped).union(w[:-1] for w in stopped).difference(self.known)
        mark = self.parting.strip() or self.parting
        alone = [w for w in plain if mark in w or not (bare := w[:-1] if w[-1:] == " " else w)
                 or bare[0].isspace() or bare[-1].isspace()]
        if alone:
            found = self._encode([w if w == "\n" else w[:-1] if w[-1:] == " " else " " + w for w in alone])
            self._add(alone, np.concatenate(found), np.array([len(x) for x in found]))
        if together := list(plain.difference(alone)):
            forms = [w[:-1] if w[-1] == " " else " " + w for w in together]
            ids = np.concatenate(self._encode([self.parting.join([*forms[k:k + TOGETHER], ""])
                                               for k in range(0, len(forms), TOGETHER)]))
            partings = np.flatnonzero(ids == self.parting_id)
            self._add(together, ids[ids != self.parting_id], np.diff(partings, prepend=-1) - 1)
        if stopped:
            ids, ends = self._recall(np.array([self.known[w[:-1]] for w in stopped]))
            self._add(stopped, np.insert(ids, ends, [self.stops[w[-1]] for w in stopped]), np.diff(ends, prepend=0) + 1)

    def _slice(self, texts: list[str]) -> list[np.ndarray]:
        words, counts, odd = [], [], []
        for at, text in enumerate(texts):
            if SPACE_RUN.search(text):
                odd.append(at)
                counts.append(0)
                continue
            before = len(words)
            for line in text.split("\n"):
                own = line.split(" ")
                own[0] += " "
                words += own
                words.append("\n")
            words.pop()
            counts.append(len(words) - before)
        if len(self.known) > MEMORY_WORDS or self.chars > MEMORY_CHARS:
            self._forget()
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        if len(unknown := np.flatnonzero(at < 0)):
            new = [words[k] for k in unknown]
            self._learn(set(new))
            at[unknown] = [self.known[w] for w in new]
        self.uses += np.bincount(at, minlength=len(self.uses))
        ids, ends = self._recall(at)
        ends = np.concatenate([[0], ends])
        out = np.split(ids, ends[np.cumsum(counts)][:-1])
        for k, whole in zip(odd, self._encode([texts[k] for k in odd]) if odd else []):
            out[k] = whole
        return out

    def __call__(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order; null counts as empty."""
        part, chars = [], 0
        for text in texts:
            part.append(text or "")
            chars += len(part[-1])
            if chars >= SLICE_CHARS:
                yield from self._slice(part)
                part, chars = [], 0
        if part:
            yield from self._slice(part)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; a Python worker keeps it from one batch to the next."""
    return WordEncoder(path)
