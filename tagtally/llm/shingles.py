"""Hashes of word shingles, computed for many texts at once.

Words are runs of characters other than ASCII white space, with A-Z in lower case. A word's hash is a
polynomial over its bytes; as sums over runs of bytes, all words of a batch come out of a few array
operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes of text hashed at a time; a longer text is hashed alone.
SLICE_BYTES = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers over all 64."""
    x = x.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


VALUES = mix(np.arange(1, 257))
VALUES[65:91] = VALUES[97:123]
VALUES[WHITE] = 0


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2 to the 64th."""
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base)]), dtype=np.uint64)


class Shingler:
    """Gives the set of ``size``-word shingles of each text, as sorted distinct hashes.

    A text of fewer words has one shingle, the whole sequence; one without words has none.
    """

    def __init__(self, size: int):
        self.size = size
        self.powers, self.inverses = powers(BASE, SLICE_BYTES), powers(INVERSE, SLICE_BYTES)
        self.factors = mix(np.arange(1, size + 1) * 7919) | np.uint64(1)

    def _slice(self, texts: list[bytes]) -> list[np.ndarray]:
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        if len(data) > len(self.powers):
            self.powers, self.inverses = powers(BASE, len(data)), powers(INVERSE, len(data))
        white = WHITE[data]
        starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]]))
        if not len(starts):
            return [np.zeros(0, np.uint64)] * len(texts)
        words = np.add.reduceat(VALUES[data] * self.powers[:len(data)], starts) * self.inverses[starts]
        words = mix(words)
        ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
        runs = sum((words[k:len(words) - self.size + 1 + k] * self.factors[k] for k in range(self.size)),
                   np.zeros(max(0, len(words) - self.size + 1), np.uint64)) if len(words) >= self.size else words[:0]
        runs = mix(runs)
        out, low = [], 0
        for high in ends:
            if high - low >= self.size:
                out.append(np.unique(runs[low:high - self.size + 1]))
            elif high > low:
                whole = (words[low:high] * self.factors[:high - low]).sum(dtype=np.uint64)
                out.append(mix(np.array([whole + np.uint64(high - low)])))
            else:
                out.append(words[:0])
            low = high
        return out

    def __call__(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The shingles of each text, in order; null counts as empty."""
        part, size = [], 0
        for text in texts:
            part.append((text or "").encode())
            size += len(part[-1]) + 1
            if size >= SLICE_BYTES:
                yield from self._slice(part)
                part, size = [], 0
        if part:
            yield from self._slice(part)
