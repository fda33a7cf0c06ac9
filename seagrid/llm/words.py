"""Words, windows and lines of many texts at once, as arrays of 64-bit hashes.

Texts are joined to one buffer of UTF-8 bytes. The hash of a run of bytes is a
sum of byte values times powers of an odd number, so prefix sums give the hash
of any word or line without a loop over characters. Different runs of one
corpus share a hash with a chance of about one in 2**64 per pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np

#: Bytes of text handled at once; the arrays beside them take about thirty times as much.
BLOCK_BYTES = 1 << 21

_random = np.random.default_rng(20_011)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
STEP, WINDOW_STEP, MIX = (np.uint64(int(x) | 1) for x in _random.integers(1, 2**63, 3))
BACK = np.uint64(pow(int(STEP), -1, 2**64))


def segments(text, border: re.Pattern, size: int = 1 << 20) -> Iterator:
    """Consecutive parts of a long text (or bytes) of about `size`, cut at the next place where `border` matches."""
    start = 0
    while start < len(text):
        found = border.search(text, start + size) if len(text) - start > size else None
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * MIX
    return h ^ (h >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the window of `size` words from each word on; the last size - 1 are cut short."""
    out = np.zeros(len(words), dtype=np.uint64)
    for k in range(size):
        n = len(words) - k
        if n > 0:
            out[:n] = out[:n] * WINDOW_STEP + words[k:]
    return mixed(out)


class TextBlock:
    """UTF-8 texts joined by line feeds; a null text counts as empty.

    Words are runs without ASCII white space. `text_start` has the place of each
    text in `bytes` and `first_word` the number of its first word; both end with
    an entry for the end of the block.
    """

    def __init__(self, texts: list[bytes | None], lower: bool = False):
        joined = b"\n".join(t or b"" for t in texts) + b"\n"
        self.bytes = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
        self.text_start = np.concatenate([[0], np.cumsum([len(t or b"") + 1 for t in texts], dtype=np.int64)])
        self.space = (self.bytes == 32) | ((self.bytes >= 9) & (self.bytes <= 13))
        edge = np.flatnonzero(np.diff(self.space, prepend=True))
        self.start, self.end = edge[::2], edge[1::2]
        self.first_word = np.searchsorted(self.start, self.text_start)

    @cached_property
    def _sums(self) -> np.ndarray:
        value = BYTE_VALUES.take(self.bytes) * powers(STEP, len(self.bytes))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])

    @cached_property
    def _back(self) -> np.ndarray:
        return powers(BACK, len(self.bytes) + 1)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each run of bytes from start to end."""
        return mixed((self._sums[end] - self._sums[start]) * self._back[start])

    @cached_property
    def words(self) -> np.ndarray:
        return self.hashes(self.start, self.end)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has; the line feed after a text isn't counted."""
        total = np.concatenate([[0], np.cumsum(marks)])
        return total[self.text_start[1:] - 1] - total[self.text_start[:-1]]
