"""Words of whole texts as arrays of hashes.

Operators that compare texts by words need the words of millions of texts. A
Python string per word would cost more than the comparison, so the words of an
Arrow batch are found and hashed together, with numpy, on the UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as bytes; null becomes empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of texts: maximal runs of bytes that do not separate words.

    ``separators`` holds the separating bytes and must contain the line feed.
    A-Z count as a-z. Equal words have equal hashes in every task and run.
    """

    def __init__(self, separators: bytes = WHITE_SPACE):
        self._is_word = np.ones(256, dtype=bool)
        self._is_word[list(separators)] = False
        self._value = mix64(np.arange(1, 257, dtype=np.uint64))
        self._value[65:91] = self._value[97:123]
        self._separators = np.frombuffer(separators, dtype=np.uint8)
        self._grow(_WINDOW + 1)

    def _grow(self, n: int) -> None:
        self._power, self._inverse = _powers(_BASE, n), _powers(_BASE_INVERSE, n)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words start (one more entry than texts)."""
        data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        hashes, starts, at = [], [], 0
        while at < len(data):
            end = self._cut(data, at)
            h, s = self._window(data[at:end])
            hashes.append(h)
            starts.append(s + at)
            at = end
        if not hashes:
            return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        offsets = np.zeros(len(texts) + 1, dtype=np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)

    def _cut(self, data: np.ndarray, at: int) -> int:
        """The end of the next window, which never divides a word."""
        end = at + _WINDOW
        if end >= len(data):
            return len(data)
        while end < len(data) and self._is_word[data[end - 1]]:
            ahead = np.flatnonzero(~self._is_word[data[end : end + _WINDOW]])
            end = end + int(ahead[0]) + 1 if len(ahead) else min(len(data), end + _WINDOW)
        return end

    def _window(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        if n > len(self._power):
            self._grow(n)
        word = np.zeros(n + 2, dtype=np.int8)
        word[1:-1] = self._is_word[data]
        edges = np.diff(word)
        start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self._value[data] * self._power[:n], out=total[1:])
        return mix64((total[end] - total[start]) * self._inverse[start]), start


class ShingleHasher:
    """The set of hashed word n-grams of each text.

    A text with fewer than ``size`` words has its whole sequence as its only
    shingle; one without words has none.
    """

    def __init__(self, size: int = 5, separators: bytes = WHITE_SPACE):
        self.size = size
        self._words = WordHasher(separators)
        self._place = mix64(np.arange(1000, 1000 + size, dtype=np.uint64)) | np.uint64(1)

    def __call__(self, texts: list[bytes]):
        """Yields one sorted array of distinct shingle hashes for each text."""
        words, at = self._words(texts)
        n = self.size
        mixed = np.zeros(max(0, len(words) - n + 1), dtype=np.uint64)
        for j in range(n):
            mixed += words[j : j + len(mixed)] * self._place[j]
        mixed = mix64(mixed)
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b - a >= n:
                yield np.unique(mixed[a : b - n + 1])
            elif b > a:
                short = (words[a:b] * self._place[: b - a]).sum(dtype=np.uint64)
                yield mix64(np.array([short + np.uint64(b - a)], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
