"""Words and runs of words over whole batches of texts, in NumPy.

Texts are worked on in blocks of about a megabyte: one array holds all texts of a
block, so the cost of a call is shared by thousands of words.  Memory is bounded by
the block, or by one text where that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_table(separators: bytes) -> np.ndarray:
    """True for each byte that belongs to a word, given the bytes that separate words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: White space of one byte; everything else belongs to a word.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII letters in lower case, digits and every byte of other scripts make words.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in blocks of about ``limit`` bytes, each with its first row; null counts as empty."""
    rows: list[bytes] = []
    first = size = 0
    pa.default_memory_pool().release_unused()  # what earlier batches took
    for row, text in enumerate(texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())):
        data = text.as_py() or b""
        if rows and size + len(data) > limit:
            yield first, rows
            first, rows, size = row, [], 0
        rows.append(data)
        size += len(data)
    if rows:
        yield first, rows


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that equal ones stay equal and all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        _powers, _inverses = (
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, factor, np.uint64)]))
            for factor in (_FACTOR, _INVERSE)
        )
    return _powers, _inverses


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice ``codes[start:end]``; equal slices have equal hashes wherever they stand."""
    powers, inverses = _tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    terms = mix(codes.astype(np.uint64) + np.uint64(1)) if codes.dtype.itemsize > 4 else (codes.astype(np.uint64) + np.uint64(1))
    terms *= powers[: len(codes)]
    np.cumsum(terms, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a block of texts: where they stand in ``data``, and the first word of each text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(np.frombuffer(self.data, np.uint8), self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def text(self, first: int, last: int) -> bytes:
        """Words from ``first`` up to ``last`` joined by one space."""
        return b" ".join(self.data[a:b] for a, b in zip(self.starts[first:last].tolist(), self.ends[first:last].tolist(), strict=True))

    def grams(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words that stay within one text."""
        first = np.arange(max(0, len(hashes) - size + 1))
        last_text = np.repeat(self.firsts[1:], self.counts())[: len(first)]
        first = first[first + size <= last_text]
        return first, run_hashes(hashes, first, size)


def run_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words from the words' own hashes."""
    out = np.zeros(len(first), np.uint64)
    for step in range(size):
        out *= np.uint64(_FACTOR)
        out += hashes[first + step]
    return mix(out)


def find_words(texts: list[bytes], is_word: np.ndarray) -> Words:
    """All maximal runs of word bytes in each text."""
    data = b"\n".join(texts) + b"\n"
    inside = is_word[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def sliding_min(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of each ``window`` successive values."""
    if len(values) < window:
        return values[:0]
    least, size = values, 1
    while 2 * size <= window:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    return least if size == window else np.minimum(least[: len(values) - window + 1], least[window - size :])
