"""Words of Arrow text columns as 64-bit hashes, computed with numpy over whole batches.

The operators of this package compare long runs of words. Hashing the words of
a few megabytes of text at once, instead of splitting every text into Python
strings, keeps those comparisons cheap. A word is a run of bytes outside a set
of ASCII separators, so characters beyond ASCII always belong to words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the control characters from tab to carriage return.
BLANKS = frozenset([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = frozenset(b for b in range(0x80) if not chr(b).isalnum())

PIECE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
_symbols = np.random.RandomState(20240229).randint(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base ("up") or of its inverse ("down") modulo 2**64."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others; a permutation of the 64-bit numbers."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=out[1:])
    return out


def _between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values from ``start`` to ``end`` (exclusive), wherever they stand."""
    return mix((sums[end] - sums[start]) * _power("down", len(sums))[start])


@dataclass
class Words:
    """The words of several texts in a row; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    symbols: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return _between(self.symbols, self.start, self.end)

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Hashes of the first ``n_bytes`` bytes of every word, or of the whole word if it is shorter."""
        return _between(self.symbols, self.start, np.minimum(self.end, self.start + n_bytes))


def split_words(texts: pa.Array, separators: frozenset[int] = BLANKS, lower: bool = True) -> Words:
    """Find the words of every text. ``lower`` compares A-Z as a-z; a null text has no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]

    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = inside.take(data)
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = word[cuts]
    ends[cuts - 1] = word[cuts - 1]
    start = np.flatnonzero(begins)

    symbols = _symbols.copy()
    if lower:
        symbols[65:91] = symbols[97:123]
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets), _sums(symbols.take(data)))


def hash_runs(hashes: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hashes of the runs of ``length`` words from each place in ``start``."""
    return _between(_sums(hashes), start, start + length)


def run_starts(first: np.ndarray, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``size`` words begin in texts that begin at ``first``, and the number of runs per text.

    With ``short`` a text of fewer words, but not of none, counts as one run.
    """
    n = np.diff(first)
    many = np.where(n >= size, n - size + 1, np.minimum(n, 1) if short else 0)
    until = np.cumsum(many)
    return np.repeat(first[:-1] - until + many, many) + np.arange(many.sum()), many


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` words within a text, or the whole text as one run if it has fewer words.

    Returns the runs' hashes, the index of their first words, and for every
    text the index of its first run (with one more entry for the end).
    """
    start, many = run_starts(words.first, size, short=True)
    hashes = hash_runs(words.hashes(), start, np.repeat(np.minimum(words.counts, size), many))
    return hashes, start, np.concatenate([[0], np.cumsum(many)])


def pieces(batches: Iterable[pa.RecordBatch], text: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of column ``text``, or a single longer row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        until, at = np.cumsum(lengths.astype(np.int64)), 0
        while at < batch.num_rows:
            done = until[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(until, done + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop
