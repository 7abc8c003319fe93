"""Vectorised word and n-gram hashing over the UTF-8 bytes of Arrow text columns.

Tasks read a whole Arrow batch as one byte buffer, so no Python object is made
per word.  Hashes are 64 bits wide, depend only on the bytes hashed, and are the
same in every process.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which keeps the working
# arrays in the processor's cache; a longer text forms a slice by itself.
SLICE_BYTES = 1 << 18

_RANDOM = np.random.default_rng(20240607)
# What each byte counts as in a hash: different numbers from 1 to 4095.
BYTE_VALUES = (1 + _RANDOM.choice(4095, 256, replace=False)).astype(np.uint16)
# Polynomials modulo a prime, for two random bases: which of two different runs share both
# values is then a matter of chance, however regular the runs are.
_PRIME = np.uint64((1 << 31) - 1)
_BASES = [int(b) for b in _RANDOM.integers(1 << 20, int(_PRIME), 2)]
_BITS = np.uint64(31)


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and what each byte counts as."""

    inside: np.ndarray
    folded: np.ndarray


def _rule(separators: set[int], fold: bool) -> WordRule:
    inside = np.array([b not in separators for b in range(256)])
    folded = np.array([b + 32 if fold and 65 <= b <= 90 else b for b in range(256)], np.uint8)
    return WordRule(inside, folded)


# Runs of anything but ASCII space and control white space, as written or with A-Z lowered.
SPACED_WORDS = _rule({0x20, *range(0x09, 0x0E)}, fold=False)
SPACED_WORDS_FOLDED = _rule({0x20, *range(0x09, 0x0E)}, fold=True)
# Runs of ASCII letters, digits and all non-ASCII characters, with A-Z lowered.
ALNUM_WORDS_FOLDED = _rule(
    {*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)}, fold=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _folded(x: np.ndarray) -> np.ndarray:
    """``x`` made smaller without changing it modulo the prime."""
    return (x & _PRIME) + (x >> _BITS)


def _reduced(x: np.ndarray) -> np.ndarray:
    x = _folded(_folded(x))
    return x - _PRIME * (x >= _PRIME)


def powers(n: int, base: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo the prime."""
    out = np.ones(max(n, 1), np.uint64)
    have = 1
    while have < n:
        more = min(have, n - have)
        out[have:have + more] = _reduced(out[:more] * np.uint64(pow(base, have, int(_PRIME))))
        have += more
    return out


@lru_cache(maxsize=2)
def _scales(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(powers(size + 1, base).astype(np.uint32), powers(size + 1, pow(base, -1, int(_PRIME))).astype(np.uint32))
            for base in _BASES]


class Runs:
    """Hashes of any run of neighbouring items (words or bytes), from prefix sums.

    A run's hash depends only on the items in it, not on where it stands.
    """

    def __init__(self, items: np.ndarray):
        small = items.dtype == np.uint16  # values of bytes
        lanes = (items, items) if small else (items & _PRIME, items >> np.uint64(33))
        self._count, self._lanes = len(items), []
        for (up, down), lane in zip(_scales(max(SLICE_BYTES, 1 << int(len(items)).bit_length())), lanes):
            terms = np.multiply(lane, up[:len(items)], dtype=np.uint64)
            if not small or len(items) > 1 << 20:  # otherwise their sum stays under 2 ** 64
                terms = _folded(terms)
            sums = np.zeros(len(items) + 1, np.uint64)
            np.cumsum(terms, out=sums[1:])
            self._lanes.append((sums, down))

    def _hashes(self, starts, ends) -> np.ndarray:
        high, low = (_reduced(_folded(_folded(sums[ends] - sums[starts])) * down[starts]) for sums, down in self._lanes)
        return mix(high << np.uint64(32) | low)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._hashes(starts, ends)

    def of_length(self, n: int) -> np.ndarray:
        count = max(0, self._count + 1 - n)
        return self._hashes(slice(0, count), slice(n, n + count))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of each row's text in them."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole rows in slices of about ``size`` bytes: first row, bytes, offsets."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass(frozen=True)
class Words:
    """The words of some rows: byte spans, hashes, and where each row's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray  # one more than rows: words of row i are rows[i]:rows[i + 1]


def find_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    inside = rule.inside[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    rows = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(starts, ends, np.zeros(0, np.uint64), rows)
    to = np.cumsum(ends - starts)
    letters = BYTE_VALUES[rule.folded[data[inside]]]
    return Words(starts, ends, Runs(letters).between(np.append(0, to[:-1]), to), rows)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` neighbouring word hashes (rows are not told apart)."""
    return Runs(words).of_length(n)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while 2 * have <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    return out if have == width else np.minimum(out[:len(values) - width + 1], out[width - have:])


def window_minima(grams: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` grams, the place of its first smallest gram.

    The choice depends only on the grams in the window, so two equal windows
    choose the same gram wherever they stand.
    """
    bits = np.uint64(max(1, int(len(grams)).bit_length()))
    keyed = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    return (sliding_min(keyed, width) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def spans_within(rows: np.ndarray, length: int, total: int) -> np.ndarray:
    """True for each start whose ``length`` neighbouring items all lie in one row."""
    count = max(0, total - length + 1)
    good = np.ones(count, bool)
    for cut in np.unique(rows[1:-1]) if count else ():
        good[max(0, cut - length + 1):cut] = False
    return good


def row_of(rows: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The row that each item belongs to."""
    return np.searchsorted(rows, places, "right") - 1
