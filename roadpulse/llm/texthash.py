"""Vectorised byte, word and line hashing over columns of text.

A batch of texts is viewed as one byte array with document offsets. Prefix
polynomial hashes modulo 2**64 give the hash of any span in constant time, so
words, lines, shingles and fixed-length strings are hashed without a Python
loop. A null text counts as an empty one. Byte values are mapped to fixed
random 64-bit codes first, which keeps the hash free of structure.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BASE = 0xB492B66FBE98F273
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
LONG_WORD = 128         # crafted strings of some hundred bytes can share a polynomial hash modulo 2 ** 64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_codes(fold_case: bool = False) -> np.ndarray:
    """A fixed random 64-bit code for each byte value; A-Z share the codes of a-z when folding case."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def byte_class(members: bytes, inverted: bool = False) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return ~table if inverted else table


class Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if n >= len(self.up):
            size = max(n + 1, 2 * len(self.up), 1 << 16)
            with np.errstate(over="ignore"):
                self.up, self.down = (np.multiply.accumulate(np.concatenate(
                    ([np.uint64(1)], np.full(size - 1, b, dtype=np.uint64)))) for b in (BASE, INVERSE))


class Texts:
    """A run of whole texts as bytes: ``data``, and ``starts`` with one more entry than there are texts."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, powers: Powers) -> None:
        self.data, self.starts, self.powers = data, starts, powers
        powers.reach(len(data))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def prefix(self, codes: np.ndarray) -> np.ndarray:
        """Hash of ``data[:i]`` for every i."""
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(codes[self.data] * self.powers.up[:len(self.data)], out=out[1:])
        return out

    def span_hashes(self, prefix: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the spans, equal for equal content wherever it lies."""
        return (prefix[end] - prefix[begin]) * self.powers.down[begin]

    def word_hashes(self, prefix: np.ndarray, begin: np.ndarray, end: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
        """Like ``span_hashes``, but long words are digested, so that none can be crafted to collide.

        ``fold`` maps byte values that count as equal to one of them.
        """
        found = self.span_hashes(prefix, begin, end)
        for k in np.flatnonzero(end - begin >= LONG_WORD):
            word = self.data[begin[k]:end[k]]
            found[k] = int.from_bytes(blake2b(word if fold is None else fold[word], digest_size=8).digest(), "little")
        return found

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begins and ends of the maximal runs of member bytes within single texts."""
        n = len(self.data)
        if not n:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        inside = member[self.data]
        cuts = self.starts[:-1][self.starts[:-1] < n]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[cuts] = inside[cuts]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cuts = cuts[cuts > 0] - 1
        last[cuts] = inside[cuts]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def index_of(self, positions: np.ndarray) -> np.ndarray:
        """First index in sorted ``positions`` of each text; one more entry than there are texts."""
        return np.searchsorted(positions, self.starts)

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Per text, the number of bytes for which ``table`` is true."""
        total = np.concatenate(([0], np.cumsum(table[self.data], dtype=np.int64)))
        return total[self.starts[1:]] - total[self.starts[:-1]]


def text_slices(column: pa.Array, powers: Powers, limit: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes; yields (first row, texts).

    A single longer text forms a run of its own.
    """
    if not len(column):
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield first, Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], powers)
        first = last


def gather(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenation of ``data[begin:begin + size]``, and the offsets of the parts."""
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return data[np.repeat(begin - ends + size, size) + np.arange(total)], np.concatenate(([0], ends))


def lower_case() -> np.ndarray:
    """Maps the byte values of A-Z to a-z and all others to themselves."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def strings(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The spans as a column of binary values."""
    body, cuts = gather(data, begin, end - begin)
    return pa.BinaryArray.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(body)])


def owners(index: np.ndarray) -> np.ndarray:
    """The text number of each item, from the first item index of every text."""
    return np.repeat(np.arange(len(index) - 1), np.diff(index))


def windows(index: np.ndarray, size: int) -> np.ndarray:
    """First items of all windows of ``size`` consecutive items that stay within one text."""
    left = np.repeat(index[1:], np.diff(index)) - np.arange(index[-1])
    return np.flatnonzero(left >= size)


def sequence_hashes(items: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Order-dependent hashes of ``size`` consecutive item hashes from each index in ``first``."""
    out = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + items[first + k]
    return mix(out)
