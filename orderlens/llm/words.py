"""Vectorised hashing of words and word shingles over Arrow or pandas batches of texts.

Texts are handled as UTF-8 bytes, many at a time, so that the cost is a few
nanoseconds per byte. Batches are cut into pieces of about `PIECE_BYTES`, so memory
follows the piece (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 18

#: The white space of `[\x20\x09-\x0D]`; every other byte belongs to a word.
SPACES = bytes([32, *range(9, 14)])

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit permutation of uint64 values (xor-shift and multiply)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(length, _STEP), np.full(length, _STEP_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least `length` of each."""
    return _powers(max(1 << 19, 1 << int(length).bit_length()))


def byte_codes(lower: bool = True) -> np.ndarray:
    """A random-looking 64-bit code for each byte; A-Z share the codes of a-z if `lower`."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


CODES = byte_codes()


def rolling_sums(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any byte range follows: see `range_hashes`."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end): equal bytes give equal hashes wherever they stand."""
    return (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]


def pieces(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of consecutive texts of about `PIECE_BYTES` together, with the index of their first."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > PIECE_BYTES:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, texts[first:]


def as_bytes(texts) -> list[bytes]:
    """Python or pandas strings as UTF-8; anything else counts as empty."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def arrow_texts(column) -> list[bytes]:
    """Texts of an Arrow string column as UTF-8; null counts as empty."""
    return [t or b"" for t in column.cast("binary").to_pylist()]


@dataclass
class Words:
    """The words of several texts, in order."""

    data: np.ndarray  # the texts as bytes, one after the other
    offsets: np.ndarray  # where each text starts in data
    owners: np.ndarray  # index of the text that a word belongs to
    hashes: np.ndarray
    starts: np.ndarray  # byte range of a word in data
    ends: np.ndarray

    def bounds(self) -> np.ndarray:
        """Text i has the words bounds[i] to bounds[i + 1]."""
        return np.searchsorted(self.owners, np.arange(len(self.offsets)))


def hashed_words(texts: list[bytes], separators: np.ndarray) -> Words:
    """Split texts at the bytes for which `separators` is true, and hash the words."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum(lengths + 1, out=offsets[1:])
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(separators[data], out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = mix(range_hashes(rolling_sums(data, CODES), starts, ends))
    return Words(data, offsets, np.searchsorted(offsets, starts, side="right") - 1, hashes, starts, ends)


def separator_table(separators: bytes = SPACES) -> np.ndarray:
    """The `separators` argument of `hashed_words` for a set of single bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of `length` consecutive words, in order; the order of words counts."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total = total * _STEP + words[k : k + count]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_sets(texts: list[bytes], length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles.

    A shingle is `length` consecutive words, in lower case for A-Z. A text with fewer words has its
    whole word sequence as its one shingle; a text without words has none.
    """
    separators = separator_table()
    for _, group in pieces(texts):
        words = hashed_words(group, separators)
        runs, bounds = sequence_hashes(words.hashes, length), words.bounds()
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            if last - first >= length:
                yield distinct(runs[first : last - length + 1])
            else:
                yield sequence_hashes(words.hashes[first:last], last - first) if last > first else runs[:0]
