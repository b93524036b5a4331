"""Hashes of the words of whole batches of texts, computed on their UTF-8 bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20

#: Byte classes: 0 separates words, every other value is the byte as hashed (A-Z as a-z).
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
SPACE_SEPARATED = LOWERED.copy()
SPACE_SEPARATED[list(SPACES)] = 0
LETTERS_ONLY = SPACE_SEPARATED.copy()
LETTERS_ONLY[[b for b in range(128) if not chr(b).isalnum()]] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, ...]:
    found = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size + 1, base, np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    return tuple(found)


class RollingHash:
    """Hashes of any substrings of a byte array in constant time each."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data)).bit_length())
        self.up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = offsets[0] if len(offsets) else 0
    return data[first:offsets[-1] if len(offsets) else 0], offsets - first


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``size`` bytes; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            limit = (ends[at - 1] if at else 0) + size
            stop = max(at + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                classes: np.ndarray = SPACE_SEPARATED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each row, in order, and the offsets of the rows among them."""
    code = classes[data]
    inside = code != 0
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return RollingHash(code)(starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each row's ``words``-word shingles, and the rows' offsets among them.

    A row with fewer words has its whole sequence as one shingle; one without words has none.
    """
    hashes, at = word_hashes(data, offsets)
    weights = [np.uint64(pow(BASE, 2 * i + 1, 1 << 64)) for i in range(words)]
    last = max(len(hashes) - words + 1, 0)
    joined = np.zeros(last, np.uint64)
    for i, weight in enumerate(weights):
        joined += hashes[i:last + i] * weight
    joined = mix(joined)
    sets = []
    for begin, end in zip(at[:-1], at[1:]):
        if end - begin >= words:
            part = np.sort(joined[begin:end - words + 1])
            sets.append(part[np.concatenate([[True], part[1:] != part[:-1]])])
        elif end > begin:
            short = sum((hashes[begin + i:begin + i + 1] * weights[i] for i in range(end - begin)),
                        np.full(1, end - begin, np.uint64))
            sets.append(mix(short))
        else:
            sets.append(hashes[:0])
    counts = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else hashes[:0]), np.concatenate([[0], np.cumsum(counts)])
