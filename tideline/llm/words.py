"""Word hashes of many texts at once.

A word is a maximal run of characters other than space and tab to carriage
return.  All of these are single bytes in UTF-8, so words are found on the raw
bytes of an Arrow string column, and one pass of array operations hashes every
word of a batch.  Equal words have equal 64-bit hashes; different words share
one with a probability of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1_000_000

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SPACE_OR_SIGN = SPACE | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FOLDED = _BYTE_VALUE.copy()
_FOLDED[65:91] = _BYTE_VALUE[97:123]
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``n``; kept and grown between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        # Twice as many as before, but tables for longer texts than a slice aren't kept.
        have = np.full(max(n, 1, min(2 * n, SLICE_BYTES + 1)), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= SLICE_BYTES + 1:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can pick a bucket."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """Running sums from which the hash of any stretch of ``data`` follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end), equal for equal bytes anywhere."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array and the offsets of its rows (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if large else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose ``column`` holds about ``max_bytes``;
    a longer text is a slice of its own."""
    _, at = utf8(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    row: np.ndarray  # index of the text in the slice
    start: np.ndarray  # first byte, within the bytes of the slice
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # for each text, index of its first word; one more at the end


def words(texts: pa.Array, fold_case: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """Find and hash the words of ``texts``; ``fold_case`` lower-cases A to Z.

    ``gaps`` says for each byte whether it separates words.
    """
    data, at = utf8(texts)
    inside = ~gaps[data]
    opens, closes = inside.copy(), np.ones(len(data), bool)
    edge = at[1:-1][at[1:-1] < len(data)]  # a text's first byte opens a word
    opens[1:] &= ~inside[:-1]
    opens[edge] = inside[edge]
    closes[:-1] = ~inside[1:]
    closes[edge[edge > 0] - 1] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes & inside) + 1
    sums = prefix_sums(data, _FOLDED if fold_case else _BYTE_VALUE)
    first = np.searchsorted(start, at)
    row = np.repeat(np.arange(len(at) - 1), np.diff(first))
    return Words(row, start, end, stretch_hashes(sums, start, end), first)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words: (row, hash, index of the first word),
    sorted by row and hash.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    count = np.diff(found.first)
    weights = powers(0xD6E8FEB86659FD93, size + 1)[1:]
    n = max(len(found.hash) - size + 1, 0)
    value = np.full(n, size, np.uint64)
    for k in range(size):
        value += found.hash[k : k + n] * weights[k]
    whole = np.flatnonzero(found.row[:n] == found.row[size - 1 : size - 1 + n])
    short = np.flatnonzero((count > 0) & (count < size))
    tail = count[short].astype(np.uint64)
    for k in range(size - 1):
        has = count[short] > k
        tail[has] += found.hash[found.first[short[has]] + k] * weights[k]
    first = np.concatenate([whole, found.first[short]])
    value = mix(np.concatenate([value[whole], tail]))
    order = np.argsort(value)
    row = found.row[first[order]]
    order = order[np.argsort(row.astype(np.uint16) if len(count) < 65536 else row, kind="stable")]
    first, value = first[order], value[order]
    row = found.row[first]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new], first[new]
