"""Words of many texts hashed at once: numpy over the UTF-8 bytes of an Arrow column.

An alphabet says which bytes belong to words and which letters count as
equal.  A word's 64-bit hash is a polynomial over random codes of its bytes,
taken from running sums, so no text is cut into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_CHUNK_BYTES = 2_000_000
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the splitmix64 finaliser)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def alphabet(separators: list[int]) -> np.ndarray:
    """A code for every byte: 0 for separators, and A-Z have the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[separators] = 0
    return codes


#: Words are runs of anything but ASCII white space.
SPACED = alphabet([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters and digits and of anything beyond ASCII.
PLAIN = alphabet([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def _power(n: int, base: np.uint64) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, _CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= _CHUNK_BYTES + 1:
            _powers[int(base)] = known
    return known[:n]


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of about 2 MB; a longer text stands alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CHUNK_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words begin (with the end as last entry)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    coded = codes[data]
    inside = coded != 0
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    coded *= _power(len(data), _BASE)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(coded, out=sums[1:])
    hashes = (sums[end] - sums[start]) * _power(len(data), _INVERSE)[start]
    return mix(hashes), np.searchsorted(start, offsets)


def shingles(words: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of ``length`` words from each position on, and the row of that position (-1: it would leave its text)."""
    rows = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    total = np.zeros(len(words), np.uint64)
    for step in range(min(length, len(words))):
        moved = words[step:] * (mix(np.array([step + 1], np.uint64) * _BASE)[0] | np.uint64(1))
        total[: len(words) - step] += moved
    left = np.repeat(begins[1:], np.diff(begins)) - np.arange(len(words))
    return mix(total), np.where(left >= length, rows, -1)


def blobs(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Columns cut by part number, as bytes: one shuffled row per part instead of one per value."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else []
    for lo, hi in zip(edges, [*edges[1:], len(part)]):
        yield int(part[lo]), [c[order[lo:hi]].tobytes() for c in columns]
