"""Words of whole texts as numpy arrays, read straight from Arrow buffers.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``, or other than
a given set of separators.  Hashes are 64-bit polynomials over randomised bytes
(or word hashes), so the hash of any run of words comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_SLICE_BYTES = 2 << 20
_BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BYTE_BASE)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: ASCII letters and digits, and all bytes of other characters, make terms.
NOT_IN_TERMS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)


def _powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i < n."""
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    steps = np.full((2, n), 1, np.uint64)
    steps[0, 1:], steps[1, 1:] = base, inverse
    return np.cumprod(steps[0]), np.cumprod(steps[1])


_BYTE_POWERS = _powers(_BYTE_BASE, _BLOCK)
_WORD_POWERS = _powers(_WORD_BASE, _BLOCK)
_SECOND_POWERS = _powers(np.uint64(0xA0761D6478BD642F), _BLOCK)


def slices(batches: Iterator[pa.RecordBatch], *text_columns: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about 2 MB of text, or one row."""
    for batch in batches:
        size = np.zeros(batch.num_rows, np.int64)
        for name in text_columns:
            size += np.diff(_flat(batch.column(name))[1])
        if not batch.num_rows:
            continue
        cuts = np.flatnonzero(np.diff(np.cumsum(size) // _SLICE_BYTES, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each row's offsets into them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for ascending ranges, in bounded blocks."""
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
        part = values[base:ends[j - 1]]
        forward, inverse = powers
        if len(part) > _BLOCK:                # one range longer than a block
            for k in range(0, len(part), _BLOCK):
                piece = part[k:k + _BLOCK]
                out[i:j] = mix(out[i:j] + (piece * forward[:len(piece)]).sum())
        else:
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * forward[:len(part)], out=sums[1:])
            s, e = starts[i:j] - base, ends[i:j] - base
            out[i:j] = (sums[e] - sums[s]) * inverse[s]
        i = j
    return mix(out)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range ``data[start:end]``; ranges ascend."""
    out = np.zeros(len(starts), np.uint64)
    for a in range(0, len(starts), _BLOCK):
        s, e = starts[a:a + _BLOCK], ends[a:a + _BLOCK]
        out[a:a + _BLOCK] = _range_hashes(_BYTE_VALUES[data[s[0]:e[-1]]], s - s[0], e - s[0], _BYTE_POWERS)
    return out


def words(texts: pa.Array, lower: bool = False, separators: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's offsets into them; ``lower`` ignores the case of A-Z."""
    data, offsets = _flat(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    before = np.roll(inside, 1)
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside[1:].copy()
    after[offsets[offsets > 0] - 1] = False
    ends = np.flatnonzero(inside[:-1] & ~after) + 1
    return byte_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def runs(hashes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``length`` words inside one row: its hash, row and place in the row."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[row] + place
    return _range_hashes(hashes, starts, starts + length, _WORD_POWERS), row, place


def second_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """32-bit hashes of runs of ``length`` words, independent of those of :func:`runs`; ``starts`` ascend."""
    found = _range_hashes(mix(hashes + _BYTE_BASE), starts, starts + length, _SECOND_POWERS)
    return (found >> np.uint64(32)).astype(np.uint32).view(np.int32)
