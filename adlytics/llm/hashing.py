"""Hashes of words and word shingles over whole Arrow string columns.

Everything works on the UTF-8 bytes of a column at once. A word's hash is a
polynomial over randomly mapped bytes modulo 2**64, read off a running sum, so
no Python object is made for a word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Bytes that are hashed at once; bounds the memory of the running sums.
PIECE_BYTES = 1 << 20
#: Bytes of text that callers should hand over at once.
SLICE_BYTES = 4 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a text column: ``begin``, ``end`` in ``data``, their ``hash``;
    the words of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte, and the powers of an odd base and its inverse."""
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    base = 0x9E3779B97F4A7C15
    powers = [np.full(PIECE_BYTES, x, np.uint64) for x in (base, pow(base, -1, 2**64))]
    for x in powers:
        x[0] = 1
        np.cumprod(x, out=x)
    return values, powers[0], powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: none) and where each one starts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data and data.size else np.zeros(0, np.uint8)
    return flat, starts - starts[0]


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words between separator bytes, with A-Z in lower case."""
    data, starts = text_bytes(texts)
    return words_of_bytes(LOWER[data], starts, separators)


def words_of_bytes(data: np.ndarray, starts: np.ndarray, separators: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    begin = np.flatnonzero(inside & (cut | ~before))
    end = np.flatnonzero(before & (cut | ~inside))
    return Words(data, begin, end, _word_hashes(data, begin, end), np.searchsorted(begin, starts))


def _word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    values, up, down = _tables()
    out, at = np.empty(len(begin), np.uint64), 0
    while at < len(begin):
        low = begin[at]
        to = max(at + 1, int(np.searchsorted(end, low + PIECE_BYTES, "right")))
        total, carried = np.uint64(0), np.uint64(1)
        if end[to - 1] - low > PIECE_BYTES:  # one word longer than a piece
            for k in range(low, end[at], PIECE_BYTES):
                part = values[data[k : min(end[at], k + PIECE_BYTES)]]
                with np.errstate(over="ignore"):
                    total = total + (part * up[: len(part)]).sum(dtype=np.uint64) * carried
                    carried = carried * up[-1] * up[1]
            out[at] = total
        else:
            sums = np.zeros(end[to - 1] - low + 1, np.uint64)
            np.cumsum(values[data[low : end[to - 1]]] * up[: len(sums) - 1], out=sums[1:])
            b, e = begin[at:to] - low, end[at:to] - low
            out[at:to] = (sums[e] - sums[b]) * down[b]
        at = to
    return mix(out)


def shingles(found: Words, first: np.ndarray | None = None, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words, and where each text's windows
    start. A text of fewer words, but not none, is one window."""
    first = found.first if first is None else first
    count = np.diff(first)
    windows = np.where(count == 0, 0, np.maximum(count - size + 1, 1))
    starts = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], windows)
    length = np.repeat(np.minimum(count, size), windows)
    total, factor = length.astype(np.uint64), 1
    padded = np.concatenate([found.hash, np.zeros(size, np.uint64)])
    for k in range(size):
        factor = factor * 0xD1342543DE82EF95 % 2**64
        total += np.where(k < length, padded[at + k], np.uint64(0)) * np.uint64(factor)
    return mix(total), starts


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES):
    """Parts of a batch with at most ``most`` bytes of text each, or one row."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(size):
        to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, to - at)
        at = to


@cache
def _factors() -> tuple[np.ndarray, np.ndarray]:
    made = np.random.default_rng(7).integers(0, 2**31, (2, 1024), dtype=np.uint32)
    return made[0] * np.uint32(2) + np.uint32(1), made[1] * np.uint32(2) + np.uint32(1)


def minhashes(hashes: np.ndarray, starts: np.ndarray, count: int, skip: int = 0) -> np.ndarray:
    """``count`` minhash values (rows), those after the first ``skip``, for each
    text (columns) that has windows."""
    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    filled = starts[:-1][np.diff(starts) > 0]
    out = np.empty((count, len(filled)), np.uint32)
    if not len(filled):
        return out
    a, b = (x[skip:] for x in _factors())
    step = np.empty_like(low)
    other = np.empty_like(low)
    for k in range(count):
        np.multiply(low, a[k], out=step)
        np.multiply(high, b[k], out=other)
        np.bitwise_xor(step, other >> np.uint32(15), out=step)
        np.add(step, other, out=step)
        np.minimum.reduceat(step, filled, out=out[k])
    return out


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit key for each band (columns) of each text (rows)."""
    out = np.empty((signature.shape[1], bands), np.uint64)
    for band in range(bands):
        key = np.full(signature.shape[1], band + 1, np.uint64)
        for row in signature[band * rows : (band + 1) * rows]:
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
        out[:, band] = key
    return out.view(np.int64)
