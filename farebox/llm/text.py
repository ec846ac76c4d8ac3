"""Texts as bytes: word boundaries, word hashes and batches of bounded size, all computed on whole Arrow columns.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage return. A word's hash is
a polynomial over its bytes, taken from one running sum per batch, so no Python loop touches single words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20
HASH_BYTES = 1 << 19  # hashed at a time, which takes about 40 times as much memory
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_powers = _scales = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """`_BASE` to the powers 0, 1, ... and BATCH_BYTES, BATCH_BYTES - 1, ..., `size` or more of each, kept by the worker."""
    global _powers, _scales
    if len(_powers) < size:
        size, base = max(size, HASH_BYTES + 1), int(_BASE)
        steps = np.full(size, _BASE)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[:] = pow(base, -1, 2**64)
        steps[0] = pow(base, BATCH_BYTES, 2**64)
        _scales = np.multiply.accumulate(steps, out=steps)
    return _powers, _scales


class Texts(NamedTuple):
    """The bytes of a column of texts, one after another; text i lies in data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a column of texts; text i has the words first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """View a text column as bytes; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return Texts(data, bounds - bounds[0])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end]; equal bytes give equal hashes wherever they lie. Starts must ascend."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        base = int(starts[done])
        most = base + (HASH_BYTES if ends[done] - base <= HASH_BYTES else BATCH_BYTES)
        upto = int(np.searchsorted(starts, most, "left"))
        fits = ends[done:upto] <= most
        upto = done + int(len(fits) if fits.all() else np.argmin(fits))
        if upto == done:  # one span longer than a batch
            digest = hashlib.blake2b(data[base : int(ends[done])].tobytes(), digest_size=8).digest()
            out[done] = int.from_bytes(digest, "little")
            done += 1
            continue
        last = int(ends[done:upto].max())
        powers, scales = _power_tables(last - base + 1)
        sums = np.zeros(last - base + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[base:last]] * powers[: last - base], out=sums[1:])
        s, e = starts[done:upto] - base, ends[done:upto] - base
        # Each span is scaled to the same power, so its place in the batch does not matter.
        out[done:upto] = (sums[e] - sums[s]) * scales[s]
        done = upto
    return mix(out)


def word_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word."""
    data, bounds = texts
    word = ~_IS_SPACE[data]
    opens, closes = word.copy(), word.copy()
    if len(data):
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        opens[edges] = word[edges]
        closes[edges - 1] = word[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def words_of(texts: Texts, lower: bool = False) -> Words:
    """All words with their hashes, after lower-casing A-Z where asked."""
    starts, ends, first = word_bounds(texts)
    data = lower_ascii(texts.data) if lower else texts.data
    return Words(hash_spans(data, starts, ends), starts, ends, first)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words; a shorter text gives one hash of all its words, an empty one none."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * _BASE + words[i : len(words) - size + 1 + i]
    return mix(out + np.uint64(size))


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold at most `most` bytes; a longer text gets a batch of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop
