"""Find benchmark passages in documents, also when a few characters differ.

By the q-gram lemma, a copy of a passage with at most `e` edits keeps all but `q * e` of its q-grams, and their places
differ from the passage's by a shift that varies by `e` at most. So for every document the shared q-grams are counted in
overlapping bands of shifts; a band with enough of them marks a region, and a banded alignment decides whether the
region holds the passage within its edit budget.

Texts and passages are compared in lower case (A-Z) with each run of white space as one space. Every document is read
whole. The benchmark is taken in blocks of bounded size, each of which goes to all tasks. Passages of fewer than
MIN_LENGTH bytes are too short to tell and match nothing, as do null ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import lower_ascii, text_batches, texts_of

Q = 8
EDITS = 0.05  # edits allowed, as a share of a passage's length
MIN_LENGTH = 40
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 24
_WINDOW = 64


def plain(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes with one space for each run of white space, and where each byte came from."""
    lowered = lower_ascii(data)
    space = (lowered == 32) | ((lowered >= 9) & (lowered <= 13))
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[:1] = True
    at = np.flatnonzero(keep)
    return np.where(space[at], np.uint8(32), lowered[at]), at


def _grams(data: np.ndarray) -> np.ndarray:
    """Each run of Q bytes as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.lib.stride_tricks.as_strided(data, (len(data) - Q + 1, Q), (1, 1)).copy().view("<u8")[:, 0]


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


def edits_of(passage: np.ndarray, region: np.ndarray, most: int, shift: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into a part of the region, and where that part ends.

    Only alignments within `shift` +- 2 * most + 1 of the region's diagonal are looked at; more than `most` edits count
    as most + 1.
    """
    half = 2 * most + 1
    width = 2 * half + 1
    padded = np.concatenate([np.zeros(half + len(passage) + width, np.int16) - 1, region, np.full(half + len(passage) + width, -1)])
    base, steps = half + len(passage) + width + shift - half, np.arange(width)
    cost = np.zeros(width, np.int64)
    for i, letter in enumerate(passage):
        here = padded[base + i : base + i + width]
        skip = np.append(cost[1:] + 1, most + 1)
        cost = np.minimum(cost + (here != letter), skip)
        cost = np.minimum.accumulate(cost - steps) + steps
    best = int(cost.argmin())
    return min(int(cost[best]), most + 1), shift - half + best + len(passage)


class Block:
    """Some passages with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        found = [(i, plain(np.frombuffer(text.strip().encode(), np.uint8))[0]) for i, text in items if text and text.strip()]
        self.items = [(i, data) for i, data in found if len(data) >= MIN_LENGTH]
        lengths = np.array([len(data) for _, data in self.items], np.int64)
        self.most = np.minimum((lengths * EDITS).astype(np.int64), (lengths - Q) // (2 * Q))
        self.needed = lengths - Q + 1 - Q * self.most
        grams = [_grams(data) for _, data in self.items]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams] + [np.zeros(0, np.int64)])
        grams = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        self.grams, self.first, self.often = np.unique(grams[order], return_index=True, return_counts=True)
        self.item, self.place = item[order], place[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_slot(self.grams)] = True
        # Whatever the passage, a region that holds it has a window with at least this share of shared q-grams.
        self.share = 0.9 * float((self.needed / (lengths + self.most)).min()) if len(lengths) else 1.0

    def matches(self, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, start, end, edits) for each passage found in plain text; the best place of each region."""
        grams = _grams(text)
        likely = self.filter[_slot(grams)]
        sums = np.concatenate([[0], np.cumsum(likely)])
        step = np.arange(0, max(len(grams), 1), _WINDOW // 2)
        dense = sums[np.minimum(step + _WINDOW, len(grams))] - sums[np.minimum(step, len(grams))] >= self.share * _WINDOW / 2
        if not dense.any():
            return
        longest = max(len(data) for _, data in self.items)
        near = np.zeros(len(grams) + 1, np.int64)
        np.add.at(near, np.maximum(step[dense] - longest, 0), 1)
        np.subtract.at(near, np.minimum(step[dense] + longest + _WINDOW, len(grams)), 1)
        at = np.flatnonzero(likely & (np.cumsum(near[:-1]) > 0))
        which = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        hit = self.grams[which] == grams[at]
        at, which = at[hit], which[hit]
        often = self.often[which]
        ends = np.cumsum(often)
        row = np.repeat(self.first[which] - ends + often, often) + np.arange(ends[-1] if len(ends) else 0)
        at, item = np.repeat(at, often), self.item[row]
        shift = at - self.place[row] + len(text)  # never negative
        bands = shift // (self.most[item] + 1)
        keys = np.concatenate([(item << 40) | bands, (item << 40) | (bands + 1)])  # each band overlaps the next by half
        keys, counts = np.unique(keys, return_counts=True)
        done: dict[int, int] = {}
        for key in keys[counts >= self.needed[keys >> 40]].tolist():
            item, band = key >> 40, key & (2**40 - 1)
            most, (name, data) = int(self.most[item]), self.items[item]
            start = band * (most + 1) - len(text)
            if start <= done.get(item, -len(text)):
                continue
            left = max(start - 3 * most - 3, 0)
            region = text[left : max(start, 0) + len(data) + 3 * most + 3].astype(np.int16)
            edits, end = edits_of(data, region, most, start - left)
            if edits <= most:
                done[item] = start + len(data) // 2
                yield name, max(left + end - len(data), 0), min(left + end, len(text)), edits


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each place where a document holds a benchmark passage: doc_id, item_id, start and end in bytes, and edits."""
    spark, items = docs.sparkSession, benchmark.select(F.col("item_id").cast("long"), "text").dropna()
    blocks = 1 + int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    docs, found = docs.selectExpr("cast(doc_id as long) doc_id", "text"), None
    for number in range(blocks):
        block = spark.sparkContext.broadcast(
            Block([tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).distinct().collect()])
        )

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in text_batches(batches):
                texts, rows = texts_of(batch.column("text")), []
                for i, (a, b) in enumerate(zip(texts.bounds, texts.bounds[1:])):
                    if b - a < MIN_LENGTH // 2 or not block.value.items:
                        continue
                    text, source = plain(texts.data[a:b])
                    rows += [(i, item, int(source[s]), int(source[e - 1]) + 1, edits) for item, s, e, edits in block.value.matches(text)]
                columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)]
                columns[0] = batch.column("doc_id").take(columns[0])
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start", "end", "edits"])

        part = docs.mapInArrow(run, "doc_id long, item_id long, start long, end long, edits long")
        found = part if found is None else found.union(part)
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with where and which."""
    return leaked_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
