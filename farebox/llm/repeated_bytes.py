"""Remove every byte that lies in a string of LENGTH bytes that the corpus also has elsewhere.

Candidates come first. Of every LENGTH bytes, the smallest hash of a run of CORE bytes picks an anchor, so equal strings
have equal anchors at equal places. An anchor's context is the CORE bytes on either side: it covers every string that
holds the anchor.

- Contexts that occur twice or more repeat whole; counting their hashes finds them.
- Different contexts around one anchor may share part of their bytes. They meet in shards of bounded size. Each shard
  gets a suffix array and its Burrows-Wheeler transform. Intervals of suffixes are extended backward, breadth first,
  which yields the common prefixes of neighbouring suffixes by increasing length; it stops below LENGTH, and what has
  no value by then shares LENGTH bytes or more.
- An anchor with more than CROWD different contexts could overfill a shard. There, the hashes of all strings of LENGTH
  bytes are counted instead, which gathers no group in one place.

A null text is an empty one. A repeated row is a copy like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.lookup import Lookup, lookup
from farebox.llm.shared import shared_folder, stored
from farebox.llm.text import _BYTE_VALUES, Texts, mix, text_batches, texts_of

LENGTH = 200
CORE = LENGTH // 2
CROWD = 20_000
SHARD_CONTEXTS = 12_000
_P = 0x9E3779B97F4A7C15
_NONE = np.uint64(2**64 - 1)


def _table(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Runs:
    """Hashes of any run of bytes of a batch, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * _table(_P, len(data)))])
        self.back = _table(pow(_P, -1, 2**64), len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def _slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """best(values[i : i + width]) for each i; the last ones see fewer values."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        out[:-step] = best(out[:-step], out[step:])
        done += step
    return out


def _anchors(texts: Texts, runs: _Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of all anchors, and the text that each lies in."""
    size = len(texts.data) - CORE + 1
    if size <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.arange(size)
    value = runs.of(at, at + CORE)
    for bound in texts.bounds[1:-1]:  # runs that would cross into the next text
        value[max(bound - CORE + 1, 0) : bound] = _NONE
    width = LENGTH - CORE + 1
    least = _slide(value, width, np.minimum)
    least[size - width + 1 :] = 0 if size >= width else least[:1]
    highest = _slide(least[::-1], width, np.maximum)[::-1]
    at = np.flatnonzero((highest == value) & (value != _NONE))
    text = np.searchsorted(texts.bounds, at, "right") - 1
    long = np.diff(texts.bounds)[text] >= LENGTH
    return at[long], value[at[long]], text[long]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Texts, _Runs]]:
    for batch in text_batches(batches, most=2 << 20):
        texts = texts_of(batch.column("text"))
        yield batch.column("row").to_numpy(), texts, _Runs(texts.data)


def _context(texts: Texts, at: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum(at - CORE, texts.bounds[text]), np.minimum(at + 2 * CORE, texts.bounds[text + 1])


def _repeated_anchors(docs: DataFrame, folder: str) -> Lookup:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts, runs in _batches(batches):
            yield pa.RecordBatch.from_pydict({"anchor": _anchors(texts, runs)[1].view(np.int64)})

    anchors = docs.mapInArrow(run, "anchor long").groupBy("anchor").count()
    return lookup(anchors.where("count > 1").select("anchor"), folder, "anchors")


def _occurrences(docs: DataFrame, repeated: Lookup) -> DataFrame:
    """Every place of a repeated anchor, with the hash of its context and the context's ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts, runs in _batches(batches):
            at, value, text = _anchors(texts, runs)
            known = repeated.has(value.view(np.int64))
            at, value, text = at[known], value[known], text[known]
            start, end = _context(texts, at, text)
            context, first = mix(runs.of(start, end) + (at - start).astype(np.uint64)), texts.bounds[text]
            columns = [value.view(np.int64), context.view(np.int64), rows[text], start - first, end - first]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "context", "row", "start", "end"])

    return docs.mapInArrow(run, "anchor long, context long, row long, start long, end long")


def suffixes(text: np.ndarray) -> np.ndarray:
    """The suffix array of some bytes, by doubling the length that the order looks at."""
    padded = np.append(text, np.zeros(8, np.uint8))
    key = np.lib.stride_tricks.as_strided(padded, (len(text), 8), (1, 1)).copy().view(">u8")[:, 0].astype(np.uint64)
    order, width = np.argsort(key), 8
    changed = np.concatenate([np.ones(min(len(text), 1), bool), np.diff(key[order]) != 0])
    rank = np.zeros(len(text) + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(changed, np.arange(1, len(text) + 1), 0))
    tied = np.flatnonzero(~(changed & np.append(changed[1:], True)))  # places in the order that are not settled
    while len(tied):
        at = order[tied]
        beyond = np.minimum(len(text) - at - width, 0)  # of two suffixes that end, the shorter comes first
        both = rank[at] * (2 * len(text) + 2) + rank[np.minimum(at + width, len(text))] + np.maximum(beyond, -len(text))
        sort = np.argsort(both)
        at, both = at[sort], both[sort]
        order[tied] = at
        changed = np.concatenate([[True], np.diff(both) != 0])
        rank[at] = np.maximum.accumulate(np.where(changed, tied + 1, 0))
        tied, width = tied[~(changed & np.append(changed[1:], True))], 2 * width
    return order


def shares_prefix(text: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Whether each suffix, in order, shares at least `least` bytes with the one before it.

    Starts from the interval of all suffixes. Putting each possible byte in front of an interval's string gives the
    intervals of longer strings; the first to end at a place tells how much the suffixes on both sides share.
    """
    size = len(text) + 1  # with the end of the text as a suffix of its own, before all others
    order = np.concatenate([[len(text)], order])
    before = np.where(order > 0, text[order - 1].astype(np.int64) + 1, 0)
    step = np.empty(size, np.int64)  # where the suffix one byte longer stands
    step[np.argsort(before.astype(np.uint16), kind="stable")] = np.arange(size)
    open_ = np.ones(size + 1, bool)
    open_[[0, size]] = False
    low, high = np.array([0]), np.array([size])
    for _ in range(least):
        one = high - low == 1
        single = step[low[one]]
        low, high = low[~one], high[~one]
        lengths = high - low
        ends = np.cumsum(lengths)
        member = np.repeat(low - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        key = (np.repeat(np.arange(len(low)), lengths) << 9) | before[member]
        both = np.sort((key.astype(np.uint64) << np.uint64(32)) | member.astype(np.uint64))
        key, member = (both >> np.uint64(32)).astype(np.int64), (both & np.uint64(2**32 - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], np.diff(key) != 0])) if len(key) else np.zeros(0, np.int64)
        last = np.append(first[1:], len(key)) - 1 if len(key) else first
        low = np.concatenate([single, step[member[first]]])
        high = np.concatenate([single, step[member[last]]]) + 1
        new = open_[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        open_[high] = False
    return open_[1:size]


def _shared_parts(table: pa.Table) -> pa.Table:
    """Parts of a shard's contexts that other places hold too: row, start and end, in its text."""
    lengths = np.array([len(x) for x in table["bytes"].to_pylist()])
    text = np.frombuffer(b"\0".join(table["bytes"].to_pylist()), np.uint8)
    bounds = np.cumsum(lengths + 1) - lengths - 1
    order = suffixes(text)
    group = np.cumsum(~shares_prefix(text, order, LENGTH))
    owner = np.searchsorted(bounds, order, "right") - 1
    within = order - bounds[owner]
    valid = within + LENGTH <= lengths[owner]
    group, owner, within = group[valid], owner[valid], within[valid]
    row, at = table["row"].to_numpy()[owner], table["start"].to_numpy()[owner] + within
    first = np.flatnonzero(np.concatenate([[True], np.diff(group) != 0])) if len(group) else np.zeros(0, np.int64)
    if not len(first):
        return pa.table({name: pa.array([], pa.int64()) for name in ("row", "start", "end")})
    # Neighbouring anchors see the same bytes of one text: only different places count.
    differs = (np.minimum.reduceat(row, first) != np.maximum.reduceat(row, first)) | (np.minimum.reduceat(at, first) != np.maximum.reduceat(at, first))
    found = np.repeat(differs, np.diff(np.append(first, len(group))))
    row, at = row[found], at[found]
    sort = np.lexsort((at, row))
    row, at = row[sort], at[sort]
    new = np.concatenate([[True], (np.diff(row) != 0) | (np.diff(at) > 1)]) if len(row) else np.zeros(0, bool)
    start = np.flatnonzero(new)
    last = np.append(start[1:], len(row)) - 1 if len(row) else start
    return pa.table({"row": row[start], "start": at[start], "end": at[last] + LENGTH})


def _bytes_of(docs: DataFrame, wanted: Lookup) -> DataFrame:
    """The bytes of wanted contexts: (shard, row, start, bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts, out = texts_of(batch.column("text")), []
            for i, row in enumerate(batch.column("row").to_pylist()):
                for start, end, shard in wanted.rows(row).T.tolist():
                    out.append((shard, row, start, texts.data[texts.bounds[i] + start : texts.bounds[i] + end].tobytes()))
            columns = zip(*out) if out else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["shard", "row", "start", "bytes"])

    return docs.mapInArrow(run, "shard long, row long, start long, bytes binary")


def _crowded_parts(contexts: DataFrame) -> DataFrame:
    """As `_shared_parts`, for contexts of crowded anchors: count the hashes of all their strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, data in zip(*(batch.column(c).to_pylist() for c in ("row", "start", "bytes"))):
                at = np.arange(len(data) - LENGTH + 1)
                value = _Runs(np.frombuffer(data, np.uint8)).of(at, at + LENGTH).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(np.full(len(at), row)), pa.array(start + at)], ["string", "row", "start"])

    strings = contexts.select("row", "start", "bytes").mapInArrow(run, "string long, row long, start long").distinct()
    often = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.join(often, "string").select("row", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_parts(docs: DataFrame, folder: str) -> DataFrame:
    """Parts of texts that lie in repeated strings, which may overlap: (row, start, end), in bytes.

    `docs` has the columns `row`, a number that only equal rows share, and `text`.
    """
    found = stored(_occurrences(docs, _repeated_anchors(docs, folder)), f"{folder}/occurrences")
    contexts = found.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "end")).alias("first"))
    contexts = stored(contexts, f"{folder}/contexts")
    whole = found.join(contexts.where("n > 1").select("anchor", "context"), ["anchor", "context"]).select("row", "start", "end")
    groups = contexts.groupBy("anchor").agg(F.count("*").alias("size")).where("size > 1")
    mixed = contexts.join(groups, "anchor")
    shards = 1 + mixed.count() // SHARD_CONTEXTS
    shard = F.when(F.col("size") > CROWD, -1).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(shards))).cast("long")
    wanted = lookup(mixed.select("first.row", "first.start", "first.end", shard.alias("shard")), folder, "wanted")
    parts = stored(_bytes_of(docs, wanted), f"{folder}/bytes")
    shared = parts.where("shard >= 0").groupBy("shard").applyInArrow(_shared_parts, "row long, start long, end long")
    return whole.union(shared).union(_crowded_parts(parts.where("shard < 0")))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """For each row: doc_id, n_bytes, n_removed, n_spans, and the SHA-256 and bytes of what is left."""
    folder = shared_folder(docs.sparkSession, "repeated-bytes")
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), "text")
    spans = lookup(repeated_parts(docs.select("row", "text"), folder).distinct(), folder, "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts, out = texts_of(batch.column("text")), []
            for i, row in enumerate(batch.column("row").to_pylist()):
                data = texts.data[texts.bounds[i] : texts.bounds[i + 1]]
                start, end = spans.rows(row)
                gone = np.cumsum(np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))[:-1] > 0
                left = data[~gone].tobytes()
                out.append((len(data), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum() if len(gone) else 0), hashlib.sha256(left).hexdigest(), left))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), [pa.int64()] * 3 + [pa.string(), pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all strings of 200 bytes that occur twice are gone."""
    return remove_repeated(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
