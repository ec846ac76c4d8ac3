"""Token ids in compact binary files that decode in parallel: interleaved range asymmetric numeral systems.

One table of frequencies, counted over the whole corpus, serves every file. A file holds the ids of a run of documents
in ascending doc_id order, cut into blocks that decode on their own. Within a block, LANES coders take turns: id i
belongs to coder i % LANES, so NumPy moves all coders at once. Checkpoints inside a block hold the coders' states and
the place in the data, so a reader can start there; each block carries a CRC-32 of its ids.

File `ids-N`:
    one after another, the blocks' data: 32-bit words, in the order in which a decoder reads them
File `blocks-N`, 64-bit numbers, for each block:
    ids, first word, words, CRC-32, then for each checkpoint the word to read next and the LANES states
File `documents-N`, 64-bit numbers: doc_id and number of ids of each document, in order
File `frequencies`, 32-bit numbers: each id's share of 2**SCALE

A null text is an empty one. Each document ends with one end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.shared import map_array, shared_folder, write_array
from farebox.llm.text import text_batches
from farebox.llm.tokens import word_ids, word_tokenizer

SCALE = 20
LANES = 1024
STEPS = 1024  # ids of each coder in a block
CHECKPOINTS = 4
NO_ID = -(2**63)  # stands for a missing doc_id
_LOW = np.uint64(2**31)  # states lie from here to 2**63
_WORD, _SHIFT = np.uint64(32), np.uint64(SCALE)


@dataclass(frozen=True)
class Table:
    """Frequencies that sum to 2**SCALE, their running sums, and the id of every place."""

    share: np.ndarray
    before: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, share: np.ndarray) -> Table:
        share = np.asarray(share).astype(np.uint64)
        return cls(share, np.cumsum(share) - share, np.repeat(np.arange(len(share), dtype=np.uint32), share.astype(np.int64)))


def shares(counts: np.ndarray) -> np.ndarray:
    """Scale counts to a sum of 2**SCALE; every id that occurs keeps at least one place."""
    counts = np.asarray(counts, np.float64)
    if not counts.any():
        counts = np.eye(1, max(len(counts), 1))[0]
    room = 2**SCALE - np.count_nonzero(counts)
    if room < 0:
        raise ValueError(f"more than {2**SCALE} different ids")
    share = np.where(counts > 0, 1 + np.floor(counts / counts.sum() * room), 0).astype(np.int64)
    share[np.argmax(share)] += 2**SCALE - share.sum()
    return share.astype(np.uint32)


def encode_block(ids: np.ndarray, table: Table) -> tuple[np.ndarray, np.ndarray]:
    """Data words of a block, and its checkpoints: (next word, states) before the first and some later steps."""
    steps = -(-len(ids) // LANES)
    rows = np.full(steps * LANES, np.argmax(table.share), np.int64)
    rows[: len(ids)] = ids
    state = np.full(LANES, _LOW)
    words, marks, written = [], [], 0
    every = -(-STEPS // CHECKPOINTS)
    for step in range(steps - 1, -1, -1):
        row = rows[step * LANES : (step + 1) * LANES]
        share, before = table.share[row], table.before[row]
        full = (state >> np.uint64(63 - SCALE)) >= share
        if full.any():
            words.append(state[full].astype(np.uint32))
            written += len(words[-1])
            state[full] >>= _WORD
        whole = state // share
        state = (whole << _SHIFT) + (state - whole * share) + before
        if step % every == 0:
            marks.append((written, state.copy()))
    data = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    return data, np.array([np.append(np.uint64(written - at), s) for at, s in reversed(marks)])


def decode_block(data: np.ndarray, marks: np.ndarray, count: int, table: Table, first: int = 0) -> np.ndarray:
    """The block's ids from checkpoint `first` on."""
    every = -(-STEPS // CHECKPOINTS)
    at, state = int(marks[first][0]), marks[first][1:].copy()
    steps = -(-count // LANES) - first * every
    out = np.empty((steps, LANES), np.uint32)
    mask = np.uint64(2**SCALE - 1)
    for step in range(steps):
        place = state & mask
        row = table.ids[place]
        out[step] = row
        state = table.share[row] * (state >> _SHIFT) + place - table.before[row]
        low = np.flatnonzero(state < _LOW)
        if len(low):
            state[low] = (state[low] << _WORD) | data[at : at + len(low)]
            at += len(low)
    return out.reshape(-1)[: count - first * every * LANES]


class _Writer:
    """Gathers ids, encodes each full block, and stores one file of each kind."""

    def __init__(self, folder: str, table: Table) -> None:
        self.folder, self.table = folder, table
        self.held, self.size, self.place = [], 0, 0
        self.data, self.blocks = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint64)]

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= LANES * STEPS:
            self._encode(self.size - self.size % (LANES * STEPS))

    def _encode(self, stop: int) -> None:
        ids = np.concatenate(self.held)
        for start in range(0, stop, LANES * STEPS):
            part = ids[start : min(start + LANES * STEPS, stop)]
            words, marks = encode_block(part, self.table)
            head = [len(part), self.place, len(words), zlib.crc32(part.astype("<u4")), len(marks)]
            self.blocks += [np.array(head, np.uint64), marks.reshape(-1)]
            self.data.append(words)
            self.place += len(words)
        self.held, self.size = [ids[stop:]], len(ids) - stop

    def close(self, name: int, documents: np.ndarray) -> None:
        if self.size:
            self._encode(self.size)
        write_array(self.folder, f"ids-{name}", np.concatenate(self.data))
        write_array(self.folder, f"blocks-{name}", np.concatenate(self.blocks))
        write_array(self.folder, f"documents-{name}", documents)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = 2) -> list[int]:
    """Write the ids of all texts below `folder` in doc_id order; return how many ids each file holds."""
    words = word_ids(docs.select("text"), tokenizer)
    counts = words.counts + 1  # any id of the vocabulary can be written
    counts[end] += docs.count()
    frequencies = shares(counts)
    write_array(folder, "frequencies", frequencies)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, writer = TaskContext.get().partitionId(), _Writer(folder, Table.of(frequencies))
        documents, total = [np.zeros((0, 2), np.int64)], 0
        for batch in text_batches(batches):
            ids, sizes = words.documents(batch.column("text"), end)
            writer.add(ids)
            documents.append(np.stack([pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy(), sizes], axis=1))
            total += len(ids)
        writer.close(name, np.concatenate(documents).reshape(-1))
        yield pa.RecordBatch.from_pydict({"file": [name], "ids": [total]})

    parts = max(docs.rdd.getNumPartitions(), 1)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id")
    rows = ordered.sortWithinPartitions("doc_id").mapInArrow(store, "file long, ids long").collect()
    return [row.ids for row in sorted(rows)]


def read_blocks(folder: str, name: int, table: Table) -> Iterator[np.ndarray]:
    """The ids of a file, block by block; a block whose checksum differs raises an error."""
    data, blocks = map_array(folder, f"ids-{name}", np.uint32), map_array(folder, f"blocks-{name}", np.uint64)
    at = 0
    while at < len(blocks):
        count, place, size, checksum, marks = map(int, blocks[at : at + 5])
        at += 5
        states = blocks[at : at + marks * (LANES + 1)].reshape(marks, LANES + 1)
        at += marks * (LANES + 1)
        ids = decode_block(data[place : place + size], states, count, table)
        if zlib.crc32(ids.astype("<u4")) != checksum:
            raise ValueError(f"damaged block at word {place} of ids-{name}")
        yield ids


def read_token_files(spark: SparkSession, folder: str, sizes: list[int]) -> DataFrame:
    """Decode the files: for each document doc_id, the ids before it (`start`), and its `ids` as little-endian uint32."""
    before = np.cumsum([0, *sizes])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Table.of(map_array(folder, "frequencies", np.uint32))
        for batch in batches:
            for name in batch.column("id").to_pylist():
                documents = map_array(folder, f"documents-{name}", np.int64).reshape(-1, 2)
                starts = np.cumsum(documents[:, 1]) - documents[:, 1]
                held, first, done = np.zeros(0, np.uint32), 0, 0
                for ids in read_blocks(folder, name, table):
                    held = np.concatenate([held, ids])
                    upto = int(np.searchsorted(starts + documents[:, 1], done + len(held), "right"))
                    cuts = np.append(starts[first:upto], starts[upto] if upto < len(starts) else done + len(held)) - done
                    names = pa.array([None if i == NO_ID else int(i) for i in documents[first:upto, 0]], pa.int64())
                    texts = [held[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])]
                    places = pa.array(starts[first:upto] + before[name])
                    yield pa.RecordBatch.from_arrays([names, places, pa.array(texts, pa.binary())], ["doc_id", "start", "ids"])
                    held, done, first = held[cuts[-1] :], done + int(cuts[-1]), upto

    return spark.range(0, len(sizes), 1, max(len(sizes), 1)).mapInArrow(run, "doc_id long, start long, ids binary")


def token_block_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    target = shared_folder(spark, "token-files")
    sizes = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target, word_tokenizer())
    ids = F.col("ids")
    return read_token_files(spark, target, sizes).select(
        "doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32")
    )
