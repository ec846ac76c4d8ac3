"""Pack documents into training sequences of one length, related documents together.

Documents are ordered by the two terms that weigh most in them, so that related ones meet wherever they were stored; a
term that very many share is dealt over several tasks. Each task cuts its documents into shards of bounded size, and each
shard gets an inverted index with BM25 weights, which count terms and lengths over the whole corpus. A sequence starts with the next unused document, the seed. The index returns the seed's unused neighbours, best
first, and these fill the sequence; the last one is cut where the sequence is full, and its rest starts the next
sequence. Only a shard's last sequence can stay short: it is cut into sequences whose lengths are powers of two, which
need no padding.

A null text is an empty one; every document ends with one end id, so each has at least one piece.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.shared import shared_folder, stored
from farebox.llm.text import text_batches
from farebox.llm.tokens import WordIds, encoder, places, word_ids, word_tokenizer

LENGTH = 4096
SHARD_TOKENS = 2_000_000
K1, B = 1.2, 0.75
_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@dataclass
class Corpus:
    """How many documents there are, their mean size, and how many have each term."""

    documents: int
    mean: float
    having: np.ndarray

    def __post_init__(self) -> None:
        """Terms in more than half of the documents carry no weight."""
        self.weight = np.maximum(np.log((self.documents - self.having + 0.5) / (self.having + 0.5)), 0)

    def weights(self, term: np.ndarray, often: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """BM25 weights of terms that occur so often in documents of these sizes."""
        return self.weight[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * sizes / max(self.mean, 1)))

    def heaviest(self, ids: np.ndarray, sizes: np.ndarray, length: int) -> list[np.ndarray]:
        """The two terms that weigh most in each document, or -1. Those too rare to fill a sequence count for less."""
        owner, term, often = _terms(ids, sizes)
        enough = max(min(length / max(self.mean, 1), self.documents / 4), 2)
        shared = np.where(self.having > 1, np.minimum(self.having / enough, 1), 0)
        weight, found = self.weights(term, often, sizes[owner]) * shared[term], []
        first = np.searchsorted(owner, np.arange(len(sizes)))
        for _ in range(2):
            best = np.maximum.reduceat(weight, first)
            at = np.flatnonzero(weight == best[owner])
            at = at[np.unique(owner[at], return_index=True)[1]]
            found.append(np.where(best > 0, term[at], -1))
            weight[at] = 0
        return found


def _terms(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each document, in order, and how often it has them: (document, term, count)."""
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    pairs, often = np.unique((owner << np.uint64(32)) | ids.astype(np.uint64), return_counts=True)
    return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(2**32 - 1)).astype(np.int64), often


class Index:
    """The documents of one shard by their terms, with BM25 weights."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, corpus: Corpus) -> None:
        self.documents = len(sizes)
        owner, term, often = _terms(ids, sizes)
        order = np.argsort(term, kind="stable")
        self.owner, term = owner[order], term[order]
        self.weight = corpus.weights(term, often[order], sizes[self.owner])
        having = np.bincount(term)
        self.first = np.concatenate([[0], np.cumsum(having)])
        self.useful = corpus.weight > 0

    def keep(self, documents: np.ndarray) -> None:
        """Forget all documents but these, so that later texts are not compared with them."""
        kept = documents[self.owner]
        self.first = np.append(0, np.cumsum(kept))[self.first]
        self.owner, self.weight = self.owner[kept], self.weight[kept]

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """BM25 score of every document that is kept for a text's distinct ids, 0 for others."""
        terms = np.unique(ids)
        terms = terms[self.useful[terms]].astype(np.int64)
        hits = places(self.first[terms], self.first[terms + 1] - self.first[terms])
        return np.bincount(self.owner[hits], self.weight[hits], self.documents)


def _best_first(scores: np.ndarray, size: int) -> Iterator[int]:
    """Documents with a score, best first; only as many are put in order as are asked for, `size` at first."""
    left = np.flatnonzero(scores > 0)
    while len(left):
        order = np.argpartition(-scores[left], size) if size < len(left) else np.arange(len(left))
        best, left = np.sort(left[order[:size]]), left[order[size:]]
        yield from best[np.argsort(-scores[best], kind="stable")].tolist()
        size *= 2


def pack(ids: np.ndarray, sizes: np.ndarray, corpus: Corpus, length: int = LENGTH) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces of one shard: (document, start in it, piece length, sequence, offset in it).

    When a sequence has room left but its seed no more neighbours, it ends there, so that it doesn't run on into another
    subject: it is cut at powers of two, which need no padding. Parts below an eighth of `length` are joined at the end.
    """
    index, unused = Index(ids, sizes, corpus), np.ones(len(sizes), bool)
    first = np.cumsum(sizes) - sizes
    sequence, filled, open_pieces, crumbs = 0, 0, [], []
    ranked, seed, indexed = iter(()), 0, len(sizes)
    for left in range(len(sizes), 0, -1):
        if left < indexed * 3 // 4:
            index.keep(unused)
            indexed = left
        document = next((d for d in ranked if unused[d]), None)
        if document is None:  # no neighbour is left: the next document opens a sequence
            for pieces in _cut(open_pieces):
                if sum(size for _, _, size in pieces) * 8 >= length:
                    yield from _placed(pieces, sequence)
                    sequence += 1
                else:
                    crumbs += pieces
            filled, open_pieces = 0, []
            while not unused[seed]:
                seed += 1
            document = seed
        unused[document], start = False, 0
        fresh = filled == 0
        while start < sizes[document]:
            size = min(int(sizes[document]) - start, length - filled)
            open_pieces.append((document, start, size))
            start, filled = start + size, filled + size
            if filled == length:
                yield from _placed(open_pieces, sequence)
                sequence, filled, open_pieces, fresh = sequence + 1, 0, [], True
        if filled and fresh:  # this document opens the sequence: look up what belongs with it
            scores = index.scores(ids[first[document] : first[document] + sizes[document]]) * unused
            ranked = _best_first(scores, length // 8)
    for pieces in _cut(crumbs + open_pieces, length):
        yield from _placed(pieces, sequence)
        sequence += 1


def _placed(pieces: list[tuple[int, int, int]], sequence: int) -> Iterator[tuple[int, int, int, int, int]]:
    offset = 0
    for document, start, size in pieces:
        yield document, start, size, sequence, offset
        offset += size


def _cut(pieces: list[tuple[int, int, int]], length: int = LENGTH) -> Iterator[list[tuple[int, int, int]]]:
    """Cut pieces that follow each other into runs of `length` ids, and what is left into powers of two, longest first."""
    left = sum(size for _, _, size in pieces)
    room, run = min(length, _power(left)), []
    for document, start, size in pieces:
        while size:
            part = min(size, room)
            run.append((document, start, part))
            start, size, room, left = start + part, size - part, room - part, left - part
            if not room:
                yield run
                room, run = min(length, _power(left)), []


def _power(size: int) -> int:
    """The largest power of two up to `size`, 0 for 0."""
    return 1 << size.bit_length() - 1 if size else 0


def _encoded(docs: DataFrame, words: WordIds, end: int) -> DataFrame:
    """The ids of each document as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            ids, sizes = words.documents(batch.column("text"), end)
            bounds = np.append(0, np.cumsum(sizes) * ids.itemsize)
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), data.cast(pa.binary())], ["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def _decoded(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(value.as_buffer(), dtype) for value in column]
    return np.concatenate([np.zeros(0, dtype), *parts]), np.array([len(part) for part in parts], np.int64)


def _corpus(texts: DataFrame, size: int, dtype: np.dtype) -> Corpus:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, np.int64)  # the last two are documents and ids
        for batch in text_batches(batches, "ids"):
            ids, sizes = _decoded(batch.column("ids"), dtype)
            counts[:size] += np.bincount(_terms(ids, sizes)[1], minlength=size)
            counts[size:] += len(sizes), len(ids)
        term = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(counts[term])], ["term", "count"])

    counts = np.zeros(size + 2, np.int64)
    for term, count in texts.select("ids").mapInArrow(run, "term long, count long").groupBy("term").agg(F.sum("count")).collect():
        counts[term] = count
    return Corpus(int(counts[size]), counts[size + 1] / max(counts[size], 1), counts[:size])


def _related_together(texts: DataFrame, corpus: Corpus, dtype: np.dtype, length: int) -> DataFrame:
    """Order documents by their heaviest terms, over all tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "ids"):
            terms = corpus.heaviest(*_decoded(batch.column("ids"), dtype), length)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, terms)], ["doc_id", "ids", "term", "next_term"])

    order = ["term", "next_term", "doc_id"]
    return texts.mapInArrow(run, "doc_id long, ids binary, term long, next_term long").repartitionByRange(*order).sortWithinPartitions(*order)


def packed(docs: DataFrame, words: WordIds, length: int = LENGTH, end: int = 2) -> DataFrame:
    """Pieces of all rows: doc_id, place, length and CRC-32 of the piece, and where it lies in which sequence."""
    size, dtype = encoder(words.tokenizer).size, encoder(words.tokenizer).dtype
    texts = stored(_encoded(docs, words, end), f"{shared_folder(docs.sparkSession, 'packing')}/ids")
    corpus = _corpus(texts, size, dtype)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        held, tokens = [], 0
        for batch in text_batches(batches, "ids", SHARD_TOKENS):
            ids, sizes = _decoded(batch.column("ids"), dtype)
            held.append((batch.column("doc_id"), ids, sizes))
            tokens += len(ids)
            if tokens >= SHARD_TOKENS:
                out, sequence = shard(held, sequence)
                held, tokens = [], 0
                yield out
        if held:
            yield shard(held, sequence)[0]

    def shard(held: list[tuple], sequence: int) -> tuple[pa.RecordBatch, int]:
        names = pa.concat_arrays([names for names, _, _ in held])
        ids, sizes = (np.concatenate([part[i] for part in held]) for i in (1, 2))
        pieces = np.array(list(pack(ids, sizes, corpus, length)), np.int64)
        document, start, size, number, offset = pieces.T
        from_ = (np.cumsum(sizes) - sizes)[document] + start
        wide = ids.astype("<u4")
        checksums = [zlib.crc32(wide[a : a + n]) for a, n in zip(from_, size)]
        columns = [names.take(pa.array(document)), start, size, checksums, sizes[document], sequence + number, offset]
        columns = [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _COLUMNS.split(", ")]), sequence + int(number.max()) + 1

    return _related_together(texts, corpus, dtype, length).select("doc_id", "ids").mapInArrow(run, _COLUMNS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 word-tokenizer ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return packed(docs, word_ids(docs, word_tokenizer()))
