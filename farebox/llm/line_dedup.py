"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word.

A line is the sequence of its words, and lines are ordered by doc_id and place. Lines without words stay, since they part
paragraphs. Lines of NEAR_WORDS or more also count as repeated when one word was replaced, added or left out; in shorter
ones a single word changes too much.

Such pairs are found by their deletion neighbourhoods: every line gives a hashed key for each word it could lose, and
lines within one edit share a key. One edit leaves the first or the last half of a line untouched, so only lines that
share a half with another line emit their neighbourhoods. Pairs found by key are verified word by word.

What a pass over the texts finds is stored for lookups by the next pass, so no text is ever shuffled, and a line that
fills a large part of the corpus is counted where it is read.

Documents keep all their columns; one whose lines all repeat earlier ones keeps an empty text, and a null text stays
null. A row without doc_id comes before all others. Rows that share a doc_id are versions of one document: a line that
stands at the same place in several of them stays in each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.lookup import Lookup, lookup
from farebox.llm.shared import shared_folder, stored
from farebox.llm.text import mix, text_batches, texts_of, words_of

NEAR_WORDS = 10
_P = 0x9E3779B97F4A7C15
_POWER, _INVERSE = np.uint64(_P), np.uint64(pow(_P, -1, 2**64))
_NO_ID = -(2**63)


def _powers(base: np.uint64, size: int) -> np.ndarray:
    steps = np.full(size + 1, base)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Runs:
    """Hashes of any run of words, from one running sum."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_POWER, len(words))[:-1])])
        self.inverse = _powers(_INVERSE, len(words))

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def halves(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Keys of the first and last halves, for both ways to halve a line that may have one word more or less."""
        few, many = (b - a - 1) // 2, (b - a) // 2
        ends = np.uint64(0x51ED270B)
        return np.stack([self.run(a, a + few), self.run(a, a + many), self.run(b - few, b) ^ ends, self.run(b - many, b) ^ ends], axis=1)

    def without_each_word(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of each line without its first, second, ... word, equal to the hash of a line that never had it.

        With the line and the place of the word that each hash leaves out.
        """
        size = b - a
        line = np.repeat(np.arange(len(a)), size)
        place = np.arange(len(line)) - np.repeat(np.cumsum(size) - size, size)
        a, b, i = a[line], b[line], a[line] + place
        rest = (self.sums[i] - self.sums[a]) + (self.sums[b] - self.sums[i + 1]) * _INVERSE
        return mix(rest * self.inverse[a] + (b - a - 1).astype(np.uint64)), line, place


class _Lines(_Runs):
    """The lines of a batch that have words: their document, place, hash and range of words."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        texts = texts_of(batch.column("text"))
        words = words_of(texts)
        super().__init__(words.hashes)
        breaks = np.flatnonzero(texts.data == 10)
        starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]))
        first = np.searchsorted(words.starts, starts)
        last = np.append(first[1:], len(self.words))
        lines = 1 + np.searchsorted(breaks, texts.bounds[1:]) - np.searchsorted(breaks, texts.bounds[:-1])
        line = np.arange(len(starts)) - np.repeat(np.cumsum(lines) - lines, lines)
        at = np.flatnonzero(last > first)
        self.first, self.last, self.line = first[at], last[at], line[at]
        self.owner = np.repeat(np.arange(batch.num_rows), lines)[at]
        self.doc = pc.fill_null(batch.column("doc_id"), _NO_ID).to_numpy(zero_copy_only=False)[self.owner]
        self.hash = self.run(self.first, self.last).view(np.int64)

    def repeats(self, seen: Lookup) -> np.ndarray:
        """Which lines stand at another place than the first one of their kind."""
        line = seen.values(self.hash, 2)
        return (line >= 0) & ((line != self.line) | (seen.values(self.hash) != self.doc))


def _seen(docs: DataFrame, folder: str) -> Lookup:
    """The first place of every line that stands at several: hash, doc_id, line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            lines = _Lines(batch)
            yield pa.RecordBatch.from_pydict({"hash": lines.hash, "doc_id": lines.doc, "line": lines.line})

    place = F.struct("doc_id", "line")
    lines = docs.mapInArrow(run, "hash long, doc_id long, line long").groupBy("hash")
    lines = lines.agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    return lookup(lines.select("hash", "first.doc_id", "first.line"), folder, "seen")


def _shared(keys: DataFrame, folder: str, name: str) -> Lookup:
    """The keys that several different lines have."""
    found = keys.groupBy("key").agg(F.min("hash").alias("p"), F.max("hash").alias("q")).where("p < q")
    return lookup(found.select("key"), folder, name)


def _long_lines(lines: _Lines, seen: Lookup) -> tuple[np.ndarray, np.ndarray]:
    """Lines long enough for near matches, each kind once, and the keys of their halves."""
    at = np.flatnonzero((lines.last - lines.first >= NEAR_WORDS - 1) & ~lines.repeats(seen))
    return at, lines.halves(lines.first[at], lines.last[at]).view(np.int64)


def _likely_lines(docs: DataFrame, seen: Lookup, folder: str) -> DataFrame:
    """Lines that share a half with another line: hash, first place and words."""

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            lines = _Lines(batch)
            at, keys = _long_lines(lines, seen)
            new = np.ones(keys.shape, bool)
            new[:, 1::2] = keys[:, 1::2] != keys[:, ::2]
            yield pa.RecordBatch.from_pydict({"key": keys[new], "hash": np.repeat(lines.hash[at], new.sum(axis=1))})

    shared = _shared(docs.mapInArrow(halves, "key long, hash long"), folder, "halves")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            lines = _Lines(batch)
            at, keys = _long_lines(lines, seen)
            at = at[shared.has(keys.reshape(-1)).reshape(keys.shape).any(axis=1)]
            words = [lines.words[a:b].tobytes() for a, b in zip(lines.first[at], lines.last[at])]
            columns = {"hash": lines.hash[at], "doc_id": lines.doc[at], "line": lines.line[at], "words": pa.array(words, pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(run, "hash long, doc_id long, line long, words binary")


def _keys(lines: DataFrame, shared: Lookup | None = None) -> DataFrame:
    """The keys of the lines' deletion neighbourhoods, all of them or those that other lines have too.

    `side` tells which keys may meet: a line that lost a word meets one that lost the word at the same place (0), and
    one that lost a word (1) meets a whole line (2).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "words", 1 << 20):
            texts = [np.frombuffer(words.as_buffer(), np.uint64) for words in batch.column("words")]
            last = np.cumsum([len(words) for words in texts])
            less, line, place = _Runs(np.concatenate(texts)).without_each_word(np.append(0, last[:-1]), last)
            hashes = batch.column("hash").to_numpy()
            keys = np.concatenate([mix(less + place.astype(np.uint64) + np.uint64(1)).view(np.int64), less.view(np.int64), hashes])
            line = np.concatenate([line, line, np.arange(len(hashes))])
            side = np.repeat([0, 1, 2], [len(less), len(less), len(hashes)])
            at = np.arange(len(keys)) if shared is None else np.flatnonzero(shared.has(keys))
            columns = {"key": keys[at], "side": side[at], "hash": hashes[line[at]]}
            columns |= {name: batch.column(name).to_numpy()[line[at]] for name in ("doc_id", "line")}
            yield pa.RecordBatch.from_pydict(columns)

    return lines.mapInArrow(run, "key long, side long, hash long, doc_id long, line long")


def one_edit_apart(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether one word replaced, added or left out turns one sequence into the other."""
    short, long = sorted((x, y), key=len)
    if len(long) - len(short) > 1:
        return False
    ahead = np.append(short != long[: len(short)], True).argmax()
    back = np.append((short != long[len(long) - len(short) :])[::-1], True).argmax()
    return bool(ahead + back >= len(long) - 1)


def _verified(pairs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = zip(batch.column("words"), batch.column("earlier_words"))
            near = [one_edit_apart(*(np.frombuffer(w.as_buffer(), np.uint64) for w in pair)) for pair in words]
            yield batch.select(["hash"]).filter(pa.array(near, pa.bool_()))

    return pairs.select("hash", "words", "earlier_words").mapInArrow(run, "hash long")


def _near_lines(docs: DataFrame, seen: Lookup, folder: str) -> Lookup:
    """Hashes of lines that are one word away from an earlier line."""
    lines = stored(_likely_lines(docs, seen, folder).dropDuplicates(["hash"]), f"{folder}/likely")
    keys = _keys(lines, _shared(_keys(lines).select("key", "hash"), folder, "keys"))
    keys = stored(keys.select("key", "side", F.struct("doc_id", "line", "hash").alias("place")), f"{folder}/keys")
    least = keys.groupBy("key").agg(*[F.min(F.when(F.col("side") == side, F.col("place"))).alias(f"least{side}") for side in range(3)])
    earliest = F.when(F.col("side") == 0, F.col("least0")).when(F.col("side") == 1, F.col("least2")).otherwise(F.col("least1"))
    pairs = keys.join(least, "key").withColumn("earlier", earliest).where("earlier < place")
    pairs = pairs.select("place.hash", F.col("earlier.hash").alias("earlier")).distinct()
    words = lines.select("hash", "words")
    pairs = pairs.join(words, "hash").join(words.toDF("earlier", "earlier_words"), "earlier")
    return lookup(_verified(pairs).distinct(), folder, "near")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """`docs` with repeated lines removed from `text`, and counts of lines in `_lines` and `_removed`.

    Columns of these two names are replaced; any others may have any name.
    """
    folder, source = shared_folder(docs.sparkSession, "line-dedup"), docs.selectExpr("cast(doc_id as long) doc_id", "text")
    seen = _seen(source, folder)
    near = _near_lines(source, seen, folder)

    @F.arrow_udf("array<int>")
    def gone(doc_id: pa.Array, text: pa.Array) -> pa.Array:
        found = []
        for batch in text_batches(iter([pa.RecordBatch.from_arrays([doc_id, text], ["doc_id", "text"])])):
            lines = _Lines(batch)
            at = np.flatnonzero(lines.repeats(seen) | near.has(lines.hash))
            found += np.split(lines.line[at], np.searchsorted(lines.owner[at], np.arange(1, batch.num_rows)))
        return pa.array(found, pa.list_(pa.int32()))

    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.array_contains("_removed", i))
    return docs.withColumn("_removed", gone(F.col("doc_id").cast("long"), "text")).withColumns(
        {
            "_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
            "_removed": F.size("_removed").cast("long"),
            "text": F.when(F.size("_removed") == 0, F.col("text")).otherwise(F.array_join(kept, "\n")),
        }
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that an earlier document or line already has."""
    found = dedup_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.col("_lines").alias("n_lines"), F.col("_removed").alias("n_removed"), "text")
