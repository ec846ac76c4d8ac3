"""Phrases whose words keep company more often than chance, mined by set-oriented joins (SETM).

The occurrence relation has one row for each place of the corpus where a frequent phrase of k words starts: (place, phrase).
It is stored in blocks of documents, sorted by place. Places count words, with a gap between pieces of text, so the next
place is the next word of the same piece or nothing. Joining the relation with itself on place and place + 1 gives the
runs of k + 1 words whose two parts are both frequent. They are grouped and counted over the whole corpus; those that
are frequent get numbers, and a semi-join with them leaves the next, shorter relation. No phrase that is frequent can
be missed, as all its parts are frequent too.

A word is known by its language and its spelling, hashed to 64 bits, and every longer phrase by the numbers of its two
parts, which is exact. Counting starts within each task, so a phrase that fills a third of the corpus costs one row per
task. Numbers of frequent phrases lie in sorted files that tasks map into memory.

Null and empty texts have no words. A null language is `und`. Repeated rows count each time. Only `text` and `lang` are
read, so other columns may have any name. Without any frequent phrase the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.lookup import Lookup, lookup
from farebox.llm.shared import shared_folder, stored
from farebox.llm.text import Texts, hash_spans, lower_ascii, mix, text_batches, texts_of, word_bounds

LONGEST = 5
LEAST = 100
TOP = 2000
HELD = 1 << 19
BLOCK_BYTES = 1 << 20
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True


def placed_words(texts: Texts, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The place of every word, its hash with its language, and where its bytes start and end."""
    data = lower_ascii(texts.data)
    ends_piece = _ENDS_PIECE[data]
    starts, ends, first = word_bounds(Texts(np.where(ends_piece, np.uint8(32), data), texts.bounds))
    breaks = np.concatenate([[0], np.cumsum(ends_piece)])[starts] + np.repeat(np.arange(len(first) - 1), np.diff(first))
    opens = np.append(True, breaks[1:] != breaks[:-1])[: len(starts)]
    spelled = texts_of(langs)
    lang = mix(hash_spans(spelled.data, spelled.bounds[:-1], spelled.bounds[1:]) + np.uint64(1))  # unlike a word of that spelling
    words = mix(hash_spans(data, starts, ends) ^ np.repeat(lang, np.diff(first)))
    return np.arange(len(starts)) + np.cumsum(opens), words.view(np.int64), starts, ends


class _Counts:
    """Counts by key, summed within a task until more than `HELD` keys are held."""

    def __init__(self) -> None:
        self.held: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray) -> None:
        self.held.append(np.unique(keys, return_counts=True))
        if sum(len(k) for k, _ in self.held) > HELD:
            self.held = [self._sums()]

    def full(self) -> bool:
        return len(self.held) == 1 and len(self.held[0][0]) > HELD // 2

    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in self.held]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in self.held]), len(keys)).astype(np.int64)

    def taken(self) -> Iterator[pa.RecordBatch]:
        """All sums in slices; nothing is held afterwards."""
        keys, counts = self._sums() if self.held else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.held = []
        for i in range(0, len(keys), 1 << 16):
            yield pa.RecordBatch.from_pydict({"key": keys[i : i + (1 << 16)], "n": counts[i : i + (1 << 16)]})


def _group_counts(rows: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> DataFrame:
    """`(key, n)`: how often `keys_of` gives each key over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts()
        for keys in keys_of(batches):
            counts.add(keys)
            if counts.full():
                yield from counts.taken()
        yield from counts.taken()

    # Sums within a task are done, so rows go straight to the task that adds them up.
    return rows.mapInArrow(run, "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in text_batches(batches, most=BLOCK_BYTES):
        yield placed_words(texts_of(batch.column("text")), batch.column("lang"))[1]


def _joined(place: np.ndarray, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge-join a block with itself on the next place: where longer runs start, and the numbers of both parts in one key."""
    follows = np.flatnonzero(np.diff(place) == 1)
    return place[follows], phrase[follows] << 32 | phrase[follows + 1]


def _numbered(frequent: DataFrame, folder: str, k: int) -> tuple[DataFrame, Lookup]:
    """The frequent phrases with an `id` of 31 bits each, and these numbers by key for scanning tasks."""
    frequent = stored(frequent, f"{folder}/frequent-{k}")
    parts = max(1, int(frequent.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = frequent.repartition(parts, "key")
    # Spark numbers the rows of each partition from 0 on; the partition's own number goes into the bits below, so that
    # all ids stay small and take little room in shuffles.
    row, bits = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1), 31 - parts.bit_length()
    row = F.when(row < 1 << bits, row).otherwise(F.raise_error(F.lit("too many frequent phrases; ask for more occurrences")).cast("long"))
    table = stored(ordered.withColumn("id", F.shiftleft(row, 31 - bits) + F.spark_partition_id()), f"{folder}/numbered-{k}")
    return table, lookup(table.select("key", "id"), folder, f"numbers-{k}")


def _block(place: np.ndarray, phrase: np.ndarray) -> pa.RecordBatch:
    """One block of the relation: steps from place to place, and phrase numbers."""
    steps = np.diff(place, prepend=0).astype(np.uint32)
    return pa.RecordBatch.from_pydict({"steps": [steps.tobytes()], "phrases": [phrase.astype(np.uint32).tobytes()]})


def _places(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for steps, phrases in zip(batch.column("steps"), batch.column("phrases")):
        yield np.cumsum(np.frombuffer(steps.as_py(), np.uint32), dtype=np.int64), np.frombuffer(phrases.as_py(), np.uint32).astype(np.int64)


def _semi_joined(place: np.ndarray, keys: np.ndarray, numbers: Lookup) -> pa.RecordBatch:
    found = numbers.values(keys)
    return _block(place[found >= 0], found[found >= 0])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for place, phrase in _places(batch):
            yield _joined(place, phrase)[1]


RELATION = "steps binary, phrases binary"
WORDS = pa.list_(pa.struct([("id", pa.int64()), ("lang", pa.string()), ("word", pa.string())]))
SIZES = pa.list_(pa.struct([("lang", pa.string()), ("n", pa.int64())]))


def _word_relation(docs: DataFrame, numbers: Lookup) -> DataFrame:
    """The relation of single words; each block also spells its frequent words and counts all words by language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, most=BLOCK_BYTES):
            texts, langs = texts_of(batch.column("text")), batch.column("lang").to_pylist()
            place, keys, starts, ends = placed_words(texts, batch.column("lang"))
            found = numbers.values(keys)
            known = np.flatnonzero(found >= 0)
            ids, at = np.unique(found[known], return_index=True)
            at, data = known[at], lower_ascii(texts.data).tobytes()
            owner = (np.searchsorted(texts.bounds, starts[at], "right") - 1).tolist()
            spans = zip(ids.tolist(), owner, starts[at].tolist(), ends[at].tolist())
            words = [{"id": i, "lang": langs[text], "word": data[start:end].decode()} for i, text, start, end in spans]
            sizes = [{"lang": lang, "n": n} for lang, n in zip(langs, np.diff(np.searchsorted(starts, texts.bounds)).tolist())]
            block = _block(place[known], found[known])
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array([words], WORDS), pa.array([sizes], SIZES)], [*block.schema.names, "words", "sizes"])

    return docs.mapInArrow(run, f"{RELATION}, words array<struct<id: long, lang: string, word: string>>, sizes array<struct<lang: string, n: long>>")


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All runs of up to `longest` words that occur at least `least` times in one language, and each language's words.

    The first table has `lang`, `phrase` (words joined by spaces), `size`, its count `a`, `heads` and `tails` (the counts of
    its first and last 1, 2, ... words), and `covered`: the largest count of a phrase one word longer that holds it, 0 if
    none is frequent. The second has `lang` and `n`.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "phrases")
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    table, numbers = _numbered(_group_counts(docs, _words).where(F.col("n") >= least), folder, 1)
    relation = stored(_word_relation(docs, numbers), f"{folder}/relation-1")
    totals = relation.select(F.explode("sizes").alias("size")).groupBy("size.lang").agg(F.sum("size.n").alias("n"))
    words = relation.select(F.explode("words").alias("w")).groupBy("w.id").agg(F.first("w.lang").alias("lang"), F.first("w.word").alias("word"))
    known = table.join(words, "id").select(
        "id", "lang", F.col("word").alias("phrase"), "word", F.col("n").alias("a"), F.array("n").alias("heads"), F.array("n").alias("tails")
    )
    known, relation = stored(known, f"{folder}/phrases-1"), relation.select("steps", "phrases")
    found = []
    for k in range(2, longest + 1):
        table, numbers = _numbered(_group_counts(relation, _runs).where(F.col("n") >= least), folder, k)
        # The longer phrase is its first part and the last word of its second part.
        part = lambda name: known.select(F.col("id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("lang", "phrase", "word", "a", "heads", "tails")])
        longer = table.select("id", "n", F.shiftright("key", 32).alias("left"), F.col("key").bitwiseAND(0xFFFFFFFF).alias("right"))
        longer = longer.join(part("left"), "left").join(part("right"), "right")
        longer = longer.select(
            "id", F.col("left_lang").alias("lang"), F.concat_ws(" ", "left_phrase", "right_word").alias("phrase"), F.col("right_word").alias("word"),
            F.col("n").alias("a"), F.concat("left_heads", F.array("n")).alias("heads"), F.concat("right_tails", F.array("n")).alias("tails"), "left", "right",
        )
        longer = stored(longer, f"{folder}/phrases-{k}")
        covers = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("covered")).groupBy("id").agg(F.max("covered").alias("covered"))
        found.append(known.join(covers, "id", "left"))
        known = longer.drop("left", "right")
        if k < longest:

            def next_relation(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for place, phrase in _places(batch):
                        yield _semi_joined(*_joined(place, phrase), numbers)

            relation = stored(relation.mapInArrow(next_relation, RELATION), f"{folder}/relation-{k}")
    found.append(known.withColumn("covered", F.lit(None).cast("long")))
    every = reduce(DataFrame.unionByName, found)
    return every.select("lang", "phrase", F.size("heads").alias("size"), "a", "heads", "tails", F.coalesce("covered", F.lit(0)).alias("covered")), totals


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The phrases of each language whose parts meet most often by more than chance, best first.

    A phrase of a occurrences, cut into parts of l and r, scores 1000 a n / (l r) in a language of n words, rounded down;
    its weakest cut counts. A phrase that only occurs within one longer phrase is left out.
    """
    phrases, totals = frequent_phrases(docs, least, longest)
    exact = lambda c: c.cast("decimal(19,0)")
    rows = phrases.where((F.col("size") > 1) & (F.col("covered") < F.col("a"))).join(totals, "lang")
    product = lambda l, r: (exact(l) * exact(r)).cast("decimal(38,0)")

    def cut(k):
        l, r = F.get("heads", k - 1), F.get("tails", F.col("size") - k - 1)
        return F.struct(l.alias("l"), r.alias("r"), k.alias("k"))

    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), cut)
    rows = rows.select("lang", "phrase", "a", "n", F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "n", "cut.*")
    rows = rows.withColumn("weight", product(F.col("a"), F.col("n") * 1000)).withColumn("chance", product(F.col("l"), F.col("r")))
    rows = rows.withColumn("score", F.expr("weight div chance"))
    best = rows.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranks = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of the documents table."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
