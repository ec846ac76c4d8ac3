"""A bigram language model with interpolated modified Kneser-Ney smoothing, counted in Spark and mapped by its readers.

Counting runs in three steps, each a Spark job whose tasks merge sorted arrays:

1. Words. Every word is a 64-bit hash; its place in the sorted vocabulary is its id.
2. Word pairs. A pair is one 64-bit key made of two ids. Shards are cut by the share of tokens before a pair, so a
   frequent first word is spread over as many shards as it needs.
3. Per word: in how many contexts it appears, and how much probability it leaves to the unigram level as a context.

The arrays lie in the folder that all executors share. Scoring tasks map them into memory and look up each batch's
distinct words and pairs in sorted order, so memory use does not grow with the model.

Texts are lower-cased (A-Z) and end with one end mark, which also is the context of a text's first word. A null text
is an empty one. A vocabulary holds at most 2**32 words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.shared import map_array, shared_folder, write_array
from farebox.llm.text import text_batches, texts_of, words_of

END = np.uint64(0x5851F42D4C957F2D)
HELD = 3_000_000  # distinct keys a task gathers before it passes them on
SHARD_TOKENS = 4_000_000
_LOW = np.uint64(32)


@lru_cache(maxsize=4096)
def _map(folder: str, name: str, dtype: type) -> np.ndarray:
    """Each worker maps a file once."""
    return map_array(folder, name, dtype)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[first], np.add.reduceat(count, first) if len(key) else count


def _by_shard(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray, shards: int) -> pa.RecordBatch:
    cuts = np.searchsorted(shard, np.arange(shards + 1))
    full = np.flatnonzero(cuts[1:] > cuts[:-1])
    part = lambda values: pa.array([values[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), part(keys), part(counts)], ["shard", "keys", "counts"])


def _read(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype) for value in column]


def tokens_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a batch with an end mark after each text, and the index of each text's end mark."""
    words = words_of(texts_of(batch.column("text")), lower=True)
    ends = words.first[1:] + np.arange(batch.num_rows)
    tokens = np.full(len(words.hashes) + batch.num_rows, END)
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = words.hashes
    return tokens, ends


@dataclass
class Model:
    """Where the arrays lie, and the few numbers that every reader needs."""

    folder: str
    word_shards: int
    pair_shards: int = 1
    words: int = 0
    tokens: int = 0
    pairs: int = 0
    first_id: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    first_token: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    left_to_uniform: float = 1.0

    def word_shard(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> _LOW) * np.uint64(self.word_shards)) >> _LOW

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids (-1 if unknown), counts and tokens before each word, for sorted hashes."""
        ids = np.full(len(hashes), -1)
        before, count = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        for i, part in self._slices(self.word_shard(hashes), self.word_shards):
            known, sums = _map(self.folder, f"word-{i}", np.uint64), _map(self.folder, f"sum-{i}", np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes[part]), len(known) - 1)
                hit = known[at] == hashes[part]
                ids[part] = np.where(hit, at + self.first_id[i], -1)
                count[part] = np.where(hit, sums[at + 1] - sums[at], 0)
                before[part] = sums[at] + self.first_token[i]
        return ids, count, before

    def per_word(self, ids: np.ndarray, name: str, dtype: type) -> np.ndarray:
        """Values stored for each word, for ascending ids; 0 for unknown words."""
        out = np.zeros(len(ids), dtype)
        for i, part in self._slices(np.searchsorted(self.first_id, ids, "right") - 1, self.word_shards):
            out[part] = _map(self.folder, f"{name}-{i}", dtype)[ids[part] - self.first_id[i]]
        return out

    def pair_shard(self, before: np.ndarray, count: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Shard of a pair: by the share of all tokens that comes before it, in the order of the keys."""
        place = (before + count * (second / self.tokens)) / self.tokens
        return np.minimum((place * self.pair_shards).astype(np.int64), self.pair_shards - 1)

    def pair_counts(self, keys: np.ndarray, shard: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), np.int64)
        for i, part in self._slices(shard, self.pair_shards):
            known = _map(self.folder, f"pair-{i}", np.uint64)
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[part]), len(known) - 1)
                small = _map(self.folder, f"few-{i}", np.uint8)[at].astype(np.int64)
                many = small == 255
                if many.any():
                    rank = np.searchsorted(_map(self.folder, f"many-at-{i}", np.int64), at[many])
                    small[many] = _map(self.folder, f"many-{i}", np.int64)[rank]
                out[part] = np.where(known[at] == keys[part], small, 0)
        return out

    @staticmethod
    def _slices(shard: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
        cuts = np.searchsorted(shard, np.arange(shards + 1))
        for i in np.flatnonzero(cuts[1:] > cuts[:-1]):
            yield int(i), slice(cuts[i], cuts[i + 1])


class Sequence:
    """A batch's tokens as word ids, with each token's context."""

    def __init__(self, model: Model, batch: pa.RecordBatch) -> None:
        tokens, self.ends = tokens_of(batch)
        self.distinct, self.word = np.unique(tokens, return_inverse=True)
        self.ids, self.count, self.before = model.look_up(self.distinct)
        self.context = np.empty_like(self.word)
        self.context[1:] = self.word[:-1]
        starts = np.concatenate([[0], self.ends[:-1] + 1])
        self.context[starts] = np.searchsorted(self.distinct, END)
        self.model = model

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct keys of the pairs of known words, their shards, counts, and each token's key (-1: none)."""
        known = (self.ids[self.context] >= 0) & (self.ids[self.word] >= 0)
        key = (self.ids[self.context[known]].astype(np.uint64) << _LOW) | self.ids[self.word[known]].astype(np.uint64)
        keys, first, which, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        first = np.flatnonzero(known)[first]
        u, w = self.context[first], self.word[first]
        shard = self.model.pair_shard(self.before[u], self.count[u], self.before[w])
        at = np.full(len(known), -1)
        at[known] = which
        return keys, shard, counts, at


def _discounts(n: Iterable[int]) -> np.ndarray:
    """Amounts taken off counts of 0, 1, 2 and 3 or more, from how many keys were seen once, twice, 3 and 4 times."""
    n1, n2, n3, n4 = (max(int(x), 1) for x in n)
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *(np.clip(k - (k + 1) * y * more / less, 0.05 * k, k) for k, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


def _seen(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def fit(docs: DataFrame) -> Model:
    """Count the model over the `text` column of `docs`."""
    docs = docs.select("text")
    folder = shared_folder(docs.sparkSession, "language-model")
    model = Model(folder, max(1, docs.rdd.getNumPartitions()))
    _count_words(docs, model)
    if model.tokens:
        _count_pairs(docs, model)
    return model


def _count_words(docs: DataFrame, model: Model) -> None:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in text_batches(batches):
            word, n = np.unique(tokens_of(batch)[0], return_counts=True)
            keys, counts, held = [*keys, word], [*counts, n], held + len(word)
            if held > HELD:
                word, n = _merged(keys, counts)
                keys, counts, held = [word], [n], len(word)
                if held > HELD // 2:
                    yield _by_shard(word, n, model.word_shard(word), model.word_shards)
                    keys, counts, held = [], [], 0
        if keys:
            word, n = _merged(keys, counts)
            yield _by_shard(word, n, model.word_shard(word), model.word_shards)

    def store(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        word, n = _merged(_read(table["keys"], np.uint64), _read(table["counts"], np.int64))
        write_array(model.folder, f"word-{shard}", word)
        write_array(model.folder, f"sum-{shard}", np.concatenate([[0], np.cumsum(n)]))
        return pa.table({"shard": [shard], "words": [len(word)], "tokens": [int(n.sum())]})

    parts = docs.mapInArrow(count, "shard int, keys binary, counts binary").groupBy("shard")
    sizes = np.zeros((2, model.word_shards), np.int64)
    for row in parts.applyInArrow(store, "shard long, words long, tokens long").collect():
        sizes[:, row.shard] = row.words, row.tokens
    model.words, model.tokens = map(int, sizes.sum(axis=1))
    model.first_id, model.first_token = np.cumsum(sizes, axis=1) - sizes
    model.pair_shards = 1 + model.tokens // SHARD_TOKENS


def _count_pairs(docs: DataFrame, model: Model) -> None:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, most=16 << 20):
            keys, shard, counts, _ = Sequence(model, batch).pairs()
            yield _by_shard(keys, np.minimum(counts, 2**32 - 1).astype(np.uint32), shard, model.pair_shards)

    def per_word(ids: np.ndarray, values: np.ndarray, kind: int) -> list[tuple]:
        """Rows of values for ascending ids, cut by the shard of the word."""
        rows = []
        for i, part in model._slices(np.searchsorted(model.first_id, ids, "right") - 1, model.word_shards):
            steps = np.diff(ids[part] - model.first_id[i], prepend=0).astype(np.uint32)
            rows.append((i, kind, steps.tobytes(), values[..., part].astype(np.uint32).tobytes()))
        return rows

    def store(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        counts = [n.astype(np.int64) for n in _read(table["counts"], np.uint32)]
        keys, n = _merged(_read(table["keys"], np.uint64), counts)
        many = np.flatnonzero(n >= 255)
        write_array(model.folder, f"pair-{shard}", keys)
        write_array(model.folder, f"few-{shard}", np.minimum(n, 255).astype(np.uint8))
        write_array(model.folder, f"many-at-{shard}", many)
        write_array(model.folder, f"many-{shard}", n[many])
        context = (keys >> _LOW).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
        spread = np.stack([np.add.reduceat((x).astype(np.int64), first) for x in (n == 1, n == 2, n >= 3)])
        second, contexts = np.unique((keys & np.uint64(2**32 - 1)).astype(np.int64), return_counts=True)
        rows = [(-1, len(keys), np.array(_seen(n)).tobytes(), b"")]
        rows += per_word(context[first], spread, 0) + per_word(second, contexts, 1)
        return pa.table(dict(zip(("word_shard", "kind", "ids", "counts"), map(list, zip(*rows)))))

    spark = docs.sparkSession
    parts = docs.mapInArrow(count, "shard int, keys binary, counts binary").groupBy("shard")
    found = parts.applyInArrow(store, "word_shard long, kind long, ids binary, counts binary")
    found.write.option("compression", "zstd").parquet(f"{model.folder}/per-word")
    found = spark.read.parquet(f"{model.folder}/per-word")
    seen = found.where("word_shard < 0").collect()
    model.pairs = sum(row.kind for row in seen)
    model.pair_discounts = _discounts(sum(np.frombuffer(row.ids, np.int64) for row in seen))

    def finish(table: pa.Table) -> pa.Table:
        shard = table["word_shard"][0].as_py()
        total = np.diff(_map(model.folder, f"sum-{shard}", np.int64))
        spread, contexts = np.zeros((3, len(total)), np.int64), np.zeros(len(total), np.int64)
        for kind, ids, counts in zip(table["kind"], _read(table["ids"], np.uint32), _read(table["counts"], np.uint32)):
            at = np.cumsum(ids.astype(np.int64))
            if kind.as_py():
                contexts[at] += counts
            else:
                spread[:, at] += counts.reshape(3, -1)
        left = model.pair_discounts[1:] @ spread / np.maximum(total, 1)
        write_array(model.folder, f"left-{shard}", left.astype(np.float32))
        write_array(model.folder, f"contexts-{shard}", contexts.astype(np.uint32))
        seen = np.array([*_seen(contexts), int((contexts >= 3).sum())])
        return pa.table({"seen": [seen.tobytes()]})

    rows = found.where("word_shard >= 0").groupBy("word_shard").applyInArrow(finish, "seen binary").collect()
    n = sum(np.frombuffer(row.seen, np.int64) for row in rows)
    model.word_discounts = _discounts(n[:4])
    model.left_to_uniform = float(model.word_discounts[1:] @ np.array([n[0], n[1], n[4]]) / model.pairs)


def _score(model: Model, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    text = Sequence(model, batch)
    starts = np.concatenate([[0], text.ends[:-1] + 1])
    total = lambda values: np.add.reduceat(values, starts)
    base = np.log10((text.count + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
    contexts = left = np.zeros(len(text.ids))
    paired = np.zeros(len(text.word))
    if model.tokens:
        known = text.ids >= 0
        contexts, left = np.zeros(len(known)), np.ones(len(known))
        contexts[known] = model.per_word(text.ids[known], "contexts", np.uint32)
        left[known] = model.per_word(text.ids[known], "left", np.float32)
        keys, shard, _, at = text.pairs()
        counts = np.append(model.pair_counts(keys, shard), 0)
        counts = counts - model.pair_discounts[np.minimum(counts, 3)]
        paired = counts[at] / np.maximum(text.count[text.context], 1)
    else:
        left = np.ones(len(text.ids))
    single = contexts - model.word_discounts[np.minimum(contexts, 3).astype(np.int64)]
    single = single / max(model.pairs, 1) + model.left_to_uniform / (model.words + 1)
    return {
        "n_tokens": np.diff(starts, append=len(text.word)),
        "n_known": total((text.count > 0)[text.word].astype(np.int64)),
        "base_score": total(base[text.word]),
        "score": total(np.log10(paired + left[text.context] * single[text.word])),
    }


def score(model: Model, docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Log10 probability of each row's whole text under the model (`score`) and under smoothed word frequencies alone.

    Also counts tokens, known tokens, and gives the perplexity per token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            found = _score(model, batch)
            found["perplexity"] = 10 ** (-found["score"] / found["n_tokens"])
            kept = {name: batch.column(name) for name in keep}
            yield pa.RecordBatch.from_pydict(kept | {name: pa.array(values) for name, values in found.items()})

    docs = docs.select(*keep, "text")
    kept = ", ".join(f"`{name}` {kind}" for name, kind in docs.drop("text").dtypes)
    return docs.mapInArrow(run, f"{kept}, n_tokens long, n_known long, base_score double, score double, perplexity double")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them; the rest is held out by a checksum of its id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    model = fit(docs.where("not held_out"))
    scores = score(model, docs, ("doc_id", "held_out"))
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity"
    )
