"""Quality verdicts on texts: fixed rules, and two logistic regressions over hashed word and character n-grams.

The rules count words, symbols, repeated lines and repeated phrases. The regressions give the chance that a text is of
good quality and that it is toxic. They are trained on labelled rows, on a sample of at most about `sample` of them,
which bounds the one task that trains; a fifth of the sample is kept back to calibrate the probabilities. Scoring reads
every text whole, in Arrow batches.

A text is described by which hashed words and which hashed runs of five bytes it has, scaled to length one, so that long
and short texts weigh the same. Features of fewer than three training texts are left out. A null text has no
words and fails the rules. With labels of one kind only, a regression gives that kind's share for every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.text import Texts, Words, hash_spans, shingle_hashes, text_batches, texts_of, words_of

BITS = 20
SAMPLE = 10_000
BLOCK_BYTES = 1 << 20
PHRASE = 8
MIN_WORDS, MOST_REPEATED = 20, 30
MIN_QUALITY, MAX_TOXIC = 0.5, 0.3
EPOCHS, BATCH, RATE = 14, 128, 0.1
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_counts(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """What the rules look at, for each text; `words` must be hashed in their own case."""
    data, bounds = texts
    total = lambda hits: np.diff(np.concatenate([[0], np.cumsum(hits)])[bounds])
    in_word = np.zeros(len(data) + 1, np.int64)
    in_word[words.starts] += 1
    np.subtract.at(in_word, words.ends, 1)
    in_word = np.cumsum(in_word[:-1]) > 0
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    lines, first = hash_spans(data, starts, ends), np.searchsorted(starts, bounds)
    duplicates, repeated = [], []
    for i in range(len(bounds) - 1):
        own = lines[first[i] : first[i + 1]]
        duplicates.append(len(own) - len(np.unique(own)))
        repeated.append(_repeated_words(words.hashes[words.first[i] : words.first[i + 1]]))
    counts = np.diff(words.first), total(in_word & ((data & 0xC0) != 0x80)), total(_SYMBOL[data]), duplicates, repeated
    return {name: np.asarray(values, np.int64) for name, values in zip(_COUNTS, counts)}


def _repeated_words(words: np.ndarray) -> int:
    """Words that lie in a run of PHRASE words found more than once."""
    if len(words) <= PHRASE:
        return 0
    runs = shingle_hashes(words, PHRASE)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    at = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    return int(np.minimum(np.diff(at, append=len(words)), PHRASE).sum()) if len(at) else 0


def _features(texts: Texts, words: Words) -> Iterator[np.ndarray]:
    """For each text: the hashed words it has, then its hashed runs of five bytes."""
    data = texts.data.astype(np.uint64)
    runs = np.zeros(max(len(data) - 4, 0), np.uint64)
    for i in range(5):
        runs = (runs << np.uint64(8)) | data[i : len(data) - 4 + i]
    runs = (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
    buckets = words.hashes >> np.uint64(64 - BITS)
    place = np.zeros(2 << BITS, np.int32)
    for i, (start, end) in enumerate(zip(texts.bounds, texts.bounds[1:])):
        found = buckets[words.first[i] : words.first[i + 1]], runs[start : max(start, end - 4)] + np.uint64(1 << BITS)
        found = np.concatenate(found).astype(np.int32)  # 2 << BITS places fit; a sample's features are held together
        order = np.arange(len(found), dtype=np.int32)
        place[found] = order  # the last place of each feature stays, so each is taken once
        yield found[place[found] == order]


@dataclass
class Regression:
    """A weight for each hashed feature, and the calibrated line from a text's weighted sum to log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def log_odds(self, features: np.ndarray) -> float:
        return self.slope * float(self.weights[features].sum()) / max(len(features), 1) ** 0.5 + self.offset


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def train(rows: list[np.ndarray], labels: np.ndarray) -> Regression:
    """Fit by stochastic gradient steps with one rate per feature, then calibrate on every fifth row."""
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    every = np.zeros(2 << BITS, np.float32)
    if len(set(labels.tolist())) < 2:
        return Regression(every, 1.0, bias)
    texts_with = np.zeros(2 << BITS, np.int32)
    for row in rows:  # each has a feature once
        texts_with[row] += 1
    common = texts_with >= 3
    scale = np.array([max(len(row), 1) ** -0.5 for row in rows])
    place = np.cumsum(common, dtype=np.int32) - 1  # steps only touch the weights of common features
    rows = [place[row[common[row]]] for row in rows]
    size = int(common.sum())
    weights, squares = np.zeros(size), np.full(size, 1e-4)
    kept_back = np.arange(len(rows)) % 5 == 0
    learn, rng = np.flatnonzero(~kept_back), np.random.default_rng(0)
    for _ in range(EPOCHS):
        for part in np.array_split(rng.permutation(learn), max(1, len(learn) // BATCH)):
            at, owner = np.concatenate([rows[i] for i in part]), np.repeat(np.arange(len(part)), [len(rows[i]) for i in part])
            error = _chance(np.bincount(owner, weights[at], len(part)) * scale[part] + bias) - labels[part]
            gradient = np.bincount(at, (error * scale[part])[owner], size)
            squares += gradient**2
            weights -= RATE * gradient / np.sqrt(squares)
            bias -= RATE * float(error.mean())
    sums = np.array([weights[row].sum() for row in rows]) * scale
    slope, offset = _calibrated(sums[kept_back] + bias, labels[kept_back])
    every[common] = weights
    return Regression(every, slope, offset + slope * bias)


def _calibrated(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The slope and offset, of a grid, under which the labels are most likely."""
    grid = [(slope, offset) for slope in np.geomspace(0.2, 5, 25) for offset in np.linspace(-4, 4, 33)]
    sign = np.where(labels > 0, 1, -1)
    loss = [np.logaddexp(0, -sign * (slope * log_odds + offset)).sum() + slope / 10 + abs(offset) / 10 for slope, offset in grid]
    return tuple(map(float, grid[int(np.argmin(loss))]))


def fit(docs: DataFrame, labels: DataFrame, targets: tuple[str, ...] = ("quality", "toxic"), sample: int = SAMPLE) -> dict[str, Regression]:
    """One regression for each 0/1 column of `labels`, trained on about `sample` labelled documents at most."""
    labels = labels.select("doc_id", *targets).dropna().dropDuplicates(["doc_id"])
    share = min(1.0, sample / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < int(share * 2**20))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", *targets)

    def run(table: pa.Table) -> pa.Table:
        table, features = table.sort_by("doc_id"), []
        for batch in text_batches(table.to_batches(), most=BLOCK_BYTES):
            texts = texts_of(batch.column("text"))
            features += _features(texts, words_of(texts, lower=True))
        out = []
        for target in targets:
            found = train(features, table[target].to_numpy().astype(np.float64))
            out.append((target, found.weights.tobytes(), found.slope, found.offset))
        return pa.table(dict(zip(("target", "weights", "slope", "offset"), map(list, zip(*out)))))

    schema = "target string, weights binary, slope double, offset double"
    found = {target: Regression(np.zeros(2 << BITS, np.float32)) for target in targets}
    for row in rows.groupBy().applyInArrow(run, schema).collect():
        found[row.target] = Regression(np.frombuffer(row.weights, np.float32), row.slope, row.offset)
    return found


def judge(docs: DataFrame, models: dict[str, Regression]) -> DataFrame:
    """Each row's columns, with the rules' counts, `base_failed`, one probability per model (`p_...`) and `kept`."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    names = [*_COUNTS, *[f"p_{target}" for target in models]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "_text", BLOCK_BYTES):
            texts = texts_of(batch.column("_text"))
            columns = list(rule_counts(texts, words_of(texts)).values())
            scored = [[model.log_odds(row) for model in shared.value.values()] for row in _features(texts, words_of(texts, lower=True))]
            columns += [_chance(np.array(log_odds)) for log_odds in zip(*scored)]
            found = pa.StructArray.from_arrays([pa.array(c) for c in columns], names)
            yield pa.RecordBatch.from_arrays([batch.column("_row"), found], ["_row", "_found"])

    kinds = T.StructType([T.StructField(name, T.LongType() if name in _COUNTS else T.DoubleType()) for name in names])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col("text").alias("_text"))
    schema = rows.select("_row").schema.add("_found", kinds)
    found = rows.mapInArrow(run, schema).select("_row.*", "_found")
    n = F.col("_found.n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("_found.n_repeat_words") > MOST_REPEATED * n)
    good = F.lit(True)
    if "quality" in models:
        good &= F.col("_found.p_quality") >= MIN_QUALITY
    if "toxic" in models:
        good &= F.col("_found.p_toxic") < MAX_TOXIC
    return found.withColumn("_found", F.col("_found").withField("base_failed", failed).withField("kept", ~failed & good))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' counts and the verdict on every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    models = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge(docs.select("doc_id", "text"), models).select("doc_id", "_found.*")
