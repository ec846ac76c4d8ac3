"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Labels mark some texts as toxic, but a text without such a mark need not be clean. So the classifiers never see
negative examples: they learn from positive and unlabelled (PU) texts. With a share `prior` of toxic texts in the
corpus, the risk of taking a clean text for toxic is that of all unlabelled texts less `prior` times that of the toxic
ones. A flexible model can push this difference below zero, which no true risk is; steps then go back up until it is
at least zero again (the non-negative estimator).

A text is described by which hashed runs of five bytes it has at the start of words, in lower case, so short words and
stems count in any language. Only the runs whose shares in toxic and unlabelled texts differ most get a weight. Several classifiers are trained, one task each, on bounded samples
of their own; a text's score is the mean of their probabilities. All texts are then scored whole, in Arrow batches.

Null and empty texts get the score of a text without any known run. Without toxic examples every score is 0. Repeated
rows get equal scores, and only `doc_id` and `text` are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import Texts, lower_ascii, text_batches, texts_of

BITS = 20
RUN = 5
MODELS = 4
POSITIVE, UNLABELLED = 2_500, 7_500
RAREST, RUNS, DOUBT = 5, 150, 3
STEPS, BATCH, RATE, DECAY = 330, 256, 0.1, 1e-3


def _runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of each text start, and their hashes: one from a word's first byte, one from the byte before it."""
    data = lower_ascii(texts.data)
    space = data <= 32
    first = np.flatnonzero(~space & np.append(True, space[:-1])[: len(data)])
    at = np.sort(np.concatenate([first, first[first > 0] - 1]))
    owner = np.searchsorted(texts.bounds, at, "right") - 1
    at = at[at + RUN <= texts.bounds[owner + 1]]
    runs = np.zeros(len(at), np.uint64)
    for i in range(RUN):
        runs = (runs << np.uint64(8)) | data[at + i]
    return at, ((runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)


def features(texts: Texts) -> list[np.ndarray]:
    """For each text, the hashed runs that it has, each once."""
    at, runs = _runs(texts)
    cuts = np.searchsorted(at, texts.bounds)
    return [np.unique(runs[start:end]) for start, end in zip(cuts, cuts[1:])]


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


@dataclass
class Classifier:
    """A weight for each hashed run; a text's log-odds are the weights of the runs that it has, plus the bias."""

    weights: np.ndarray
    bias: float


def scores(texts: Texts, models: list[Classifier]) -> np.ndarray:
    """The mean probability that each text is toxic."""
    at, runs = _runs(texts)
    known = np.any([model.weights != 0 for model in models], axis=0)[runs]
    owner = np.searchsorted(texts.bounds, at[known], "right") - 1
    found = np.unique(owner << BITS | runs[known])
    owner, found = found >> BITS, found & ((1 << BITS) - 1)
    chances = [_chance(np.bincount(owner, model.weights[found], len(texts.bounds) - 1) + model.bias) for model in models]
    return np.mean(chances, axis=0)


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, seed: int = 0) -> Classifier:
    """Minimise the non-negative PU risk under the logistic loss by stochastic gradient steps."""
    every = np.zeros(1 << BITS, np.float32)
    if not positive or not unlabelled:
        return Classifier(every, -30.0)
    rows = positive + unlabelled
    chosen = _telling(positive, unlabelled)
    place = np.cumsum(chosen) - 1
    rows = [place[row[chosen[row]]] for row in rows]
    weights, squares = np.zeros(int(chosen.sum())), np.full(int(chosen.sum()), 1e-4)
    bias, rng = float(np.log(prior / (1 - prior))), np.random.default_rng(seed)
    toxic, rest = rng.permutation(len(positive)), len(positive) + rng.permutation(len(unlabelled))
    kept_back = [part[: len(part) // 5 + 1] for part in (toxic, rest)]
    toxic, rest = (part[len(part) // 5 :] for part in (toxic, rest))
    steps = max(1, (len(toxic) + len(rest)) // BATCH)
    for _ in range(max(1, STEPS // steps)):
        for p, u in zip(np.array_split(rng.permutation(toxic), steps), np.array_split(rng.permutation(rest), steps)):
            if not len(p) or not len(u):
                continue
            part = np.concatenate([p, u])
            at, owner = np.concatenate([rows[i] for i in part]), np.repeat(np.arange(len(part)), [len(rows[i]) for i in part])
            chance = _chance(np.bincount(owner, weights[at], len(part)) + bias)
            loss = -np.log1p(-np.minimum(chance, 1 - 1e-12))  # what the text would cost if it were clean
            mine, others = np.full(len(p), prior / len(p)), np.full(len(u), 1 / len(u))
            clean_risk = loss[len(p) :] @ others - loss[: len(p)] @ mine
            if clean_risk >= 0:
                slopes = np.concatenate([-mine, chance[len(p) :] * others])
            else:  # below zero: undo what took it there
                slopes = np.concatenate([chance[: len(p)] * mine, -chance[len(p) :] * others])
            slopes *= len(part)
            gradient = np.bincount(at, slopes[owner], len(weights)) + DECAY * weights
            squares += gradient**2
            weights -= RATE * gradient / np.sqrt(squares)
            bias -= RATE * float(slopes.mean())
    sums = [np.array([weights[rows[i]].sum() for i in part]) + bias for part in kept_back]
    slope, offset = _calibrated(*sums, prior)
    every[chosen] = slope * weights
    return Classifier(every, slope * bias + offset)


def _telling(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Which runs to learn from: the `RUNS` whose shares in toxic and unlabelled texts differ most clearly."""
    counts = [np.bincount(np.concatenate(rows), minlength=1 << BITS) for rows in (positive, unlabelled)]
    p, u = ((count + 0.5) / (len(rows) + 1) for count, rows in zip(counts, (positive, unlabelled)))
    gain = np.where(counts[0] + counts[1] >= RAREST, p * np.log(p / u) + u - p, 0)
    return (gain >= np.partition(gain, -RUNS)[-RUNS]) & (gain > 0)


def _calibrated(toxic: np.ndarray, rest: np.ndarray, prior: float) -> tuple[float, float]:
    """The slope and offset, of a grid, with the least non-negative risk on texts kept back from training."""

    def risk(slope: float, offset: float) -> float:
        p, u = slope * toxic + offset, slope * rest + offset
        clean = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        doubt = (slope + abs(offset)) / (DOUBT * len(toxic))  # few texts can't tell a steep line from a gentle one
        return prior * np.logaddexp(0, -p).mean() + max(clean, 0.0) + prior * doubt

    grid = [(slope, offset) for slope in np.geomspace(0.5, 16, 21) for offset in np.linspace(-12, 24, 73)]
    return tuple(map(float, min(grid, key=lambda line: risk(*line))))


def fit(docs: DataFrame, labels: DataFrame, prior: float | None = None, positive: int = POSITIVE, unlabelled: int = UNLABELLED) -> list[Classifier]:
    """Train `MODELS` classifiers from documents whose `toxic` label is 1 and from documents taken without their labels.

    All classifiers see the same toxic documents, about `positive` at most. Each sees about `unlabelled` others of its
    own. `prior` is the share of toxic documents; without it, that among the labelled ones stands in.
    """
    labels = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    seen = labels.agg(F.count("*").alias("n"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    prior = min(max(seen.toxic / max(seen.n, 1) if prior is None else prior, 1e-3), 0.999)

    def drawn(most: int, of: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) < int(min(1.0, most / max(of, 1)) * (1 << 40))

    toxic = labels.where((F.col("toxic") == 1) & drawn(positive, seen.toxic, 0)).select("doc_id", F.lit(True).alias("_toxic"))
    role = lambda model, is_toxic: F.struct(model.cast("int").alias("model"), F.lit(is_toxic).alias("is_toxic"))
    none = F.array().cast("array<struct<model: int, is_toxic: boolean>>")
    roles = F.concat(
        F.when(F.col("_toxic"), F.array(*[role(F.lit(i), True) for i in range(MODELS)])).otherwise(none),
        F.when(drawn(unlabelled * MODELS, docs.count(), 1), F.array(role(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(MODELS)), False))).otherwise(none),
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(toxic), "doc_id", "left").select("doc_id", "text", F.explode(roles).alias("_role"))

    def run(table: pa.Table) -> pa.Table:
        table, found = table.sort_by("doc_id"), []
        for batch in text_batches(table.to_batches()):
            found += features(texts_of(batch.column("text")))
        is_toxic, model = table["is_toxic"].to_pylist(), table["model"][0].as_py()
        sides = [[row for row, toxic in zip(found, is_toxic) if toxic == side] for side in (True, False)]
        trained = train(*sides, prior, seed=model)
        used = np.flatnonzero(trained.weights)
        return pa.table({"runs": [used], "weights": [trained.weights[used].astype(np.float64)], "bias": [trained.bias]})

    schema = "runs array<long>, weights array<double>, bias double"
    models = []
    for row in rows.select("doc_id", "text", "_role.*").groupBy("model").applyInArrow(run, schema).collect():
        weights = np.zeros(1 << BITS)
        weights[np.array(row.runs, np.int64)] = row.weights
        models.append(Classifier(weights, row.bias))
    return models or [Classifier(np.zeros(1 << BITS), -30.0)]


def toxicity(docs: DataFrame, models: list[Classifier], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in `keep` and the `score`, from 0 to 1, of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "_text"):
            found = pa.array(scores(texts_of(batch.column("_text")), shared.value))
            yield pa.RecordBatch.from_arrays([batch.column("_row"), found], ["_row", "score"])

    rows = docs.select(F.struct(*keep).alias("_row"), F.col("text").alias("_text"))
    return rows.mapInArrow(run, rows.select("_row", F.lit(0.0).alias("score")).schema).select("_row.*", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by classifiers that never saw a fifth of them, marked `held_out`."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = fit(docs.where(~held_out), labels.where(~held_out))
    found = toxicity(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
