import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from farebox.llm import toxicity as tox
from farebox.llm.text import texts_of


def test_held_out_labels_are_met(spark, sf01):
    folder = sf01.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = tox.toxicity_scores(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = found.where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == side] for side in (1, 0))
    # A few hundred toxic examples in four languages don't show every toxic word; thousands catch 98 of 100.
    assert np.mean(toxic) > 0.6 and np.mean(clean) < 0.03


def test_scores_equal_plain_python():
    rng = np.random.default_rng(0)
    models = [tox.Classifier(np.where(rng.random(1 << tox.BITS) < 0.2, rng.normal(size=1 << tox.BITS), 0), -1.0) for _ in range(2)]
    odd = ["", None, "abc", "Same same SAME", "é ü" * 40, "x" * 10_000, "tail", "ends here"]
    texts = texts_of(pa.array(odd))
    want = [np.mean([1 / (1 + np.exp(-model.weights[row].sum() - model.bias)) for model in models]) for row in tox.features(texts)]
    assert np.allclose(tox.scores(texts, models), want)


def test_positive_and_unlabelled_texts_suffice():
    """A fifth of the unlabelled made-up texts are toxic, unmarked; the classifier still tells them apart."""
    rng = np.random.default_rng(1)
    clean = lambda: rng.integers(100, 10_000, 30)
    toxic = lambda: np.append(clean(), rng.integers(0, 5, 3))
    model = tox.train([toxic() for _ in range(400)], [toxic() if i % 5 == 0 else clean() for i in range(2000)], 0.2)
    odds = lambda rows: np.array([model.weights[np.unique(row)].sum() + model.bias for row in rows])
    assert (odds([toxic() for _ in range(200)]) > 0).mean() > 0.9 and (odds([clean() for _ in range(200)]) > 0).mean() < 0.05


def test_odd_tables(spark, documents):
    labels = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    docs = documents((0, "bad words"), (0, "bad words"), (1, "fine"), (2, None), (3, "")).withColumn("score", F.lit("mine"))
    for known in (labels, labels.where("toxic = 0"), labels.limit(0)):
        found = tox.toxicity(docs, tox.fit(docs, known)).collect()
        assert sorted(r.doc_id for r in found) == [0, 0, 1, 2, 3] and all(0 <= r.score <= 1 for r in found)
    assert tox.toxicity(documents(), tox.fit(documents(), labels)).count() == 0
