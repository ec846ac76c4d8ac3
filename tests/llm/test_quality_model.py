import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from farebox.llm import quality_model as qm
from farebox.llm.text import texts_of, words_of


def plain_counts(text):
    text = text or ""
    words = [w for line in text.split("\n") for w in line.replace("\t", " ").replace("\r", " ").replace("\v", " ").replace("\f", " ").split(" ") if w]
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


ODD = [None, "", "é# ünï\n\n é# ünï \né# ünï", "a b c d e f g h " * 5, "one two <b>|\r\nx", "q " * 9, "w" * 50_000 + " z"]


def test_counts_equal_plain_python(documents, spark, odd):
    table = pq.read_table(os.path.join(odd, "documents.parquet"), columns=["doc_id", "text"]).to_pydict()
    texts = dict(zip(table["doc_id"], table["text"])) | {-1 - i: text for i, text in enumerate(ODD)}
    for row in qm.judge(documents(*texts.items()).withColumn("kept", F.lit("mine")), {}).collect():
        n = plain_counts(texts[row.doc_id])
        assert tuple(row._found[:5]) == n, row.doc_id
        assert row._found.base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0]) and row.kept == "mine"


def test_held_out_labels_are_met(spark, sf01):
    folder = sf01.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held = F.pmod(F.xxhash64(F.col("doc_id") + 1), F.lit(4)) == 0
    found = qm.judge(docs, qm.fit(docs, labels.where(~held))).join(labels.where(held), "doc_id")
    rows = found.where("not _found.base_failed").select("quality", "toxic", "_found.kept").collect()
    good = [r.kept for r in rows if r.quality == 1 and r.toxic == 0]
    bad = [r.kept for r in rows if r.quality == 0 or r.toxic == 1]
    assert sum(good) > 0.95 * len(good) and sum(bad) < 0.5 * len(bad)


def test_no_labels_and_no_documents(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert qm.judge(documents(), qm.fit(documents(), labels)).count() == 0
    one = labels.union(spark.createDataFrame([(0, 1, 0)], labels.schema))
    assert qm.judge(documents("some text"), qm.fit(documents("some text"), one)).count() == 1


def test_hashes_and_features_take_little_memory():
    rng = np.random.default_rng(0)
    texts = texts_of(pa.array(["".join(map(chr, rng.integers(32, 127, 40_000))) for _ in range(100)]))  # made-up letters
    words_of(texts)  # tables that the worker keeps
    tracemalloc.start()
    words = words_of(texts)
    hashing = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert hashing < 16 * len(texts.data)
    assert all(row.nbytes <= 4 * len(row) for row in qm._features(texts, words))
