import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.llm import phrases


def plain_collocations(rows, least, longest=5, top=2000):
    """The same result from whole counts of all phrases in one dictionary."""
    counts, sizes = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        held = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= found[p[i:j]]}
        rated = []
        for phrase, a in candidates.items():
            if phrase not in held:
                cuts = [(found[phrase[:k]], found[phrase[k:]], k) for k in range(1, len(phrase))]
                score, _, l, r = min((1000 * a * sizes[lang] // (l * r), k, l, r) for l, r, k in cuts)
                rated.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rated)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("tables,least", [("sf001", 5), ("odd", 3), ("sf01", 100)])
def test_equals_whole_counts(spark, request, tables, least):
    folder = request.getfixturevalue(tables)
    table = pq.read_table(os.path.join(folder, "documents.parquet"), columns=["text", "lang"]).to_pydict()
    want = plain_collocations(zip(table["text"], table["lang"]), least)
    got = phrases.collocations(spark.read.parquet(f"{folder}/documents.parquet"), least=least).collect()
    assert len(want) > 10 and sorted(map(tuple, got)) == want


def test_odd_texts(spark, documents, monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 4)  # sums are handed on early
    texts = [None, "", " ... ", "Aa b,aa B", "é ü\té ü é ü", "aa b aa b aa b", "x" * 5000 + " y", "x" * 5000 + " Y", "a\x0bb a b"] * 3
    docs = documents(*texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en")).withColumn("word", F.lit("mine"))
    rows = [tuple(r) for r in docs.select("text", "lang").collect()]
    assert sorted(map(tuple, phrases.collocations(docs, least=2).collect())) == plain_collocations(rows, 2)


def test_nothing_frequent(documents):
    assert phrases.collocations(documents()).count() == 0
    assert phrases.collocations(documents("one of each word")).count() == 0
