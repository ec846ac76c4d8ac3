import os
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from farebox.llm import near_duplicates as nd
from farebox.llm.graph import components


def plain_groups(texts, size, percent=80):
    """Compare all texts that share a shingle, and follow links to the smallest id."""
    sets, where, parent = {}, defaultdict(list), {i: i for i in texts}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
        for s in sets[i]:
            where[s].append(i)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in {(a, b) for group in where.values() for a in group for b in group if a < b}:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def found(docs, **options):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs, **options).collect()}


def made_up_texts():
    rng = random.Random(5)
    base = [rng.choice("abcdefghijklmnop") + str(rng.randrange(300)) for _ in range(120)]
    texts = {0: None, 1: "", 2: "one two", 3: "One  two", 4: "one", 5: " \n ", 6: "long " * 30_000}
    for i in range(10, 330):  # near copies, each a few words away from its base or from another copy
        words = list(base) if i % 4 or i < 20 else texts[i - 4].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    return texts


@pytest.mark.parametrize("small", [200, 8])
def test_groups_equal_comparing_everything(documents, monkeypatch, small):
    monkeypatch.setattr(nd, "SMALL", small)
    monkeypatch.setattr(nd, "DEPTH", 1)
    texts = made_up_texts()
    assert found(documents(*texts.items()), size=4) == plain_groups(texts, 4)


def test_documents_table_equals_comparing_everything(spark, odd):
    table = pq.read_table(os.path.join(odd, "documents.parquet"), columns=["doc_id", "text"]).to_pydict()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicate_groups(spark, odd).collect()} == plain_groups(
        dict(zip(table["doc_id"], table["text"])), 4
    )


def test_missing_ids_and_empty_tables(documents):
    rows = nd.near_duplicates(documents((None, "a b c d e f"), (None, "a b c d e f"), (7, "a b c d e f"), (None, "x"))).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in rows) == [
        ("7", "7", True), ("None", "7", False), ("None", "7", False), ("None", "None", True),
    ]
    assert nd.near_duplicates(documents()).count() == 0


def test_components_of_a_chain_and_a_star(spark, tmp_path):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    got = dict(components(spark.createDataFrame(links, "a long, b long"), str(tmp_path)).collect())
    assert got == {i: 0 if i < 100 else 100 for i in [*range(41), *range(100, 150)]}


def test_sketches_hardly_ever_hide_a_pair_at_the_threshold():
    rng = np.random.default_rng(3)
    for size in (5, 10, 50, 300, 3000):
        for _ in range(2000 if size < 3000 else 200):
            both = rng.integers(0, 2**64, size, np.uint64)
            x, y = both[: size * 9 // 10], np.concatenate([both[: size * 4 // 5], both[size * 9 // 10 :]])
            x, y = nd.sketch(np.sort(x)), nd.sketch(np.sort(y))
            assert len(nd.alike(x[None], y, 0.8 - nd.MARGIN)) == 1


def templated(rng, count):
    """Documents that share seven tenths of their words with all others, and one near copy of every tenth."""
    frame, texts = [f"frame{i}" for i in range(210)], []
    for i in range(count):
        words = frame + [f"own{rng.randrange(10**9)}" for _ in range(90)]
        texts.append(" ".join(words))
        if i % 10 == 0:
            texts.append(" ".join(words[:-25] + [f"new{rng.randrange(10**9)}" for _ in range(25)]))
    return texts


def test_documents_that_share_a_template_give_few_pairs(documents, monkeypatch):
    monkeypatch.setattr(nd, "SMALL", 50)
    compared, confirmed = [], nd._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(nd, "_confirmed", counted)
    texts = templated(random.Random(8), 1500)
    groups = defaultdict(list)
    for row in nd.near_duplicates(documents(*texts)).collect():
        groups[row.component_id].append(row.doc_id)
    pairs = {tuple(sorted(group)) for group in groups.values() if len(group) > 1}
    wanted = {(i, i + 1) for i in range(0, len(texts), 11)}
    assert pairs <= wanted and len(pairs) >= 0.97 * len(wanted)
    assert sum(compared) < 2 * len(texts)
