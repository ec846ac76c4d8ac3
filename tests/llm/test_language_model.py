import math
from collections import Counter

import pytest

from farebox.llm import language_model as lm

TEXTS = ["The cat sat on the mat", "the CAT ran", None, "", "a cat a cat a cat a dog", "the  cat\tsat\non the mat ", "x" * 9_000]


def tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*lowered.split(), "</s>"]


def plain_scores(train, texts):
    """Interpolated modified Kneser-Ney over plain dictionaries."""
    words, pairs = Counter(), Counter()
    for text in train:
        words.update(tokens(text))
        pairs.update(zip(["</s>", *tokens(text)], tokens(text)))
    contexts = Counter(w for _, w in pairs)
    seen = lambda counts: [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
    d2, d1 = lm._discounts(seen(pairs)), lm._discounts(seen(contexts))
    rest = sum(d1[min(c, 3)] for c in contexts.values()) / len(pairs)
    left = Counter()
    for (u, _), c in pairs.items():
        left[u] += d2[min(c, 3)] / words[u]

    def chance(u, w):
        single = (contexts[w] - d1[min(contexts[w], 3)]) / len(pairs) + rest / (len(words) + 1)
        if u not in words:
            return single
        return (pairs[u, w] - d2[min(pairs[u, w], 3)]) / words[u] + left[u] * single

    for text in texts:
        t = tokens(text)
        base = sum(math.log10((words[w] + 0.1) / (words.total() + 0.1 * (len(words) + 1))) for w in t)
        yield len(t), sum(w in words for w in t), base, sum(math.log10(chance(*p)) for p in zip(["</s>", *t], t))


def test_scores_equal_plain_counting(documents):
    docs = documents(*TEXTS, "the dog sat on a new mat", "totally unseen").repartition(3)
    model = lm.fit(docs.where(f"doc_id < {len(TEXTS)}"))
    model_rows = {row.doc_id: row for row in lm.score(model, docs).collect()}
    texts = [*TEXTS, "the dog sat on a new mat", "totally unseen"]
    for i, expected in enumerate(plain_scores(TEXTS, texts)):
        row = model_rows[i]
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(expected, rel=1e-5)


def test_many_shards_and_large_counts_give_the_same_scores(documents, monkeypatch):
    texts = ["of the " * 400, "of the other", *[f"of w{i % 37} w{i % 11}" for i in range(300)]]
    docs = documents(*texts).repartition(7)
    few = {r.doc_id: r.score for r in lm.score(lm.fit(docs), docs).collect()}
    monkeypatch.setattr(lm, "SHARD_TOKENS", 100)
    model = lm.fit(docs)
    assert model.pair_shards > 10
    many = {r.doc_id: r.score for r in lm.score(model, docs).collect()}
    assert many == pytest.approx(few)


def test_no_training_text_gives_uniform_scores(documents):
    model = lm.fit(documents())
    assert [r.score for r in lm.score(model, documents("some words", None)).collect()] == [0, 0]


def test_held_out_documents_are_more_likely_than_under_word_frequencies(spark, sf01):
    rows = lm.language_model_scores(spark, sf01).where("held_out").collect()
    assert sum(r.score for r in rows) > 0.9 * sum(r.base_score for r in rows)
    assert len(rows) > 50
