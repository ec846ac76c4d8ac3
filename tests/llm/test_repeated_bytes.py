import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from farebox.llm import repeated_bytes as rb


def plain_result(texts):
    """Look at every string of 200 bytes of every text."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[i : i + 200] for d in data.values() for i in range(len(d) - 199))
    for name, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        left = bytes(b for b, g in zip(d, gone) if not g)
        yield name, len(d), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(left).hexdigest()


def made_up_texts():
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    line, passage = word(150), word(400)
    texts = [None, "", "short", "a" * 900, word(199), passage[:200], passage[100:300], "\0" * 300 + word(50)]
    texts += [word(rng.randrange(300)) + line + word(rng.randrange(300)) for _ in range(40)]
    for _ in range(40):
        a = rng.randrange(250)
        texts.append(word(rng.randrange(120)) + passage[a : a + rng.randrange(150, 400)] + word(rng.randrange(120)))
    return dict(enumerate(texts + [texts[-1], texts[9], texts[9] + texts[-2]]))


@pytest.mark.parametrize("crowd", [20_000, 10])
def test_removed_bytes_equal_looking_at_every_string(documents, monkeypatch, crowd):
    monkeypatch.setattr(rb, "CROWD", crowd)
    monkeypatch.setattr(rb, "SHARD_CONTEXTS", 100)
    texts = made_up_texts()
    rows = rb.remove_repeated(documents(*texts.items()).repartition(3)).drop("kept").collect()
    assert sorted(map(tuple, rows)) == sorted(plain_result(texts))


def test_shared_prefixes_equal_comparing_neighbours():
    text = np.frombuffer(b"\0banana bandana\0\0banana\0aaaaaaaa" * 2, np.uint8)
    order = rb.suffixes(text)
    raw = [text[i:].tobytes() for i in order]
    assert raw == sorted(raw)
    for least in (1, 2, 5, 40):
        common = [len(os.path.commonprefix([a, b])) >= least for a, b in zip(raw, raw[1:])]
        assert rb.shares_prefix(text, order, least).tolist() == [False, *common]


def test_documents_table_equals_looking_at_every_string(spark, odd):
    table = pq.read_table(os.path.join(odd, "documents.parquet"), columns=["doc_id", "text"]).to_pydict()
    rows = rb.documents_without_repeated_bytes(spark, odd).collect()
    assert sorted(map(tuple, rows)) == sorted(plain_result(dict(zip(table["doc_id"], table["text"]))))


def test_empty_table(documents):
    assert rb.remove_repeated(documents()).count() == 0
