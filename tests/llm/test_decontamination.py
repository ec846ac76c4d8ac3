import random

import numpy as np
import pytest

from farebox.llm.decontamination import edits_of, leaked_passages


def plain_edits(passage, text):
    """Fewest edits that turn the passage into any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        last, row = row, [i] + [0] * len(text)
        for j, b in enumerate(text, 1):
            row[j] = min(last[j - 1] + (a != b), last[j] + 1, row[j - 1] + 1)
    return min(row)


def edited(rng, text, count):
    for _ in range(count):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
    return text


def test_alignment_equals_full_table():
    rng = random.Random(2)
    for _ in range(40):
        passage = "".join(rng.choice("abcd") for _ in range(60))
        text = "".join(rng.choice("abcd") for _ in range(9)) + edited(rng, passage, rng.randrange(8)) + "dcba"
        got, _ = edits_of(np.frombuffer(passage.encode(), np.uint8), np.frombuffer(text.encode(), np.uint8), 6, 9)
        assert got == min(plain_edits(passage, text), 7)


@pytest.fixture(scope="module")
def case(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("aeionrst") for _ in range(rng.randrange(2, 7))) for _ in range(200)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [text(n) for n in (12, 20, 40, 60)] * 2
    items[4:] = [text(25) for _ in range(4)]
    texts = [None, "", "short", text(5000)]
    for i in range(60):
        item = items[i % 8]
        copy = edited(rng, item, rng.choice([0, 1, len(item) // 25, len(item) // 8])).upper().replace(" ", " \n", 2)
        texts.append(f"{text(rng.randrange(60))} {copy} {text(rng.randrange(60))}")
    return items, texts


def test_leaks_equal_aligning_every_passage_everywhere(spark, documents, case):
    items, texts = case
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "tiny"), (0, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaked_passages(documents(*texts), benchmark).collect()}
    plain = lambda t: " ".join((t or "").lower().split())
    cost = {(d, i): (plain_edits(plain(item), plain(text)), int(len(item) * 0.05)) for d, text in enumerate(texts) if d != 3 for i, item in enumerate(items)}
    assert got == {pair for pair, (edits, most) in cost.items() if edits <= most}
    assert leaked_passages(documents(), benchmark).count() == leaked_passages(documents(*texts), benchmark.limit(0)).count() == 0
