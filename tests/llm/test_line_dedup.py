import random

from farebox.llm.line_dedup import dedup_lines


def plain_result(texts):
    """Compare every line with all earlier ones, word by word."""
    seen, out = [], {}
    for i, text in sorted(texts.items()):
        if text is None:
            out[i] = None
            continue
        left = []
        for line in text.split("\n"):
            words = line.split()
            if words:
                if any(w == words or near(w, words) for w in seen):
                    seen.append(words)
                    continue
                seen.append(words)
            left.append(line)
        out[i] = "\n".join(left)
    return out


def near(a, b):
    if min(len(a), len(b)) < 9 or max(len(a), len(b)) < 10 or abs(len(a) - len(b)) > 1 or len(a) == len(b) < 10:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_texts():
    rng = random.Random(1)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(9))
    lines = [[word() for _ in range(rng.choice([3, 5, 12, 13, 30]))] for _ in range(40)]
    texts = {0: None, 1: "", 2: "\n\n", 3: "same short\nsame short", 4: "w " * 20_000}
    for i in range(5, 90):
        text = []
        for line in rng.choices(lines, k=4):
            line = list(line)
            if len(line) > 11:
                at = rng.randrange(len(line))
                line[at : at + rng.choice([0, 1, 1])] = rng.choice([[], [word()], [line[at]]])
            text.append(rng.choice([" ", "  "]).join(line))
        texts[i] = "\n".join(text)
    return texts


def test_lines_that_go_equal_comparing_all_lines(documents):
    texts = made_up_texts()
    rows = dedup_lines(documents(*texts.items())).collect()
    assert {r.doc_id: r.text for r in rows} == plain_result(texts)
    assert all(r._lines == len(texts[r.doc_id].split("\n")) for r in rows if texts[r.doc_id] is not None)


def test_repeated_rows_missing_ids_and_empty_tables(documents):
    line = "one two three four five six"
    rows = dedup_lines(documents((1, line), (1, line), (2, f"{line}\nnew"))).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == [(1, line), (1, line), (2, "new")]
    assert dedup_lines(documents((None, line), (None, "x"))).count() == 2
    assert dedup_lines(documents()).count() == 0


def test_short_lines_go_and_blank_lines_stay(documents):
    rows = dedup_lines(documents("All rights reserved.\n\none", "two\n\nAll rights reserved.\n\none")).collect()
    assert sorted((r.doc_id, r.text, r._removed) for r in rows) == [(0, "All rights reserved.\n\none", 0), (1, "two\n\n", 2)]


def test_rows_that_share_an_id_keep_their_own_lines(documents):
    long = "a b c d e f g h i j k l"
    rows = dedup_lines(documents((1, f"{long}\nx y"), (1, f"other\n{long} m\nz"), (2, "x y\nz\nnew"), (None, "new"))).collect()
    assert sorted((str(r.doc_id), r.text) for r in rows) == [("1", f"{long}\nx y"), ("1", "other\nz"), ("2", ""), ("None", "new")]


def test_near_matches_count_rows_without_an_id(documents):
    rows = dedup_lines(documents((None, "a b c d e f g h i j k l"), (3, "a b c d e f g h i j k X"))).collect()
    assert sorted((str(r.doc_id), r.text) for r in rows) == [("3", ""), ("None", "a b c d e f g h i j k l")]


def test_other_columns_may_have_any_name(documents):
    names = ["_doc", "_gone", "hash", "line", "key", "_removed"]
    docs = documents("x y", "x y\nz")
    for name in names:
        docs = docs.withColumn(name, docs.doc_id)
    rows = dedup_lines(docs).collect()
    assert sorted((r.doc_id, r.text, r._doc, r.hash, r._removed) for r in rows) == [(0, "x y", 0, 0, 0), (1, "z", 1, 1, 1)]
