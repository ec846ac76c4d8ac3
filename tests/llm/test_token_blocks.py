import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from farebox.llm import packing, token_blocks
from farebox.llm.tokens import word_ids, word_tokenizer


@pytest.fixture(scope="module")
def expected(odd):
    """Ids of every document of the odd table, encoded one whole text at a time."""
    table = pq.read_table(os.path.join(odd, "documents.parquet"), columns=["doc_id", "text"]).to_pydict()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    encoded = tokenizer.encode_batch([t or "" for t in table["text"]], add_special_tokens=False)
    return {i: np.array([*e.ids, 2], "<u4") for i, e in zip(table["doc_id"], encoded)}


@pytest.mark.parametrize("count", [1, 5, 1024, 1025, 70_000])
def test_blocks_decode_from_every_checkpoint(monkeypatch, count):
    monkeypatch.setattr(token_blocks, "STEPS", 80)
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, count), 4000) - 1
    table = token_blocks.Table.of(token_blocks.shares(np.bincount(ids, minlength=4000)))
    data, marks = token_blocks.encode_block(ids, table)
    for k in range(len(marks)):
        assert (token_blocks.decode_block(data, marks, count, table, k) == ids[k * 20 * 1024 :]).all()


def test_token_files_give_back_every_document(spark, odd, expected, monkeypatch):
    start, left = 0, dict(expected)
    for row in sorted(token_blocks.token_block_index(spark, odd).collect()):
        ids = left.pop(row.doc_id)
        assert tuple(row) == (row.doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert not left


def test_damage_is_reported_and_empty_tables_work(spark, documents, tmp_path):
    sizes = token_blocks.write_token_files(documents("some words here", None, "more"), str(tmp_path), word_tokenizer())
    assert token_blocks.read_token_files(spark, str(tmp_path), sizes).count() == 3
    (name,) = [i for i, size in enumerate(sizes) if size > 2][:1]
    blocks = np.fromfile(tmp_path / f"blocks-{name}", np.uint64)
    blocks[3] ^= np.uint64(1)
    blocks.tofile(tmp_path / f"blocks-{name}")
    with pytest.raises(Exception, match="damaged block"):
        token_blocks.read_token_files(spark, str(tmp_path), sizes).collect()
    empty = token_blocks.write_token_files(documents(), str(tmp_path / "empty"), word_tokenizer())
    assert token_blocks.read_token_files(spark, str(tmp_path / "empty"), empty).count() == 0


def check_pieces(rows, expected, length):
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    for pieces in sequences.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= length and end & (end - 1) == 0
    assert documents.keys() == expected.keys()
    for i, pieces in documents.items():
        end = 0
        for start, size, checksum, total in sorted(pieces):
            assert (start, total) == (end, len(expected[i]))
            assert checksum == zlib.crc32(expected[i][start : start + size])
            end += size
        assert end == len(expected[i])


def test_pieces_cover_every_document_without_padding(spark, odd, expected, monkeypatch):
    check_pieces(packing.packed_sequences(spark, odd).collect(), expected, 4096)


def test_related_documents_share_a_sequence(documents):
    topics = ["river boat water fish", "stone tower castle wall", "piano violin music drum", "bread flour oven salt"]
    docs = documents(*[" ".join([topics[i % 4]] * 4) for i in range(64)]).coalesce(1)
    rows = packing.packed(docs, word_ids(docs, word_tokenizer()), length=128).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.sequence_id, set()).add(r.doc_id % 4)
    assert sum(len(g) == 1 for g in groups.values()) > 0.7 * len(groups)
    assert packing.packed(documents(), word_ids(documents(), word_tokenizer())).count() == 0


def test_related_documents_meet_from_different_partitions(documents):
    topics = ["river boat water fish", "stone tower castle wall", "piano violin music drum", "bread flour oven salt"]
    docs = documents(*[" ".join([topics[i % 4]] * 4) for i in range(64)]).repartition(8, "doc_id")
    rows = packing.packed(docs, word_ids(docs, word_tokenizer()), length=128).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.sequence_id, set()).add(r.doc_id % 4)
    assert max(map(len, groups.values())) <= 2 and sum(len(g) == 1 for g in groups.values()) > len(groups) / 2


def test_all_related_documents_are_used_before_others():
    ids = np.array([[3 + i % 4, 2] for i in range(128)], np.uint16).reshape(-1)
    corpus = packing.Corpus(128, 2.0, np.array([0, 0, 128, 32, 32, 32, 32]))
    groups = {}
    for document, _, _, sequence, _ in packing.pack(ids, np.full(128, 2), corpus, 64):
        groups.setdefault(sequence, set()).add(document % 4)
    assert sorted(map(sorted, groups.values())) == [[0], [1], [2], [3]]


def test_packed_documents_are_not_compared_again(monkeypatch):
    rng, compared = np.random.default_rng(0), []
    sizes = np.full(400, 100)
    ids = rng.integers(0, 500, sizes.sum()).astype(np.uint16)
    scores = packing.Index.scores
    monkeypatch.setattr(packing.Index, "scores", lambda index, text: compared.append(len(index.owner)) or scores(index, text))
    corpus = packing.Corpus(len(sizes), 100.0, np.bincount(packing._terms(ids, sizes)[1], minlength=500))
    pieces = list(packing.pack(ids, sizes, corpus, 1024))
    assert sum(size for _, _, size, _, _ in pieces) == len(ids)
    assert compared[-1] < compared[0] / 4
