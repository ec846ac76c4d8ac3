"""Token ids of whole texts, each distinct word encoded once for the whole corpus.

Encoding a word costs far more than finding it again, and texts repeat their words. Where a tokenizer treats white
space as a mere boundary, Spark first gathers the distinct words of all texts, encodes each of them once, and stores
the ids beside the words' sorted hashes in the shared folder. Tasks map these arrays and put texts together from them.
A tokenizer that keeps white space encodes whole texts instead; so do texts whose ids its words may not give.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
from tokenizers import Tokenizer, pre_tokenizers

from farebox.llm.shared import map_array, shared_folder, write_array
from farebox.llm.text import Texts, hash_spans, lower_ascii, text_batches, texts_of, word_bounds

HELD = 600_000  # distinct words a task gathers before it passes them on
#: Special tokens such as <|end|>, and characters that Python or this module may take for white space by mistake.
_WHOLE = ("<|", *"\x1c\x1d\x1e\x1f\u180e")
_OPENS_WHOLE = np.zeros(256, bool)
_OPENS_WHOLE[[mark.encode()[0] for mark in _WHOLE]] = True
_PROBES = ("word", "Straße", "théâtre", "ÑAÑA", "a", "It's", "...", "42")
_MARK = np.zeros(256, bool)
_MARK[list(b"!\"#$%&'()*+,-./:;=?@[\\]^_`{|}~")] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class TextEncoder:
    """A tokenizer file, with ids exactly as `Tokenizer.encode(text, add_special_tokens=False)` gives them."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype(np.uint16 if self.size <= 2**16 else np.uint32)
        whole = self.whole
        split = all(whole(f"{a} \n{b}., ") == whole(a) + whole(b) + whole(".,") for a in _PROBES for b in _PROBES[:5])
        self.by_word = split and whole("WORD") == whole("word")
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0x130) if chr(c).isalpha()]
        self.letters = {ord(c): level.pre_tokenize_str(c.lower())[0][0] for c in letters}
        self.plain = self.by_word and all(self.letters_only(a) == whole(a) for a in _PROBES[:5])

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def letters_only(self, word: str) -> list[int]:
        """A word of Latin letters needs no normaliser or splitter, only the model."""
        return [token.id for token in self.tokenizer.model.tokenize(word.translate(self.letters))]

    def word(self, word: str) -> list[int]:
        return self.letters_only(word) if self.plain and word.isalpha() and max(word) < "İ" else self.whole(word)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return TextEncoder(path)


@lru_cache(maxsize=4096)
def _map(folder: str, name: str, dtype: type) -> np.ndarray:
    return map_array(folder, name, dtype)


def word_tokenizer() -> str:
    """Path of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... up to `length` of them for each start, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def joined(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """flat[start:start + length] for each start, one after another."""
    return flat[places(starts, lengths)]


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of words, marks after a word's last letter apart, and each text's first piece."""
    starts, ends, first = word_bounds(texts)
    data = lower_ascii(texts.data)
    if len(starts):
        marks, last = np.flatnonzero(_MARK[data]), ends.copy()
        runs = marks[np.maximum.accumulate(np.where(np.diff(marks, prepend=-2) > 1, np.arange(len(marks)), 0))]  # where each mark's run starts
        marked = np.flatnonzero(_MARK[data[ends - 1]])
        last[marked] = runs[np.searchsorted(marks, ends[marked] - 1)]
        accented = (data[last - 2] == 0xC3) & (data[last - 1] >= 0x80) & ((data[last - 1] & 0x5F) != 0x17)
        cut = (last > starts) & (last < ends) & (_LETTER[data[last - 1]] | (accented & (last > starts + 1)))
        at = np.flatnonzero(cut)
        first = first + np.searchsorted(at, first)
        starts, ends = np.insert(starts, at + 1, last[at]), np.insert(ends, at, last[at])
    return hash_spans(data, starts, ends), starts, ends, first


def _encoded_whole(texts: Texts) -> list[int]:
    """Texts that hold one of `_WHOLE`."""
    data, found = texts.data, []
    opens = np.flatnonzero(_OPENS_WHOLE[data])
    for mark in _WHOLE:
        at = opens
        for i, byte in enumerate(mark.encode()):
            at = at[at + i < len(data)]
            at = at[data[at + i] == byte]
        text = np.searchsorted(texts.bounds, at, "right") - 1
        found.append(text[at + len(mark.encode()) <= texts.bounds[text + 1]])
    return np.unique(np.concatenate(found)).tolist()


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    lengths = ends - starts
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(joined(data, starts, lengths))]
    )


def _distinct(words: pa.Table) -> pa.Table:
    """One row per hash, in order, with summed counts."""
    words = words.combine_chunks()
    key, count = words["hash"].to_numpy(), words["count"].to_numpy()
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0])) if len(key) else order
    sums = np.add.reduceat(count[order], first) if len(key) else count
    return words.take(pa.array(order[first])).set_column(1, "count", pa.array(sums))


@dataclass
class WordIds:
    """The ids of all distinct words of a corpus, and how often each id occurs in it."""

    tokenizer: str
    folder: str
    shards: int
    counts: np.ndarray

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a column of texts, one after another, and how many each text has."""
        encode, texts = encoder(self.tokenizer), texts_of(column)
        whole = _encoded_whole(texts) if encode.by_word else np.flatnonzero(np.diff(texts.bounds)).tolist()
        if not encode.by_word:
            ids = {i: np.array(encode.whole(column[i].as_py()), encode.dtype) for i in whole}
            parts = [ids.get(i, np.zeros(0, encode.dtype)) for i in range(len(column))]
            return np.concatenate([np.zeros(0, encode.dtype), *parts]), np.array([len(p) for p in parts], np.int64)
        hashes, _, _, first = _pieces(texts)
        distinct, which = np.unique(hashes, return_inverse=True)
        flat, lengths = self._look_up(distinct, encode.dtype)
        starts = np.cumsum(lengths) - lengths
        ends = np.concatenate([[0], np.cumsum(lengths[which])])
        ids, sizes = joined(flat, starts[which], lengths[which]), np.diff(ends[first])
        if whole:
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            for i in whole:
                parts[i] = np.array(encode.whole(column[i].as_py()), encode.dtype)
            ids, sizes = np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        return ids, sizes

    def documents(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """As `encode`, with the id `end` after each text."""
        ids, sizes = self.encode(column)
        return np.insert(ids, np.cumsum(sizes), end), sizes + 1

    def _look_up(self, hashes: np.ndarray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        shard = _shard(hashes, self.shards)
        cuts = np.searchsorted(shard, np.arange(self.shards + 1))
        flat, lengths = [np.zeros(0, dtype)], np.zeros(len(hashes), np.int64)
        for i in np.flatnonzero(cuts[1:] > cuts[:-1]):
            part = slice(cuts[i], cuts[i + 1])
            at = np.searchsorted(_map(self.folder, f"word-{i}", np.uint64), hashes[part])
            ends = _map(self.folder, f"end-{i}", np.int64)
            lengths[part] = ends[at + 1] - ends[at]
            flat.append(joined(_map(self.folder, f"ids-{i}", dtype), ends[at], lengths[part]))
        return np.concatenate(flat), lengths


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def word_ids(docs: DataFrame, tokenizer: str) -> WordIds:
    """Encode the distinct words of the `text` column of `docs`."""
    folder, shards = shared_folder(docs.sparkSession, "word-ids"), max(1, docs.rdd.getNumPartitions())
    found = WordIds(tokenizer, folder, shards, np.zeros(encoder(tokenizer).size, np.int64))
    if not encoder(tokenizer).by_word:
        return found

    def by_shard(words: pa.Table) -> pa.RecordBatch:
        words = _distinct(words)
        cuts = np.searchsorted(_shard(words["hash"].to_numpy(), shards), np.arange(shards + 1))
        rows = []
        for i in np.flatnonzero(cuts[1:] > cuts[:-1]):
            part = words.slice(cuts[i], cuts[i + 1] - cuts[i])
            text = texts_of(part["word"].cast(pa.large_string()))
            rows.append((int(i), part["hash"].to_numpy().tobytes(), part["count"].to_numpy().tobytes(), np.diff(text.bounds).astype(np.uint32).tobytes(), text.data.tobytes()))
        columns = zip(*rows) if rows else [[]] * 5
        kinds = [pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["shard", "hash", "count", "length", "word"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in text_batches(batches):
            texts = texts_of(batch.column("text"))
            hashes, starts, ends, _ = _pieces(texts)
            key, at, count = np.unique(hashes, return_index=True, return_counts=True)
            words = pa.table({"hash": key, "count": count, "word": _strings(lower_ascii(texts.data), starts[at], ends[at])})
            held = pa.concat_tables([held, words]) if held else words
            if held.num_rows > HELD:
                held = _distinct(held)
                if held.num_rows > HELD // 2:
                    yield by_shard(held)
                    held = None
        if held:
            yield by_shard(held)

    def store(table: pa.Table) -> pa.Table:
        encode, shard, parts = encoder(tokenizer), table["shard"][0].as_py(), []
        for row in table.select(["hash", "count", "length", "word"]).to_pylist():
            ends = np.cumsum(np.frombuffer(row["length"], np.uint32).astype(np.int64))
            strings = _strings(np.frombuffer(row["word"], np.uint8), np.concatenate([[0], ends[:-1]]), ends)
            hashes, counts = np.frombuffer(row["hash"], np.uint64), np.frombuffer(row["count"], np.int64)
            parts.append(pa.table({"hash": hashes, "count": counts, "word": strings}))
        words = _distinct(pa.concat_tables(parts))
        ids = [encode.word(word.decode()) for word in words["word"].to_pylist()]
        lengths = np.array([len(x) for x in ids])
        flat = np.array([i for x in ids for i in x], encode.dtype)
        write_array(folder, f"word-{shard}", words["hash"].to_numpy())
        write_array(folder, f"end-{shard}", np.concatenate([[0], np.cumsum(lengths)]))
        write_array(folder, f"ids-{shard}", flat)
        total = np.bincount(flat, np.repeat(words["count"].to_numpy(), lengths), encode.size).astype(np.int64)
        used = np.flatnonzero(total)
        return pa.table({"id": used, "count": total[used]})

    parts = docs.select("text").mapInArrow(gather, "shard int, hash binary, count binary, length binary, word binary")
    counts = parts.groupBy("shard").applyInArrow(store, "id long, count long").groupBy("id").agg(F.sum("count"))
    for token, count in counts.collect():  # one row for each id of the vocabulary at most
        found.counts[token] = count
    return found
