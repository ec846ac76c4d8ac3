"""A trie over conversations: which openings they share, and how many tokens a cache of shared openings would save.

Every distinct run of first turns is a node, its members being the conversations that start with it. The trie is built
as a burst trie. Conversations lie in containers under a trie head; a container that holds more than `CONTAINER` of
them is burst by the next turn, and its opening becomes a head itself. As an opening never has more members than a
shorter one, one count over all openings shows every container that would burst, at any depth, in one pass.

What remains is spread over shards by container and sorted. Conversations that share an opening then stand together, and
one sweep gives the nodes, with no more in memory than the turns of one path and the children of its nodes. The heads,
few by their nature, get their sums from the containers and heads below them. Identical conversations, however many,
end up at one head: their ids are joined and hashed as a stream, in pieces of up to 65,536 ids.

A turn is its role and text, hashed to 128 bits; nulls are empty. Turns stand in order of `turn`, nulls first, ties by
role and text, so a repeated row is a repeated turn. One row holds 20 bytes for each turn of a conversation. Other
columns are not read and may have any name. Without conversations there are no nodes, not even the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.lookup import Lookup, lookup
from farebox.llm.shared import shared_folder, stored

CONTAINER = 1000
ID = 16
ROOT = bytes(ID)
PATHS = "conv_id long, path binary, chars binary"
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: the ids of its turns in order, and the code points of each text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    turn_id = F.unhex(F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, path, chars = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            convs, ids = batch.column("conv_id").to_numpy(), b"".join(batch.column("id").to_pylist())
            sizes, done = batch.column("chars").to_numpy().astype(np.uint32).tobytes(), []
            starts = np.flatnonzero(np.append(True, convs[1:] != convs[:-1])).tolist()
            for start, end in zip(starts, [*starts[1:], len(convs)]):
                if convs[start] != last:
                    done.append((last, b"".join(path), b"".join(chars)))
                    last, path, chars = int(convs[start]), [], []
                path.append(ids[ID * start : ID * end])
                chars.append(sizes[4 * start : 4 * end])
            yield _rows(done)
        yield _rows([(last, b"".join(path), b"".join(chars))])

    def _rows(found: list[tuple]) -> pa.RecordBatch:
        found = [row for row in found if row[0] is not None]
        return pa.RecordBatch.from_pydict(dict(zip(("conv_id", "path", "chars"), zip(*found) if found else ([], [], []))), _schema(PATHS))

    return ordered.select("conv_id", turn_id.alias("id"), F.char_length("text").alias("chars")).mapInArrow(run, PATHS)


_ARROW = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in (field.split() for field in ddl.split(","))])


def _openings(path: bytes) -> list[bytes]:
    """An id for each run of first turns, the empty one included."""
    found = [ROOT]
    for at in range(0, len(path), ID):
        found.append(hashlib.blake2b(found[-1] + path[at : at + ID], digest_size=ID).digest())
    return found


def _keys(ids: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(ids), np.int64)[::2]


def _heads(paths: DataFrame, most: int) -> DataFrame:
    """The root and all openings of more than `most` conversations."""
    fields = "id binary, key long, parent binary, depth long, chars long, conv_id long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, path, chars in zip(*[column.to_pylist() for column in batch.columns]):
                ids = _openings(path)
                sizes = np.concatenate([[0], np.frombuffer(chars, np.uint32)]).astype(np.int64)
                columns = ids, _keys(ids), [None, *ids[:-1]], np.arange(len(ids)), sizes, np.full(len(ids), conv)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _schema(fields))], schema=_schema(fields))

    counted = paths.mapInArrow(_merged(run), fields).groupBy("id", "key", "parent", "depth", "chars")
    counted = counted.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return counted.where((F.col("n_convs") > most) | (F.col("depth") == 0))


def _merged(run, rows: int = 1 << 14):
    """`run` with its many small batches put together."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in run(batches):
            held.append(batch)
            size += batch.num_rows
            if size >= rows:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return merged


def _contained(paths: DataFrame, heads: Lookup) -> DataFrame:
    """Each conversation with its `container`, null if it ends at a head, and the heads `above`; and a row for every head.

    The row of a head comes from its member of the smallest id and has no path.
    """
    fields = "conv_id long, path binary, chars binary, container binary, above binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, path, chars in zip(*[column.to_pylist() for column in batch.columns]):
                ids = _openings(path)
                keys = _keys(ids)
                deep = int(heads.has(keys).sum())  # heads come first, as their openings do
                above = b"".join(ids[:deep])
                out.append((conv, path, chars, ids[deep] if deep < len(ids) else None, above))
                for i in np.flatnonzero(heads.values(keys[:deep]) == conv).tolist():
                    out.append((conv, None, None, None, above[: ID * (i + 1)]))
            yield pa.RecordBatch.from_pydict(dict(zip(_schema(fields).names, zip(*out))), _schema(fields))

    return paths.mapInArrow(run, fields)


class _Node:
    __slots__ = ("conv", "n", "chars", "leaves", "saved", "ends", "children")

    def __init__(self, conv: int, chars: int):
        self.conv, self.n, self.chars, self.leaves, self.saved, self.ends, self.children = conv, 0, chars, 0, 0, None, []

    def add_end(self, conv: int) -> None:
        if self.ends is None:
            self.ends = hashlib.sha256(b"%d" % conv)
        else:
            self.ends.update(b",%d" % conv)


_NO_ENDS = hashlib.sha256().hexdigest()


def _swept(contained: DataFrame) -> DataFrame:
    """The nodes of all containers. The top of each has no parent here but knows the heads `above`."""
    fields = f"{NODES}, above binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, stack = [], []
        container, before, above = None, b"", b""

        def close(depth: int) -> None:
            """Finish the open nodes below `depth` of them."""
            while len(stack) > depth:
                node, level = stack.pop(), len(above) // ID + len(stack)
                node.leaves = node.leaves or 1
                node.saved += (node.n - 1) * node.chars
                for row in node.children:  # only now is their parent's smallest member known
                    out.append((*row[:2], node.conv, *row[3:]))
                ends = node.ends.hexdigest() if node.ends else _NO_ENDS
                row = (node.conv, level, None, node.n, len(node.children), node.leaves, node.saved, ends, None if stack else above)
                if stack:
                    stack[-1].children.append(row)
                    stack[-1].leaves += node.leaves
                    stack[-1].saved += node.saved
                else:
                    out.append(row)

        def taken() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict(dict(zip(_schema(fields).names, zip(*out))), _schema(fields))
            out.clear()
            return batch

        for batch in batches:
            for conv, path, chars, own, heads in zip(*[column.to_pylist() for column in batch.columns]):
                path, chars = path[len(heads) - ID :], chars[(len(heads) - ID) // ID * 4 :]
                if own != container:
                    close(0)
                    container, before, above = own, b"", heads
                same, most = 0, min(len(path), len(before))
                while same < most and path[same : same + ID] == before[same : same + ID]:
                    same += ID
                close(same // ID)
                stack.extend(_Node(conv, int(n)) for n in np.frombuffer(chars, np.uint32)[same // ID :])
                for node in stack:
                    node.n += 1
                    if conv < node.conv:
                        node.conv = conv
                stack[-1].add_end(conv)
                before = path
                if len(out) >= 1 << 14:
                    yield taken()
        close(0)
        if out:
            yield taken()

    rows = contained.where(F.col("container").isNotNull()).repartition("container").sortWithinPartitions("container", "path", "conv_id")
    return rows.mapInArrow(run, fields)


def _hashed_ends(contained: DataFrame) -> DataFrame:
    """`(id, ends_sha256)` of the heads where conversations end."""
    ends = contained.where("container is null and path is not null").select(F.col("above").substr(F.length("above") - ID + 1, F.lit(ID)).alias("id"), "conv_id")
    pieces = ends.groupBy("id", F.shiftright("conv_id", 16).alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("convs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, found = None, hashlib.sha256()
        for batch in batches:
            for head, convs in zip(*[column.to_pylist() for column in batch.columns]):
                if head == last:
                    found.update(b",")
                elif last is not None:
                    yield pa.RecordBatch.from_pydict({"id": [last], "ends_sha256": [found.hexdigest()]})
                    found = hashlib.sha256()
                found.update(convs.encode())
                last = head
        if last is not None:
            yield pa.RecordBatch.from_pydict({"id": [last], "ends_sha256": [found.hexdigest()]})

    ordered = pieces.repartition("id").sortWithinPartitions("id", "piece").select("id", "convs")
    return ordered.mapInArrow(run, "id binary, ends_sha256 string")


def trie_nodes(turns: DataFrame, turnless: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """Every node of the trie over conversations given as rows of `conv_id`, `turn`, `role` and `text`.

    `turnless` may list further `conv_id`s without any turn. A node is named by its smallest member `conv_id` and its
    `depth`. `n_convs` counts its members, `n_children` and `n_leaves` the nodes right below it and the childless ones of
    its subtree. `saved_tokens` are the code points that caching the subtree's texts saves: each but the first use of each
    node's last text. `ends_sha256` is the hash of the ids of conversations that end there, ascending, joined by commas.
    """
    folder = shared_folder(turns.sparkSession, "trie")
    paths = conversation_paths(turns)
    if turnless is not None:
        paths = paths.unionByName(turnless.select(F.col("conv_id").cast("long"), F.lit(b"").alias("path"), F.lit(b"").alias("chars")))
    paths = stored(paths, f"{folder}/paths")
    heads = stored(_heads(paths, container), f"{folder}/heads")
    contained = stored(_contained(paths, lookup(heads.select("key", "conv_id"), folder, "heads")), f"{folder}/contained")
    swept = stored(_swept(contained), f"{folder}/swept")

    tops = swept.where(F.col("above").isNotNull())
    split = lambda ids: F.transform(F.sequence(F.lit(1), F.length(ids), F.lit(ID)), lambda at: F.substr(ids, at, F.lit(ID)))
    last = lambda ids: F.substr(ids, F.length(ids) - ID + 1, F.lit(ID))
    children = tops.select(last(F.col("above")).alias("id")).unionByName(heads.where(F.col("parent").isNotNull()).select(F.col("parent").alias("id")))
    children = children.groupBy("id").agg(F.count("*").alias("n_children"))
    known = heads.join(children, "id", "left").join(_hashed_ends(contained), "id", "left").fillna({"n_children": 0, "ends_sha256": _NO_ENDS})
    known = stored(known, f"{folder}/known")

    rows = contained.where(F.col("path").isNull()).select("above", last(F.col("above")).alias("id")).join(known, "id")
    own = rows.select("above", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    below = tops.select("above", F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved")).unionByName(own)
    sums = below.select(F.explode(split(F.col("above"))).alias("id"), "leaves", "saved").groupBy("id")
    sums = sums.agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    names = known.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = [field.split()[0] for field in NODES.split(",")]
    upper = known.join(sums, "id").join(names, "parent", "left").select(columns)
    middle = tops.drop("parent_conv_id").withColumn("parent", last(F.col("above"))).join(names, "parent").select(columns)
    return upper.unionByName(middle).unionByName(swept.where(F.col("above").isNull()).select(columns))
