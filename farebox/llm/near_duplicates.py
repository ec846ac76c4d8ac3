"""Near-duplicate documents by a chosen-path join over their sets of word shingles.

Texts with the same set of shingles form one class, so copies cost nothing further. Each class has a signature of
minwise tokens; two signatures agree at a place with the probability of the sets' Jaccard similarity. Every tree of the
join picks one token at its root and two more at each node, by the node's own hash, and a class goes to the child named
by its value of that token. Similar classes therefore meet in some node of some tree.

Two rounds turn nodes into links. First every member is compared with one pivot of its node, which joins a large group
of near copies with one comparison each. Then only nodes whose members still lie in different components are opened:
small ones are compared exhaustively, large ones branch further until they are small. There a member goes to 1.25
children on average, so a pair at similarity 0.8 keeps meeting in one node while less similar ones part.

Before full sets are compared, sketches sort out pairs that are clearly less similar: the smallest hash in each of BINS
ranges, one byte each. All links are confirmed on the full sets.

With 8 trees, a pair at similarity 0.8 is missed about once in 100,000 times if its nodes are small or a pivot links it,
and about twice in 1,000 times if they branch five times more, as they do when 50,000 or more documents share a template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.graph import components
from farebox.llm.shared import shared_folder, stored
from farebox.llm.text import mix, shingle_hashes, text_batches, texts_of, words_of

TOKENS = 64
TREES = 8
BRANCHES = 2
SMALL = 2000  # members of a node that is compared exhaustively
DEPTH = 16  # levels that a large node branches further; what is still large then is compared block by block
BINS = 256
#: Sketches of sets at the threshold look less similar by more than this about once in 500,000 times.
MARGIN = 0.12
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(56)
_SEEDS = mix(np.arange(1, 2 * TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _OFFSETS = _SEEDS[:TOKENS] | np.uint32(1), _SEEDS[TOKENS:]


def _signature(shingles: np.ndarray) -> np.ndarray:
    best = np.full(TOKENS, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    for i in range(0, len(values), 2048):
        np.minimum(best, (values[i : i + 2048] * _FACTORS + _OFFSETS).min(axis=0), out=best)
    return best


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    words = words_of(texts_of(batch.column("text")), lower=True)
    for i in range(batch.num_rows):
        yield np.unique(shingle_hashes(words.hashes[words.first[i] : words.first[i + 1]], size))


def _class_of(shingles: np.ndarray) -> int:
    """One number for a set: equal sets share it, and two of n different sets do with a chance of n**2 / 2**65."""
    if not len(shingles):
        return 0
    both = np.array([mix(shingles).sum(), np.uint64(len(shingles))])
    return int(mix(both[:1] + mix(both[1:]))[0].astype(np.int64))


def shingle_classes(docs: DataFrame, size: int) -> DataFrame:
    """Each row's doc_id with the size of its shingle set, the set's class and its signature (null if empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = list(_sets(batch, size))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "class": pa.array([_class_of(s) if len(s) else None for s in sets], pa.int64()),
                    "signature": pa.array([_signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                }
            )

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, class long, signature binary")


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One byte for the smallest hash in each range, 0 for a range without any. `shingles` must ascend."""
    first = np.searchsorted(shingles, _EDGES)
    filled = np.append(first[1:], len(shingles)) > first
    value = 1 + shingles[np.minimum(first, len(shingles) - 1)] % np.uint64(255)
    return np.where(filled, value, 0).astype(np.uint8)


def alike(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Which sketches of `x` agree with `y` in at least this share of the ranges that either set fills."""
    equal = (x == y).sum(axis=1)
    found = np.flatnonzero(equal >= least * BINS)
    empty = ((x[found] | (y if y.ndim == 1 else y[found])) == 0).sum(axis=1)
    return found[equal[found] - empty >= least * (BINS - empty)]


def _matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.uint32) -> np.ndarray:
    rows = [np.frombuffer(value.as_buffer(), kind) for value in column]
    return np.array(rows, kind).reshape(len(rows), TOKENS if kind == np.uint32 else BINS)


def _child(node: np.ndarray, place: np.ndarray, signature: np.ndarray) -> np.ndarray:
    token = signature[np.arange(len(signature)), place.astype(np.int64)].astype(np.uint64)
    return mix(mix(node + place) + token)


def _branched(node: np.ndarray, signature: np.ndarray) -> list[np.ndarray]:
    """The children that each member of a node goes to: one for each token that the node selects."""
    places = [mix(node + np.uint64(k)) % np.uint64(TOKENS) for k in range(BRANCHES)]
    return [_child(node, place, signature) for place in places]


def _nodes(classes: DataFrame) -> DataFrame:
    """The nodes of the second level that each class belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature, out = _matrix(batch.column("signature")), []
            for tree in range(TREES):
                root = np.full(len(signature), tree, np.uint64)
                out += _branched(_child(root, root * np.uint64(TOKENS // TREES), signature), signature)
            ids = pa.concat_arrays([batch.column("class")] * len(out))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).astype(np.int64)), ids], ["node", "class"])

    return classes.select("class", "signature").mapInArrow(run, "node long, class long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes whose full sets have 100 * intersection >= percent * union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    both = np.sort(np.concatenate([x, y]), kind="stable")
                    common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = sets.select(F.col("class").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("class").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _sketches(sets: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sketch(np.frombuffer(value.as_buffer(), np.uint64)).tobytes() for value in batch.column("shingles")]
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(found, pa.binary())], ["class", "sketch"])

    return sets.mapInArrow(run, "class long, sketch binary")


def _likely(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Pairs of classes whose sketches agree well enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = alike(_matrix(batch.column("x"), np.uint8), _matrix(batch.column("y"), np.uint8), least)
            yield batch.select(["a", "b"]).take(pa.array(found))

    pairs = pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
    return pairs.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the wanted classes, read from one document of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = [(cls, s) for cls, s in zip(batch.column("class").to_pylist(), _sets(batch, size)) if _class_of(s) == cls]
            ids, values = pa.array([cls for cls, _ in sets], pa.int64()), pa.array([s.tobytes() for _, s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, values], ["class", "shingles"])

    found = docs.select("doc_id", "text").join(wanted.select("doc_id", "class"), "doc_id").select("class", "text")
    return found.mapInArrow(run, "class long, shingles binary").dropDuplicates(["class"])


def _compared(members: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Pairs of a node's members that lie in different components and whose sketches agree well enough."""

    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table["component"].to_numpy(), kind="stable")
        ids, component = table["class"].to_numpy()[order], table["component"].to_numpy()[order]
        after = np.searchsorted(component, component, "right")  # where the next component starts
        values, a, b = _matrix(table["sketch"], np.uint8)[order], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in np.flatnonzero(after < len(ids)):
            other = ids[after[i] + alike(values[after[i] :], values[i], least)]
            a.append(np.minimum(other, ids[i]))
            b.append(np.maximum(other, ids[i]))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    members = members.select("node", "class", "component").join(sketches, "class")
    return members.groupBy("node").applyInArrow(run, "a long, b long").distinct()


def _deeper(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of large nodes in the nodes one level down: one child each, and a second one in every fourth node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy().astype(np.uint64)
            for child, at in zip(_branched(node, _matrix(batch.column("signature"))), [node >= 0, mix(~node) % np.uint64(4) == 0]):
                rows = batch.select(["class", "component"]).filter(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array(child[at].astype(np.int64)), *rows.columns], ["node", "class", "component"])

    members = members.select("node", "class", "component").join(classes.select("class", "signature"), "class")
    return members.mapInArrow(run, "node long, class long, component long")


def _open(members: DataFrame) -> DataFrame:
    """Members of nodes that hold more than one component, with the node's size."""
    sizes = members.groupBy("node").agg(F.count("*").alias("size"), F.min("component").alias("p"), F.max("component").alias("q"))
    return members.join(sizes.where("p < q").select("node", "size"), "node")


def _remaining_pairs(nodes: DataFrame, classes: DataFrame, sketches: DataFrame, known: DataFrame, least: float, folder: str) -> DataFrame:
    """Similar-looking pairs whose classes the first round left in different components."""
    known = known.withColumnRenamed("id", "class")
    members = nodes.join(known, "class", "left").select("node", "class", F.coalesce("component", "class").alias("component"))
    pairs, small = None, F.col("size") <= SMALL
    for depth in range(DEPTH + 1):
        members = stored(_open(members), f"{folder}/open-{depth}")
        found = _compared(members.where(small), sketches, least)
        pairs, large = found if pairs is None else pairs.union(found), members.where(~small)
        if large.isEmpty():
            return pairs.distinct()
        members = _deeper(large, classes)
    return pairs.union(_compared(_blocks(large), sketches, least)).distinct()


def _blocks(members: DataFrame) -> DataFrame:
    """Deal nodes that stay large into blocks, and name a smaller node for each pair of blocks."""
    blocks = F.ceil(F.col("size") / (SMALL // 2))
    block = F.pmod(F.xxhash64("class"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    dealt = members.withColumn("block", block).withColumn("other", other)
    return dealt.withColumn("node", F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """For each row: doc_id, n_shingles, component_id (smallest doc_id that links reach) and kept.

    Two documents are linked when their sets of `size`-word shingles have 100 * intersection >= percent * union. A
    shorter text is one shingle; a text without words, or a null one, is linked with nothing. `kept` holds for the
    document that names its component. Rows that repeat a doc_id are one document and stay or go together. A row without doc_id is kept
    only if its component has no other document.
    """
    folder = shared_folder(docs.sparkSession, "near-duplicates")
    rows = stored(shingle_classes(docs, size), f"{folder}/rows")
    classes = rows.where("class is not null").groupBy("class")
    classes = stored(classes.agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), f"{folder}/classes")

    nodes = _nodes(classes)
    pivots = nodes.groupBy("node").agg(F.min("class").alias("pivot"), F.max("class").alias("last")).where("pivot < last")
    nodes = stored(nodes.join(pivots.select("node", "pivot"), "node"), f"{folder}/nodes")
    pairs = nodes.where("pivot < class").select(F.col("pivot").alias("a"), F.col("class").alias("b")).distinct()

    wanted = classes.join(nodes.select("class").distinct(), "class", "left_semi")
    sets = stored(_full_sets(docs, wanted, size), f"{folder}/sets")
    sketches, least = stored(_sketches(sets), f"{folder}/sketches"), percent / 100 - MARGIN
    links = stored(_confirmed(_likely(pairs, sketches, least), sets, percent), f"{folder}/links")
    known = components(links, f"{folder}/first")
    rest = _remaining_pairs(nodes.select("node", "class"), classes, sketches, known, least, folder)
    more = stored(_confirmed(rest, sets, percent), f"{folder}/more-links")
    if not more.isEmpty():
        known = components(links.union(more), f"{folder}/second")

    known = classes.join(known.withColumnRenamed("id", "class"), "class", "left")
    known = known.select("class", "doc_id", F.coalesce("component", "class").alias("component"))
    names = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = known.join(names, "component").select("class", "component_id")
    found = rows.drop("signature").join(names, "class", "left")
    name = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        name.alias("component_id"),
        F.coalesce(F.col("doc_id") == name, name.isNull()).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, one document of each kept."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=4)
