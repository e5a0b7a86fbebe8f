"""Vectors as short codes: product quantisation in whole numbers, trained by dual-tree Lloyd rounds.

Each vector is cut into equal parts, and each part is replaced by the number of the nearest entry
in its position's codebook. Training and coding compare two trees of bounding boxes, one over the
parts and one over the entries. The least and greatest distance between two boxes rule out most
combinations. A box of parts with one entry left is assigned as a whole, by its stored sum; only
the parts of undecided leaves are compared one by one, in whole numbers.

The vectors are dealt into blocks with a tree for each part position. The trees are built once and
stored. A round sends the codebooks to the blocks and brings back only sums by entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from courtline.llm.shared import join_evenly, store
from courtline.llm.vectors import common_length, is_finite

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
BLOCK_ROWS, LEAF_ROWS = 4096, 8
# Components below this size keep every squared distance, times the number of entries, within 64 bits.
LARGEST = 4096.0
TREE = {"points": np.int32, "order": np.int32, "low": np.int32, "high": np.int32, "sums": np.int64}


class BoxTree:
    """A balanced tree of bounding boxes over whole-number points.

    Node i has the children 2i + 1 and 2i + 2. ``points`` holds the points in tree order and
    ``order`` where each of them stood before; ``sums`` holds the sum of each node's points.
    """

    def __init__(self, points: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.points, self.order, self.low, self.high, self.sums = points, order, low, high, sums
        self.depth = (len(low) + 1).bit_length() - 2
        borders = [len(points) * np.arange((1 << level) + 1) >> level for level in range(self.depth + 1)]
        self.start = np.concatenate([b[:-1] for b in borders])
        self.size = np.concatenate([np.diff(b) for b in borders])

    @classmethod
    def build(cls, points: np.ndarray, leaf_rows: int) -> BoxTree:
        """Halve the points again and again along the widest side of their box."""
        count, depth = len(points), max(0, (len(points) // leaf_rows).bit_length() - 1)
        order, low, high, sums = np.arange(count), [], [], []
        for level in range(depth + 1):
            start = (count * np.arange((1 << level) + 1) >> level)[:-1]
            node = np.repeat(np.arange(1 << level), np.diff(start, append=count))
            if level:
                order = order[np.lexsort((points[order, widest[node >> 1]], node >> 1))]
            held = points[order]
            low.append(np.minimum.reduceat(held, start))
            high.append(np.maximum.reduceat(held, start))
            sums.append(np.add.reduceat(held, start))
            widest = (high[-1] - low[-1]).argmax(axis=1)
        return cls(points[order], order, np.concatenate(low), np.concatenate(high), np.concatenate(sums))


class Codebook:
    """The entries of one part position, with their tree; equal distances go to the lower entry."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        size = 1 << (len(entries) - 1).bit_length()
        filled = np.minimum(np.arange(size), len(entries) - 1)  # the last entry fills the tree up
        self.tree = BoxTree.build(entries[filled], 1)
        self.entry_at = filled[self.tree.order]

    def settle(self, parts: BoxTree) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entries: whole nodes with their entry, then single points (in tree order) with theirs."""
        ours, node, entry = self.tree, np.zeros(1, np.int64), np.zeros(1, np.int64)
        nodes, nodes_entry = [], []
        steps = max(parts.depth, ours.depth)
        for step in range(steps + 1):
            gap = np.maximum(parts.low[node] - ours.high[entry], ours.low[entry] - parts.high[node]).clip(0)
            reach = np.maximum(parts.high[node] - ours.low[entry], ours.high[entry] - parts.low[node])
            least, most = (gap * gap).sum(axis=1), (reach * reach).sum(axis=1)
            first = np.flatnonzero(np.diff(node, prepend=-1))  # pairs stay ordered by node
            pairs = np.diff(first, append=len(node))
            near = least <= np.repeat(np.minimum.reduceat(most, first), pairs)
            if step >= ours.depth:
                alone = near & np.repeat(np.add.reduceat(near.astype(np.int64), first) == 1, pairs)
                nodes.append(node[alone])
                nodes_entry.append(entry[alone])
                near &= ~alone
            node, entry = node[near], entry[near]
            if not len(node) or step == steps:
                break
            if step < ours.depth:
                node, entry = np.repeat(node, 2), np.stack([2 * entry + 1, 2 * entry + 2], axis=1).ravel()
            if step < parts.depth:
                node, entry = np.concatenate([2 * node + 1, 2 * node + 2]), np.concatenate([entry, entry])
                by_node = np.argsort(node, kind="stable")
                node, entry = node[by_node], entry[by_node]
        leaf = len(ours.low) - len(self.entry_at)
        best = np.full(len(parts.points), np.iinfo(np.int64).max)
        number = self.entry_at[entry - leaf]
        for k in np.unique(number):
            mine = np.unique(node[number == k])
            size = parts.size[mine]
            at = np.repeat(parts.start[mine] - np.cumsum(size) + size, size) + np.arange(size.sum())
            apart = parts.points[at] - self.entries[k]
            best[at] = np.minimum(best[at], (apart * apart).sum(axis=1) * len(self.entries) + k)
        open_points = np.flatnonzero(best < np.iinfo(np.int64).max)
        return (np.concatenate(nodes), self.entry_at[np.concatenate(nodes_entry) - leaf],
                open_points, best[open_points] % len(self.entries))

    def add_up(self, parts: BoxTree) -> np.ndarray:
        """For each entry, the sum of the parts nearest to it, and their number in the last column."""
        total = np.zeros((len(self.entries), self.entries.shape[1] + 1), np.int64)
        nodes, nodes_entry, points, points_entry = self.settle(parts)
        np.add.at(total, nodes_entry, np.column_stack([parts.sums[nodes], parts.size[nodes]]))
        np.add.at(total, points_entry, np.column_stack([parts.points[points], np.ones(len(points), np.int64)]))
        return total

    def code(self, parts: BoxTree) -> tuple[np.ndarray, np.ndarray]:
        """Entry number and squared distance of every part, in the order the parts came in."""
        nodes, nodes_entry, points, points_entry = self.settle(parts)
        found = np.zeros(len(parts.points), np.int64)
        for node, entry in zip(nodes, nodes_entry):
            found[parts.start[node]:parts.start[node] + parts.size[node]] = entry
        found[points] = points_entry
        apart = parts.points - self.entries[found]
        number, error = np.empty_like(found), np.empty_like(found)
        number[parts.order], error[parts.order] = found, (apart * apart).sum(axis=1)
        return number, error


def _trees(block: dict, parts: int) -> Iterator[BoxTree]:
    """The stored trees of a block, one for each part position."""
    count = len(block["vec_id"])
    stored = {name: np.frombuffer(block[name], kind).astype(np.int64) for name, kind in TREE.items()}
    wide = len(stored["points"]) // (parts * count)
    for position in range(parts):
        yield BoxTree(*(stored[name].reshape((parts, -1) if name == "order" else (parts, -1, wide))[position] for name in TREE))


def _build_blocks(parts: int, schema: pa.Schema):
    """Gathers rows into blocks and builds their trees."""

    def block_of(rows: pa.Table) -> pa.RecordBatch:
        whole = rows["whole"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(rows.num_rows, parts, -1)
        trees = [BoxTree.build(whole[:, position], LEAF_ROWS) for position in range(parts)]
        columns = [[rows["vec_id"].to_pylist()], [rows["label"].to_pylist()]]
        columns += [[np.stack([getattr(t, name) for t in trees]).astype(kind).tobytes()] for name, kind in TREE.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            while batch.num_rows:
                taken = batch.slice(0, BLOCK_ROWS - held)
                batch = batch.slice(taken.num_rows)
                waiting.append(taken)
                held += taken.num_rows
                if held == BLOCK_ROWS:
                    yield block_of(pa.Table.from_batches(waiting))
                    waiting, held = [], 0
        if held:
            yield block_of(pa.Table.from_batches(waiting))

    return build


def _sum_blocks(codebooks: np.ndarray):
    """Adds up the parts of each entry over all blocks of a task; ``slot`` counts through the totals."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, total = [Codebook(c) for c in codebooks], 0
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                total = total + np.stack([book.add_up(tree) for book, tree in zip(books, _trees(block, len(books)))])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["slot", "total"])

    return add_up


def _code_blocks(codebooks: np.ndarray, schema: pa.Schema):
    """Codes every vector of the blocks."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(c) for c in codebooks]
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                number, error = zip(*(book.code(tree) for book, tree in zip(books, _trees(block, len(books)))))
                codes = [bytes(c).hex() for c in np.stack(number, axis=1).astype(np.uint8)]
                columns = [block["vec_id"], block["label"], codes, np.sum(error, axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return code


def train(blocks: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """Move every entry to the mean (rounded down) of the parts nearest to it; unused entries stay."""
    shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sum_blocks(codebooks), "slot bigint, total bigint").groupBy("slot").agg(F.sum("total").alias("total"))
        total = np.zeros(shape, np.int64)
        for slot, value in sums.collect():  # one number per component of the codebooks
            total.flat[slot] = value
        count = total[:, :, -1:]
        codebooks = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def quantise(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every vector.

    ``vectors`` has the columns vec_id, embedding and label. Components are taken in steps of
    1/4096, rounded down. The codebooks start as the vectors with the smallest ids (all vectors, if
    there are fewer than ``entries``). ``code`` has two hex digits for each part, ``error`` is the
    squared distance between a vector and what its code stands for, ``label_error`` its sum over the
    rows with the same label, NULL being a label too, and ``codebooks_sha256`` names the codebooks.

    Vectors that are NULL or hold NULL or non-finite components are left out, as are those whose
    length differs from most. Repeated rows each keep a row; NULL ids come last. An empty table
    gives no rows. Components of 4096 and more, or a length that ``parts`` doesn't divide, are errors.
    """
    spark, length = vectors.sparkSession, common_length(vectors)
    id_type, label_type = vectors.schema["vec_id"].dataType, vectors.schema["label"].dataType
    if length is None:
        empty = T.StructType().add("vec_id", id_type).add("code", "string").add("error", "long").add("label_error", "long")
        return spark.createDataFrame([], empty.add("codebooks_sha256", "string"))
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    embedding = F.col("embedding").cast("array<double>")
    fits = F.when(F.forall(embedding, lambda x: F.abs(x) < LARGEST), F.transform(embedding, lambda x: F.floor(x * SCALE).cast("int")))
    rows = vectors.where(is_finite(F.col("embedding"), length)).select(
        "vec_id", "label", F.coalesce(fits, F.raise_error(F.lit("a vector has a component of 4096 or more")).cast("array<int>")).alias("whole"))
    seeds = [r["whole"] for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).collect()]
    codebooks = np.array(seeds, np.int64).reshape(len(seeds), parts, -1).transpose(1, 0, 2)

    block = T.StructType().add("vec_id", T.ArrayType(id_type)).add("label", T.ArrayType(label_type))
    for name in TREE:
        block = block.add(name, "binary")
    blocks = store(rows.mapInArrow(_build_blocks(parts, to_arrow_schema(block)), block), "vector-trees")
    codebooks = train(blocks, codebooks, rounds)

    coded = T.StructType().add("vec_id", id_type).add("label", label_type).add("code", "string").add("error", "long")
    codes = store(blocks.mapInArrow(_code_blocks(codebooks, to_arrow_schema(coded)), coded), "codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("copies"))
    name = F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))), 256)
    return (join_evenly(codes, labels, ["label"], "copies")
            .select("vec_id", "code", "error", "label_error", name.alias("codebooks_sha256")))
