"""Near-duplicate vectors, found by counting collisions of one-dimensional projections.

All vectors are projected onto many random directions, and each projection is sorted. Around a
query's own value a window is opened in every sorted projection; vectors that fall into enough of
the windows are compared exactly. How many are enough is calibrated: every vector gets a partner made
to lie exactly at the threshold, and the wanted share of these pairs has to pass.

A few further projections cut the space into cells, halving the vectors each time, so that a query
is only compared with its own cell and those close by. How close is calibrated in the same way.
Crowded cells are split into shards. A task only reports how many links each vector has and enough
of the links to hold together what they connect, never all pairs of a dense group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.shared import join_evenly, store
from courtline.llm.vectors import common_length, is_finite

PROJECTIONS, STEPS = 32, 2048  # projected values are kept in steps of 1/2048
CELL_ROWS, SHARD_ROWS = 2048, 32768
PARTNERS, RECALL = 4096, 0.99  # fewer vectors than this get several partners each
BORDER_STEPS, REACH_STEP = 512, 1 << 14  # values are counted in steps, so the counts stay few however many vectors there are
ROUTED = "cell bigint, is_query boolean, own_cell bigint, node bigint, copies bigint, vector {}, marks binary, margins binary"
FOUND = "a bigint, b bigint, links bigint"


class Projector(NamedTuple):
    """Random directions, the borders between cells, and what makes a pair a candidate."""

    directions: np.ndarray  # one column per counted projection
    axes: np.ndarray  # one column per border
    borders: np.ndarray
    cosine: float  # the threshold for links
    window: int  # greatest difference that counts as a collision
    least: int = 0  # collisions a pair needs
    reach: int = 0  # how far beyond its own borders a query looks

    def marks(self, unit: np.ndarray) -> np.ndarray:
        """The counted projections in whole steps."""
        return np.rint((unit @ self.directions) * STEPS).clip(-32768, 32767).astype(np.int16)

    def sides(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector, and its squared distance from each border in whole steps."""
        beyond = unit @ self.axes - self.borders
        return (beyond > 0) @ (1 << np.arange(len(self.borders))), np.rint(np.square(beyond * STEPS * 8)).astype(np.int64)

    def cells_near(self, cell: np.ndarray, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and cells of all cells within reach of each row."""
        row, near, cost = np.arange(len(cell)), cell, np.zeros(len(cell), np.int64)
        for bit in range(len(self.borders)):
            crossed = cost + margins[row, bit]
            over = crossed <= self.reach
            row, near = np.concatenate([row, row[over]]), np.concatenate([near, near[over] ^ (1 << bit)])
            cost = np.concatenate([cost, crossed[over]])
        return row, near


def _how_often(rows: DataFrame, measures: Callable[[pa.RecordBatch], list[np.ndarray]]) -> dict[int, np.ndarray]:
    """For each of the measures, its values over all ``rows`` in ascending order, each with its number of rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            for i, values in enumerate(measures(part)):
                value, times = np.unique(values, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(value), i), pa.int32()), pa.array(value, pa.int64()), pa.array(times, pa.int64())],
                                                 names=["measure", "value", "times"])

    counts = rows.mapInArrow(count, "measure int, value bigint, times bigint").groupBy("measure", "value").agg(F.sum("times").alias("times"))
    table = np.array(sorted(map(tuple, counts.collect())), np.int64).reshape(-1, 3)
    return {int(i): table[table[:, 0] == i, 1:] for i in np.unique(table[:, 0])}


def _quantile(counts: np.ndarray, share: float) -> int:
    """The smallest value that at least ``share`` of the rows don't exceed."""
    upto = np.cumsum(counts[:, 1])
    return int(counts[np.searchsorted(upto, share * upto[-1]), 0])


def calibrated(classes: DataFrame, length: int, cosine: float, recall: float) -> Projector:
    """A projector under which a pair at exactly ``cosine`` is found with about the probability ``recall``.

    Borders halve all vectors of ``classes``. Each vector then gets made-up partners at that cosine in random directions.
    """
    draw, rows = np.random.default_rng(7), classes.count()
    bits = min(length, max(0, int(np.ceil(np.log2(max(1, rows) / CELL_ROWS)))))
    axes = np.linalg.qr(draw.normal(size=(length, length)))[0][:, :bits]
    window = int(0.8 * np.sqrt(2 - 2 * cosine) * STEPS)
    borders = np.zeros(bits)
    if bits:
        along = _how_often(classes, lambda part: list(np.rint(_unit(part["vector"]) @ axes * BORDER_STEPS).T))
        borders = np.array([_quantile(along[i], 0.5) for i in range(bits)]) / BORDER_STEPS
    projector = Projector(draw.normal(size=(length, PROJECTIONS)), axes, borders, cosine, window)
    directions = draw.normal(size=(PARTNERS, length))

    def hits_and_distance(part: pa.RecordBatch) -> list[np.ndarray]:
        one, aside = _unit(part["vector"]), directions[part["direction"].to_numpy()]
        aside = aside - (aside * one).sum(axis=1, keepdims=True) * one
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        other = cosine * one + np.sqrt(1 - cosine * cosine) * aside
        hits = (np.abs(projector.marks(one).astype(int) - projector.marks(other)) <= window).sum(axis=1)
        (cell, margins), (other_cell, other_margins) = projector.sides(one), projector.sides(other)
        crossed = (cell ^ other_cell)[:, None] >> np.arange(bits) & 1
        apart = np.minimum((margins * crossed).sum(axis=1), (other_margins * crossed).sum(axis=1))
        return [hits, -(-apart // REACH_STEP)]

    several = classes.select("vector", F.explode(F.sequence(F.lit(0), F.lit((PARTNERS - 1) // max(1, rows)))).alias("turn"))
    hits, apart = _how_often(several.select("vector", F.pmod(F.xxhash64("vector", "turn"), F.lit(PARTNERS)).alias("direction")), hits_and_distance).values()
    return projector._replace(least=_quantile(hits, 1 - recall), reach=_quantile(apart, recall) * REACH_STEP)


class Shard:
    """Some vectors of one cell with their sorted projections, and the links found so far."""

    def __init__(self, projector: Projector, rows: dict[str, np.ndarray]):
        self.projector, self.rows = projector, rows
        marks = rows["marks"].T
        self.order = np.argsort(marks, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(marks, self.order, axis=1).astype(np.int32)
        self.norms = np.sqrt(np.square(rows["vector"]).sum(axis=1))
        self.links = np.zeros(len(rows["node"]), np.int64)
        self.group = np.arange(len(rows["node"]))  # vectors of one group are held together by reported links

    def search(self, queries: dict[str, np.ndarray]) -> Iterator[tuple[int, int | None, int]]:
        """(node, None, links) of each query with links, and (node, node, 0) for links that connect groups."""
        node, window = self.rows["node"], self.projector.window
        marks = queries["marks"].T.astype(np.int32)
        low = np.stack([np.searchsorted(s, m - window, "left") for s, m in zip(self.sorted, marks)], axis=1).tolist()
        high = np.stack([np.searchsorted(s, m + window, "right") for s, m in zip(self.sorted, marks)], axis=1).tolist()
        norms = np.sqrt(np.square(queries["vector"]).sum(axis=1))
        crossed = (queries["own_cell"] ^ queries["cell"])[:, None] >> np.arange(self.rows["margins"].shape[1]) & 1
        for q, me in enumerate(queries["node"].tolist()):
            hits = np.bincount(np.concatenate([o[a:b] for o, a, b in zip(self.order, low[q], high[q])]), minlength=len(node))
            at = np.flatnonzero(hits >= self.projector.least)
            # Where both vectors reach each other's cell, the one with the smaller number reports the link.
            meets_me = self.rows["margins"][at] @ crossed[q] <= self.projector.reach
            at = at[(node[at] > me) | ~meets_me]
            # Summed row by row, so a pair has one cosine whichever side asks.
            cosine = (self.rows["vector"][at] * queries["vector"][q]).sum(axis=1) / (self.norms[at] * norms[q])
            at = at[cosine >= self.projector.cosine]
            if len(at):
                self.links[at] += queries["copies"][q]
                yield me, None, int(self.rows["copies"][at].sum())
                groups, first = np.unique(self.group[at], return_index=True)
                for i in first:
                    yield me, int(node[at[i]]), 0
                if len(groups) > 1:
                    self.group[np.isin(self.group, groups)] = groups[0]

    def found(self) -> Iterator[tuple[int, None, int]]:
        """Links that queries found with this shard's own vectors."""
        for i in np.flatnonzero(self.links):
            yield int(self.rows["node"][i]), None, int(self.links[i])


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1)


def _unit(column: pa.Array) -> np.ndarray:
    vectors = _vectors(column)
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts that are small enough to work on at once."""
    return (batch.slice(i, 2048) for batch in batches for i in range(0, batch.num_rows, 2048))


def _route(projector: Projector):
    """Places each vector in its cell, and as a query in every cell it reaches."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            unit = _unit(part["vector"])
            cell, margins = projector.sides(unit)
            row, near = projector.cells_near(cell, margins)
            held = part.append_column("marks", pa.array([m.tobytes() for m in projector.marks(unit)], pa.binary()))
            held = held.append_column("margins", pa.array([m.tobytes() for m in margins], pa.binary()))
            held = held.append_column("own_cell", pa.array(cell, pa.int64()))
            for is_query, rows, cells in ((False, np.arange(len(cell)), cell), (True, row, near)):
                out = held.take(pa.array(rows))
                out = out.append_column("cell", pa.array(cells, pa.int64())).append_column("is_query", pa.array([is_query] * len(rows)))
                yield out.select(["cell", "is_query", "own_cell", "node", "copies", "vector", "marks", "margins"])

    return route


def _count_links(projector: Projector):
    """Reads rows ordered by cell and shard, vectors before queries; queries stream past the shard."""

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["a", "b", "links"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, gathered, shard = None, [], None
        for batch in batches:
            place = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "shard", "is_query")], axis=1)
            rows = {c: batch[c].to_numpy() for c in ("cell", "own_cell", "node", "copies")}
            rows |= {"vector": _vectors(batch["vector"]), "marks": _matrix(batch["marks"], np.int16), "margins": _matrix(batch["margins"], np.int64)}
            if not len(projector.borders):
                rows["margins"] = np.zeros((len(place), 0), np.int64)
            borders = np.flatnonzero((np.diff(place, axis=0) != 0).any(axis=1)) + 1
            for part in np.split(np.arange(len(place)), borders):
                if not len(part):
                    continue
                if (place[part[0], 0], place[part[0], 1]) != current:
                    if shard and (links := list(shard.found())):
                        yield batch_of(links)
                    current, gathered, shard = (place[part[0], 0], place[part[0], 1]), [], None
                held = {c: v[part] for c, v in rows.items()}
                if not place[part[0], 2]:
                    gathered.append(held)
                elif gathered or shard:
                    if shard is None:
                        shard, gathered = Shard(projector, {c: np.concatenate([g[c] for g in gathered]) for c in held}), []
                    if links := list(shard.search(held)):
                        yield batch_of(links)
        if shard and (links := list(shard.found())):
            yield batch_of(links)

    return count


def find_links(classes: DataFrame, length: int, cosine: float, recall: float = RECALL) -> DataFrame:
    """Links between the rows of ``classes`` (node, vector, copies): columns a, b and links.

    Rows without b add ``links`` to the number of a's links, copies counted; the rows with b are
    links that suffice to connect what all links connect.
    """
    projector = calibrated(classes, length, cosine, recall)
    routed = store(classes.mapInArrow(_route(projector), ROUTED.format(classes.schema["vector"].dataType.simpleString())), "cells")
    sizes = store(routed.where("not is_query").groupBy("cell").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards")), "cell-sizes")
    dealt = F.when(F.col("is_query"), F.sequence(F.lit(0), F.col("shards") - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), "shards").cast("int")))
    placed = routed.join(sizes, "cell").withColumn("shard", F.explode(dealt)).drop("shards")
    return placed.repartition("cell", "shard").sortWithinPartitions("cell", "shard", "is_query").mapInArrow(_count_links(projector), FOUND)


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked when their cosine, in double precision, is at least ``cosine``. n_links
    counts the other rows linked to a row, copies included. component_id is the smallest vec_id that
    links reach, the row's own included, and ``kept`` marks the row that has it. Pairs at exactly the
    threshold are found with a probability of about 0.98, closer ones almost surely.

    Vectors that are NULL, zero, or hold NULL or non-finite components have no links, nor do those
    whose length differs from most. Copies of a vector are searched once. Rows that repeat an id are
    different rows of one name. A component without any id has a NULL component_id and is kept.
    """
    length = common_length(vectors) or 0
    usable = is_finite(F.col("embedding"), length) & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("vector"))
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    rows = rows.where("vector is not null")
    classes = store(rows.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                    .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    if not classes.isEmpty():
        found = store(find_links(classes.select("node", "copies", "vector"), length, cosine), "links")
        counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
        groups = connected_components(found.where("b is not null"))
        linked = store(classes.join(counts, "node", "left").join(groups, "node", "left")
                       .select("vector", "copies", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                               F.coalesce("component", "node").alias("component")), "linked-vectors")
        first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members"))
        named = join_evenly(linked, first, ["component"], "members").select("vector", "copies", "n_links", "component_id")
        alone = alone.unionByName(join_evenly(rows, named, ["vector"], "copies").drop("vector"))
    return alone.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
