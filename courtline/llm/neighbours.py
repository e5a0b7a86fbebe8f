"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform) turns the unit
vectors; the hash is the signed axis nearest to the turned vector. Each of several such tables is
probed at the axes nearest to the query, and all vectors found are ranked by exact cosine.

The vectors are dealt into shards. A shard is small enough for one task, every query visits every
shard, and a shard returns only its few best, so neither a common vector nor a full bucket makes
any task or shuffle larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TABLES, PROBES = 16, 4
SHARD_ROWS, MIN_SHARDS = 250_000, 12
FOUND = "query_id bigint, vec_id bigint, score double"


def turned(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors after the table's pseudo-rotation, filled up with zeros to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size), np.float32)
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, size]).choice(np.array([-1, 1], np.float32), (3, size))
    for sign in signs:
        out *= sign
        half = 1
        while half < size:
            pairs = out.reshape(len(out), size // (2 * half), 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
        out /= np.float32(np.sqrt(size))
    return out


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each vector, nearest first (axis + size for negative ones)."""
    t = turned(vectors, table)
    return np.argsort(-np.concatenate([t, -t], axis=1), axis=1, kind="stable")[:, :count]


class Shard:
    """Hash tables over some of the vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        unit = (self.vectors / self.norms[:, None]).astype(np.float32)
        self.tables = []
        for table in range(TABLES):
            axis = nearest_axes(unit, table, 1)[:, 0]
            members = np.argsort(axis, kind="stable")
            self.tables.append((members, np.searchsorted(axis[members], np.arange(4 * unit.shape[1] + 1))))

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
        """The best ``k`` vectors found for each query, without the query's own row."""
        norms = np.sqrt((queries * queries).sum(axis=1))
        probes = [nearest_axes((queries / norms[:, None]).astype(np.float32), table, PROBES) for table in range(TABLES)]
        for q, (query, query_id) in enumerate(zip(queries, query_ids)):
            near = np.zeros(len(self.ids), bool)
            for (members, border), axes in zip(self.tables, probes):
                for axis in axes[q]:
                    near[members[border[axis]:border[axis + 1]]] = True
            near &= self.ids != query_id
            if near.sum() < k:  # too few to fill the answer: look at the whole shard
                near = self.ids != query_id
            at = np.flatnonzero(near)
            # Summed row by row, so equal vectors get equal scores wherever they stand.
            scores = (self.vectors[at] * query).sum(axis=1) / (self.norms[at] * norms[q])
            for i in np.lexsort((self.ids[at], -scores))[:k]:
                yield int(query_id), int(self.ids[at[i]]), float(scores[i])


def _search_shards(k: int):
    """Reads rows ordered by shard, vectors before queries; queries stream past the shard's tables."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, gathered, shard = None, [], None
        for batch in batches:
            shards, asks = batch["shard"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
            ids = batch["vec_id"].to_numpy()
            vectors = batch["vector"].flatten().to_numpy().reshape(len(ids), -1) if len(ids) else None
            borders = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for part in np.split(np.arange(len(ids)), borders):
                if not len(part):
                    continue
                if shards[part[0]] != current:
                    current, gathered, shard = shards[part[0]], [], None
                if not asks[part[0]]:
                    gathered.append((ids[part], vectors[part]))
                elif gathered or shard:
                    if shard is None:
                        shard = Shard(*(np.concatenate(x) for x in zip(*gathered)))
                        gathered = []
                    rows = list(shard.search(vectors[part], ids[part], k))
                    columns = list(zip(*rows)) or [(), (), ()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                                     names=["query_id", "vec_id", "score"])

    return search


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the given length, only finite components and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows nearest to each query by cosine: query_id, rank (from 1), vec_id, score.

    ``vectors`` has the columns vec_id and embedding; the queries are its rows where ``is_query``
    holds, and a query's own row is no answer to it. Equal scores go to the smaller vec_id. Vectors
    that are NULL, zero, or hold NULL or non-finite components take no part, nor do those whose
    length differs from most, nor rows without an id. Repeated ids are different rows of one name.
    """
    sizes = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    embedding = F.col("embedding").cast("array<double>")
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(embedding, sizes[0]["n"]))
    shards = max(MIN_SHARDS, -(-sizes[0]["count"] // SHARD_ROWS))
    base = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"),
                       F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("vector"))
    asked = rows.where(is_query).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"),
                                        F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("vector"))
    found = (base.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "is_query")
             .mapInArrow(_search_shards(k), FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
