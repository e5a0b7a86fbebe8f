"""Mixing sources to target weights.

Every source gets a target number of words. A document of the source is then wanted a fractional
number of times, and pivotal sampling turns the fractions into whole numbers: two documents pass
words between them, in a random direction that keeps both expectations, until one of them is whole.
What is left of a small group, at most one document, moves on to the next level of a tree. The
words taken from a source so differ from its target by less than one document.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtline.llm.shared import WORD, store, with_row_key

# Documents in a leaf of the rounding tree, and leaves that one node of the next level combines.
LEAF_ROWS = 4096
FAN_IN = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """source, source_size and target of each source in ``sizes`` (columns source and size).

    Sources in code-point order, NULL last, take the ``weights`` in turn and share the total size
    accordingly. No target exceeds ``most`` times its source's size. What a source can't use goes to
    the others by weight, which comes to one common level per unit of weight: sources are capped in
    order of size per weight, and the level is the highest that any rest of the list allows.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    cap = F.col("source_size") * F.lit(most)
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.sum(cap).over(by_need.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + cap
    levels = sources.withColumn("level", left / F.sum("weight").over(rest))
    return levels.select("source", "source_size", F.least(cap, F.max("level").over(everything) * F.col("weight")).alias("target"))


def settle(sizes: list[int], shares: list[float], chance: random.Random) -> list[float]:
    """Make all shares whole, but for at most one, while the words ``size * share`` stay the same."""
    shares, waiting = list(shares), None
    for b in range(len(shares)):
        if not 0.0 < shares[b] < 1.0:
            continue
        if waiting is None:
            waiting = b
            continue
        a = waiting
        to_a = min(sizes[a] * (1 - shares[a]), sizes[b] * shares[b])
        to_b = min(sizes[a] * shares[a], sizes[b] * (1 - shares[b]))
        words = to_a if chance.random() * (to_a + to_b) < to_b else -to_b
        shares[a] += words / sizes[a]
        shares[b] -= words / sizes[b]
        for k in (a, b):
            if min(shares[k], 1 - shares[k]) < 1e-9:
                shares[k] = float(round(shares[k]))
        waiting = next((k for k in (a, b) if 0.0 < shares[k] < 1.0), None)
    return shares


def _node(seed: str, last: bool):
    """Settles one group of the rounding tree; the last level also rounds what is left, by chance."""

    def node(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("ticket", "ascending")])  # so that what is left is small
        chance = random.Random(f"{seed} {group['ticket'][0]}")
        shares = settle(group["size"].to_pylist(), group["share"].to_pylist(), chance)
        if last:
            shares = [s if s in (0.0, 1.0) else float(chance.random() < s) for s in shares]
        return group.set_column(group.column_names.index("share"), "share", pa.array(shares, pa.float64()))

    return node


def round_shares(rows: DataFrame, seed: int = 0) -> DataFrame:
    """``rows`` with every ``share`` in column share made 0 or 1 by pivotal sampling within its source.

    Needs the columns source, ticket (a random long, equal on reruns), size (above 0) and share.
    """
    leaves = max(1, -(-rows.count() // LEAF_ROWS))
    rows = rows.withColumn("leaf", F.pmod(F.col("ticket"), F.lit(leaves)))
    done = []
    while True:
        last = leaves == 1

        level = store(rows.groupBy("source", "leaf").applyInArrow(_node(f"{seed} {len(done)}", last), rows.schema), "rounded")
        done.append(level.where("share in (0, 1)"))
        if last:
            break
        leaves = -(-leaves // FAN_IN)
        rows = level.where("share not in (0, 1)").withColumn("leaf", F.pmod(F.col("leaf"), F.lit(leaves)))
    whole = done[0]
    for level in done[1:]:
        whole = whole.unionByName(level)
    return whole.drop("leaf")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: one row per document.

    Columns: doc_id, size (words), source_size, target (words wanted from its source), taken (words
    the mix takes, repeats counted), copies, source and text_hash. Rows that agree in id, source and
    text are interchangeable. Documents without a word are taken as often as their source's
    documents are at least. NULL is a source of its own, and NULL texts have size 0.
    """
    sized = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text", "source").alias("text_hash")), "sizes")
    targets = source_targets(sized, weights, float(most)).withColumnRenamed("source", "of_source")
    wanted = sized.join(targets, sized["source"].eqNullSafe(targets["of_source"])).drop("of_source")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    wanted = (wanted.withColumn("times", times).withColumn("base", F.floor("times"))
              .withColumn("share", F.when(F.col("size") > 0, F.col("times") - F.col("base")).otherwise(F.lit(0.0))).drop("times")
              .withColumn("ticket", F.xxhash64("doc_id", "text_hash", F.lit(seed))))
    rounded = round_shares(wanted, seed)
    copies = (F.col("base") + F.col("share")).cast("int")
    return rounded.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).cast("long").alias("taken"),
                          copies.alias("copies"), "source", "text_hash")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it, with the same columns."""
    id_ = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    taken = (mix_sources(docs, weights, most, seed).groupBy(id_.alias("row_id"), F.col("text_hash").alias("row_hash"))
             .agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")))
    # Repeated rows share their copies evenly.
    nth = F.row_number().over(Window.partitionBy("row_id", "row_hash").orderBy("row_id"))
    times = F.floor(F.col("copies") / F.col("rows")) + (nth <= F.col("copies") % F.col("rows")).cast("int")
    return (with_row_key(docs).join(taken, ["row_id", "row_hash"]).withColumn("times", times).where("times > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("doc.*"))
