"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.shared import store


def _place(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """A ``component`` label for every ``node`` that occurs in ``links`` (columns a and b, long).

    Each round gives every node the neighbour (or itself) that comes first in an order drawn anew
    for the round, and contracts the graph accordingly. A constant share of the nodes disappears
    per round whatever the graph looks like, so long chains take few rounds too. Only the number
    of links left comes to the driver. Links with a NULL end and links of a node to itself say
    nothing and are ignored.
    """
    links = store(links.where("a is not null and b is not null and a <> b").select("a", "b").distinct(), "links")
    labels, turn = None, 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min(_place("b", turn)).alias("near"))
        chosen = store(near.select(F.col("a").alias("node"), F.least("near", _place("a", turn)).getField("node").alias("to")), "chosen")
        links = store(
            links.join(chosen.toDF("a", "x"), "a").join(chosen.toDF("b", "y"), "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        if labels is None:
            labels = chosen.toDF("node", "component")
        else:
            moved = chosen.toDF("component", "to")
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        turn += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
