"""Newest version of every natural key.

Landed topics keep every scrape of a record, repeats and late arrivals included. The
curated tables want the newest version of each key, judged by ``scraped_at`` and never
by arrival order, so an older version that lands late never wins.

Plan: ``row_number() == 1`` over a window partitioned by the key. Spark turns the
filter into a ``WindowGroupLimit`` that also runs *before* the shuffle, so every map
task keeps at most one row per key. A hot key (one live-polled game can hold a tenth
of all rows) therefore ships at most one row per map task instead of its whole
history, and the final reduction per key is tiny.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType


def version_order(df: DataFrame, keys: Sequence[str], version: str = "scraped_at") -> list[str]:
    """The columns that decide between versions of a key, most important first; the greatest wins, NULL is lowest.

    Versions that tie on the version column are compared on every other scalar or struct
    column, so the winner does not depend on input order. List columns are left out: two
    versions that agree on everything else are treated as the same scrape.
    """
    return [version] + [f.name for f in df.schema.fields
                        if f.name not in (*keys, version) and not isinstance(f.dataType, (ArrayType, MapType))]


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = "scraped_at",
                   drop_null_keys: bool = True) -> DataFrame:
    """Keep the whole row with the greatest ``version`` for each ``keys`` value.

    Rows with a NULL key part are dropped when ``drop_null_keys`` (a NULL id identifies
    nothing). Exact repeats collapse to one row; the result is independent of input order.
    """
    keys = list(keys)
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    order = [F.col(c).desc_nulls_last() for c in version_order(df, keys, version)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (ties must be broken by the caller)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rank", F.row_number().over(w)).where("_first_rank = 1").drop("_first_rank")
