"""Ordinals and top-n selections.

``number_rows`` numbers a result that is already bounded (a league table, one roster, a
top-n list); it runs in one task by design. Unbounded rankings go through
``top_n_per_group``, whose ``row_number() <= n`` filter Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task forwards at most n
rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "ordinal") -> DataFrame:
    """Add a 1-based ``name`` column in ``order`` to a small, bounded result."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "ordinal") -> DataFrame:
    """The first ``n`` rows in ``order`` (a single TakeOrderedAndProject), numbered from 1."""
    return number_rows(df.orderBy(*order).limit(n), order, name)


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered 1..n with no shared numbers."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)
