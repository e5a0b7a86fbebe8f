"""Which stored vectors can take part in a comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def common_length(vectors: DataFrame) -> int | None:
    """The length that most vectors in column ``embedding`` have; None if there is no vector."""
    sizes = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("n")).count()
    first = sizes.orderBy(F.desc("count"), "n").head(1)
    return first[0]["n"] if first else None


def is_finite(vector: Column, length: int) -> Column:
    """Whether a vector has the given length and holds neither NULL nor non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == length) & finite, F.lit(False))
