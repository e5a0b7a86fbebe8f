"""Keyed merges of a source into a target table.

``keyed_upsert`` inserts new keys and, for keys already present, overwrites every
column the source supplies (NULLs included) while keeping the target's other columns;
it never deletes. ``insert_if_absent`` only adds new keys. Both are pure DataFrame
plans (one full outer join, or one anti join), so applying the same source twice
gives the same table as applying it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The merge source holds a key more than once."""


def duplicate_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once in ``source``."""
    return source.groupBy(*keys).count().where(F.col("count") > 1)


def check_unique(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` naming a few duplicated keys, before anything is written."""
    dups = duplicate_keys(source, keys).limit(5).collect()
    if dups:
        raise DuplicateKeyError(f"duplicate source keys on {list(keys)}: {[tuple(r)[:-1] for r in dups]}")


def keyed_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], insert_defaults: dict | None = None,
                 check: bool = True) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``.

    A key in both takes every non-key column ``source`` has, even when NULL, and keeps
    the rest; a key only in ``source`` is inserted with ``insert_defaults`` (column ->
    value or Column) for columns the source lacks, NULL otherwise; a key only in
    ``target`` is unchanged. The result has the target's columns and types.
    """
    keys = list(keys)
    if check:
        check_unique(source, keys)
    insert_defaults = insert_defaults or {}
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in source.columns if c not in keys],
                      F.lit(True).alias("_s_present"))
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in target.columns if c not in keys],
                      F.lit(True).alias("_t_present"))
    j = t.join(s, keys, "full_outer")
    in_source = F.coalesce(F.col("_s_present"), F.lit(False))
    in_target = F.coalesce(F.col("_t_present"), F.lit(False))
    out = []
    for f in target.schema.fields:
        c = f.name
        if c in keys:
            out.append(F.col(c))
        elif c in source.columns:
            out.append(F.when(in_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).cast(f.dataType).alias(c))
        else:
            default = insert_defaults.get(c)
            default = default if hasattr(default, "alias") else F.lit(default)
            out.append(F.when(in_target, F.col(f"_t_{c}")).otherwise(default).cast(f.dataType).alias(c))
    return j.select(*out)


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` unchanged plus the ``source`` rows whose key it lacks."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))
