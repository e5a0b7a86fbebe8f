"""Reading the stored tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy, so the
column pruning and filter pushdown of later steps reach the Parquet scan. Joins with the
small directory tables are left to the planner: it broadcasts a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise keeps a
shuffle join, and adaptive execution re-checks sizes at run time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))
