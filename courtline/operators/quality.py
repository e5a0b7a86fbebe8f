"""Quality gates: checks that stop a refresh before bad data is published.

Each check is a DataFrame of findings; ``enforce`` turns failed findings into an
exception after reporting them, so a scheduler marks the run failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """A quality rule failed; nothing downstream may treat the load as good."""


def season_gate(serving_team_seasons: DataFrame, season: str = "2025-26") -> DataFrame:
    """One row: the number of serving team rows of ``season`` and whether it is positive."""
    n = serving_team_seasons.where(F.col("season") == F.lit(season)).agg(F.count(F.lit(1)).alias("n"))
    return n.select(F.col("n").cast("long").alias("n"), (F.col("n") > 0).alias("passed"))


def enforce(findings: DataFrame, what: str) -> DataFrame:
    """Raise when any finding has passed = false; return the (small) findings otherwise."""
    failed = findings.where(~F.col("passed")).limit(50).collect()
    if failed:
        raise QualityGateError(f"{what} failed: {[r.asDict() for r in failed]}")
    return findings


SEASON_QUALITY_GATE_SQL = """
SELECT count(*) AS n, count(*) > 0 AS passed FROM loaded_team_seasons WHERE season = @season@
"""
