"""Physical plans: filters reach the scan, the newest-version reduction runs map-side, no stray Python."""

from __future__ import annotations

import os

from courtline import jobs
from tests.conftest import data_root


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")  # print whole lists of filters and columns
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_filters_reach_the_scan(spark):
    folder = os.path.join(data_root(), "sf0.01")
    plan = plan_of(jobs.standings(spark, folder))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "record" in ln][0]
    pushed = scan[scan.index("PushedFilters"):]
    assert "EqualTo(gender,MBB)" in pushed and "EqualTo(season,2025-26)" in pushed
    assert "WindowGroupLimit" in plan


def test_leader_filters_reach_both_scans(spark):
    folder = os.path.join(data_root(), "sf0.01")
    scans = [ln for ln in plan_of(jobs.leaders(spark, folder)).splitlines() if "FileScan parquet" in ln]
    assert any("EqualTo(gender,MBB)" in ln and "season_stats" in ln for ln in scans)
    assert any("EqualTo(gender,MBB)" in ln and "EqualTo(season,2025-26)" in ln and "roster" in ln for ln in scans)


def test_non_key_filters_stay_after_newest_version(spark):
    folder = os.path.join(data_root(), "sf0.01")
    plan = plan_of(jobs.recent_games(spark, folder))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "EqualTo(gender" not in scan and "EqualTo(season" not in scan


def test_scan_reads_only_needed_columns(spark):
    folder = os.path.join(data_root(), "sf0.01")
    plan = plan_of(jobs.fact_roster(spark, folder))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "schedule" not in scan and "season_stats" not in scan


def test_one_python_stage_for_page_jobs(spark):
    folder = os.path.join(data_root(), "sf0.01")
    for name in ("team_schedule", "player_stat_lines", "league_games", "player_profile_docs"):
        plan = plan_of(getattr(jobs, name)(spark, folder))
        assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan, name
