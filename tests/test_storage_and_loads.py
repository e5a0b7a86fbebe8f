"""Versioned tables and serving loads: atomic replacement, safe self-replacement, idempotent reruns."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from courtline.operators.merge import DuplicateKeyError
from courtline.plans import curate, load
from courtline.sources import storage
from courtline.sources.tables import read_table
from tests.compare import spark_rows
from tests.conftest import data_root


def test_failed_write_leaves_previous_version_live(spark):
    root = tempfile.mkdtemp(prefix="table-")
    storage.write_version(spark.createDataFrame([(1,)], "x int"), root)
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        storage.write_version(bad, root)
    assert [r.x for r in storage.read_current(spark, root).collect()] == [1]


def test_a_job_may_replace_the_table_it_reads(spark):
    root = tempfile.mkdtemp(prefix="table-")
    storage.write_version(spark.createDataFrame([(1,), (2,)], "x int"), root)
    storage.write_version(storage.read_current(spark, root).withColumn("x", F.col("x") * 10), root)
    assert sorted(r.x for r in storage.read_current(spark, root).collect()) == [10, 20]
    assert len(storage.committed_versions(spark, root)) == 2


def test_serving_upsert_twice_equals_once_and_rejects_duplicates(spark):
    folder = os.path.join(data_root(), "sf0.01")
    target = read_table(spark, folder, "loaded_team_seasons")
    source = curate.fact_team_season(read_table(spark, folder, "team_season_msgs"))
    root = tempfile.mkdtemp(prefix="serving-") + "/team_seasons"
    ts = "2026-03-01 06:00:00"
    once = spark_rows(load.serving_upsert(spark, target, source, root, ts))
    twice = spark_rows(load.serving_upsert(spark, storage.read_current(spark, root), source, root, ts))
    assert once == twice
    assert not os.listdir(root + "_stage")
    with pytest.raises(DuplicateKeyError):
        load.serving_upsert(spark, target, source.unionByName(source.limit(1)), root, ts)
    assert spark_rows(storage.read_current(spark, root)) == once


def test_seeding_is_repeatable_and_upserts_changes(spark):
    folder = os.path.join(data_root(), "sf0.01")
    teams = read_table(spark, folder, "league_teams")
    seasons = read_table(spark, folder, "season_calendar")
    root = tempfile.mkdtemp(prefix="dims-")
    first = spark_rows(load.seed_dimensions(spark, teams, seasons, root))
    assert spark_rows(load.seed_dimensions(spark, teams, seasons, root)) == first
    renamed = teams.withColumn("display_name", F.concat(F.col("display_name"), F.lit(" (new)")))
    changed_seasons = seasons.withColumn("start_year", F.lit(1900))
    after = load.seed_dimensions(spark, renamed, changed_seasons, root)
    assert after.where(~F.col("display_name").endswith(" (new)")).count() == 0
    dim_season = storage.read_current(spark, root + "/dim_season")
    assert dim_season.where(F.col("start_year") == 1900).count() == 0


def test_snapshot_partitions_and_rewrite(spark):
    folder = os.path.join(data_root(), "sf0.01")
    games = curate.fact_game(read_table(spark, folder, "game_msgs"))
    root = tempfile.mkdtemp(prefix="snapshot-")
    a = spark_rows(load.snapshot_write(games, root))
    b = spark_rows(load.snapshot_write(games, root))
    assert a == b == spark_rows(games)
    live = storage.current_version(spark, root)
    seasons = [d for d in os.listdir(live) if d.startswith("season=")]
    assert seasons and all(os.listdir(os.path.join(live, s))[0].startswith("gender=") for s in seasons)


def test_incremental_equals_full_rebuild(spark):
    folder = os.path.join(data_root(), "odd")
    msgs = read_table(spark, folder, "team_season_msgs")
    root = tempfile.mkdtemp(prefix="state-")
    cutoff = datetime.date(2024, 1, 1)
    load.incremental_team_seasons(msgs, root, until=cutoff)
    inc = load.incremental_team_seasons(msgs, root, since=cutoff)
    assert spark_rows(inc) == spark_rows(curate.fact_team_season(msgs))
