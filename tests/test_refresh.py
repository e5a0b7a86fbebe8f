"""Refresh runs: publish when the audit passes, block before publishing when it fails, gate the season."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from courtline import jobs
from courtline.operators.quality import QualityGateError
from courtline.plans import refresh
from courtline.sources import storage
from courtline.sources.tables import read_table, table_path
from tests.compare import spark_rows
from tests.conftest import data_root
from tests.messages_builder import frame, profile
from tests.test_plans import plan_of


def _inputs(spark, folder):
    names = ("team_season_msgs", "player_profile_msgs", "game_msgs", "league_teams", "season_calendar",
             "loaded_team_seasons")
    return [read_table(spark, folder, n) for n in names]


def test_curate_refresh_publishes_and_is_repeatable(spark):
    folder = os.path.join(data_root(), "odd")
    root = tempfile.mkdtemp(prefix="refresh-")
    first = refresh.curate_refresh(spark, *_inputs(spark, folder), root, "2026-03-01 06:00:00").frame(spark)
    statuses = {(r.step, r.target): r.status for r in first.collect()}
    assert statuses[("snapshot", "fact_game")] == "written" and statuses[("serving_upsert", "team_seasons")] == "merged"
    serving = storage.read_current(spark, root + "/serving/team_seasons")
    assert spark_rows(serving) == spark_rows(jobs.serving_upsert(spark, folder))
    before = {t: spark_rows(storage.read_current(spark, f"{root}/serving/{t}")) for t, _ in refresh.CURATED.values()}
    assert all(before.values())
    again = refresh.curate_refresh(spark, *_inputs(spark, folder), root, "2026-03-02 06:00:00")
    assert {t: spark_rows(storage.read_current(spark, f"{root}/serving/{t}")) for t in before} == before
    assert again.rows


def test_serving_queries_answer_alike_from_published_tables_and_messages(spark):
    folder = os.path.join(data_root(), "odd")
    root = tempfile.mkdtemp(prefix="refresh-")
    refresh.curate_refresh(spark, *_inputs(spark, folder), root, "2026-03-01 06:00:00")
    for query in (jobs.standings, jobs.team_detail, jobs.team_roster, jobs.leaders, jobs.leaderboard_snapshot,
                  jobs.recent_games, jobs.standings_view, jobs.leaders_view, jobs.player_regular_seasons, jobs.player_detail):
        assert spark_rows(query(spark, folder, published=root)) == spark_rows(query(spark, folder)), query.__name__
    scans = [ln for ln in plan_of(jobs.standings(spark, folder, published=root)).splitlines() if "FileScan" in ln]
    assert any("= 2025-26)" in ln[ln.index("PartitionFilters"):ln.index("PushedFilters")] for ln in scans)
    with pytest.raises(FileNotFoundError):
        jobs.recent_games(spark, folder, published=root + "/nowhere")


def test_curate_refresh_blocks_before_publishing(spark):
    folder = os.path.join(data_root(), "odd")
    team, profiles, games, teams, seasons, serving = _inputs(spark, folder)
    # a made-up profile whose newest version has no name
    nameless = frame(spark, "player_profile", [profile("made-up-player", "MBB", "2099-01-01T00:00:00+00:00",
                                                       name=None)]).select(*profiles.columns)
    root = tempfile.mkdtemp(prefix="refresh-")
    with pytest.raises(QualityGateError, match="dim_team_key"):
        refresh.curate_refresh(spark, team, profiles.unionByName(nameless), games, teams.unionByName(teams.limit(1)), seasons, serving,
                               root, "2026-03-01 06:00:00")
    assert not os.path.exists(root + "/snapshots") and not os.path.exists(root + "/serving")
    findings = storage.read_current(spark, root + "/audit_findings").where("rule = 'dim_player_name'")
    assert [r.row_key for r in findings.collect()] == ['{"person_key":"made-up-player","gender":"MBB"}']


def test_rows_that_break_a_rule_are_kept_out_and_all_others_published(spark):
    team, profiles, games, teams, seasons, serving = _inputs(spark, os.path.join(data_root(), "odd"))
    # a made-up profile without a name, a game without a gender, and a team season whose rate doesn't fit its column
    nameless = frame(spark, "player_profile", [profile("made-up-player", "MBB", "2099-01-01T00:00:00+00:00", name=None)]).select(*profiles.columns)
    game = games.where("game_id is not null").limit(1).withColumn("game_id", F.lit("made-up-game")).withColumn("gender", F.lit(None).cast("string"))
    record = F.col("record").withField("overall", F.col("record.overall").withField("pct", F.lit(5000.0)))
    known = teams.select("team_key", "gender").join(seasons.select("season").limit(1))
    rate = (team.where("record.overall is not null").limit(1).drop("team_key", "gender", "season").join(known.limit(1))
            .withColumn("record", record).withColumn("scraped_at", F.lit("2099-01-01").cast("timestamp")).select(*team.columns))
    off = storage.read_current(spark, os.path.dirname(storage.write_version(rate, tempfile.mkdtemp(prefix="rate-"))))
    bad, root = off.first(), tempfile.mkdtemp(prefix="refresh-")
    report = refresh.curate_refresh(spark, team.unionByName(off), profiles.unionByName(nameless), games.unionByName(game), teams, seasons,
                                    serving, root, "2026-03-01 06:00:00")
    kept_out = {target: rows for step, target, rows, status, _ in report.rows if status == "kept out"}
    assert kept_out == {"dim_player_name": 1, "fact_game_gender": 1, "fact_game_required": 1, "fact_team_season_pct": 1}
    want = refresh.curated_tables(team.where(~((F.col("team_key") == bad.team_key) & (F.col("gender") == bad.gender) & (F.col("season") == bad.season))),
                                  profiles, games)
    for name in ("fact_team_season", "dim_player", "fact_game"):
        assert spark_rows(refresh.published_table(spark, root, name)) == spark_rows(want[name]), name
    findings = storage.read_current(spark, root + "/audit_findings").where("rule = 'fact_team_season_pct'").first()
    assert '"pct":5000.0' in findings.row_values


def test_season_gate_fails_the_run(spark):
    folder = os.path.join(data_root(), "sf0.01")
    assert jobs.season_quality_gate(spark, folder).first().passed
    with pytest.raises(QualityGateError):
        jobs.season_quality_gate(spark, folder, season="1999-00")


def test_daily_run_stops_before_publishing_a_season_without_teams(spark, sf0001):
    *tables, teams, seasons, serving = _inputs(spark, sf0001)
    with pytest.raises(QualityGateError, match="1999-00"):
        refresh.check_season([serving, tables[0]], "1999-00")
    refresh.check_season([serving.limit(0), tables[0]], "2025-26")
    root = tempfile.mkdtemp(prefix="daily-")
    with pytest.raises(QualityGateError, match="nothing was published: no team rows for season 1999-00"):
        refresh.daily_refresh(spark, read_table(spark, sf0001, "web_pages").limit(0), table_path(sf0001, "topic_records"), *tables, teams, seasons,
                              serving, jobs.league_codes(spark, sf0001), root, "2026-03-01 06:00:00", season="1999-00")
    assert not os.path.exists(root + "/snapshots") and not os.path.exists(root + "/serving")


def test_daily_run_publishes_all_but_a_profile_without_a_name(spark, sf0001):
    team, profiles, games, teams, seasons, serving = _inputs(spark, sf0001)
    # a made-up profile whose newest version has no name
    nameless = frame(spark, "player_profile", [profile("made-up-player", "MBB", "2099-01-01T00:00:00+00:00", name=None)]).select(*profiles.columns)
    root = tempfile.mkdtemp(prefix="daily-")
    report = refresh.daily_refresh(spark, read_table(spark, sf0001, "web_pages").limit(0), table_path(sf0001, "topic_records"), team,
                                   profiles.unionByName(nameless), games, teams, seasons, serving, jobs.league_codes(spark, sf0001), root,
                                   "2026-03-01 06:00:00").collect()
    assert [r.status for r in report if r.target == "dim_player_name"] == ["kept out"] and report[-1].step == "season_gate"
    served = storage.read_current(spark, root + "/serving/players")
    assert served.count() > 0 and served.where("full_name is null or person_key = 'made-up-player'").isEmpty()


def test_second_daily_run_reads_new_days_only_and_equals_a_full_rebuild(spark, sf0001):
    team, profiles, games, teams, seasons, serving = _inputs(spark, sf0001)
    pages, records = read_table(spark, sf0001, "web_pages"), table_path(sf0001, "topic_records")
    cutoff = games.selectExpr("percentile_approx(unix_date(dt), 0.5) AS d").selectExpr("date_from_unix_date(d)").first()[0]

    def run(root, tables):
        refresh.daily_refresh(spark, pages, records, *tables, teams, seasons, serving, jobs.league_codes(spark, sf0001),
                              root, "2026-03-01 06:00:00", blocking_rules=())
        return {name: spark_rows(refresh.published_table(spark, root, name)) for name in refresh.CURATED}

    grown, rebuilt = tempfile.mkdtemp(prefix="daily-"), tempfile.mkdtemp(prefix="daily-")
    everything = (team, profiles, games)
    early = run(grown, [t.where(F.col("dt") <= cutoff) for t in everything])
    # what the first run has read is gone from the tables, so the second can't read it again
    late = run(grown, [t.where(F.col("dt") > cutoff) for t in everything])
    assert late == run(rebuilt, everything) and late != early
