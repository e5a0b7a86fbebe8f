"""Curation and serving rules on small made-up message tables."""

from __future__ import annotations

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from courtline.plans import curate, serve
from tests.messages_builder import frame, game, line, profile, team

T1, T2, T3 = "2026-01-01T00:00:00+00:00", "2026-01-02T00:00:00+00:00", "2026-01-03T00:00:00+00:00"


@pytest.fixture
def dims(spark):
    return spark.createDataFrame([
        ("Ash", "MBB", "MCC", "East", "Ash Owls"), ("Elm", "MBB", "MCC", None, "Elm Elks"),
        ("Oak", "MBB", "MCC", "West", "Oak Oxen"), ("Fir", "MBB", "LSA", "East", "Fir Foxes")],
        "team_key string, gender string, league string, division string, display_name string")


def test_standings_order_and_league_after_newest(spark, dims):
    msgs = frame(spark, "team_season", [
        team("Ash", "MBB", "2025-26", T1, conf_pct=0.9), team("Ash", "MBB", "2025-26", T2, conf_pct=None),
        team("Oak", "MBB", "2025-26", T1, conf_pct=0.4), team("Elm", "MBB", "2025-26", T1, conf_pct=0.1),
        team("Fir", "MBB", "2025-26", T1, league="MCC"), team("Fir", "MBB", "2025-26", T3, league="LSA")])
    got = [(r.ordinal, r.team_key, r.conf_pct) for r in
           serve.standings(curate.fact_team_season(msgs), dims, "MBB", "2025-26", "MCC").orderBy("ordinal").collect()]
    assert got == [(1, "Ash", None), (2, "Oak", decimal.Decimal("0.400")), (3, "Elm", decimal.Decimal("0.100"))]


def test_team_detail_cases(spark, dims):
    msgs = frame(spark, "team_season", [team("Ash", "MBB", "2024-25", T1)])
    facts = curate.fact_team_season(msgs)
    assert serve.team_detail(dims, facts, "MBB", "Ash", "2025-26").count() == 0
    none = serve.team_detail(dims, facts, "MBB", "Oak", "2025-26").collect()
    assert len(none) == 1 and none[0].conf_wins is None and none[0].display_name == "Oak Oxen"
    assert serve.team_detail(dims, facts, "MBB", "Nope", "2025-26").count() == 0
    assert serve.team_detail(dims, facts, "MBB", "Ash", "2024-25").first().conf_wins == 5


def test_roster_order_dedup_and_cuts(spark):
    msgs = frame(spark, "team_season", [
        team("Ash", "MBB", "2025-26", T1, roster=[("p9", "9"), ("p1", "1")]),
        team("Ash", "MBB", "2025-26", T2, roster=[("p2", "2"), ("p10", "10"), ("p0", None), ("p2", "22"),
                                                  (None, "5")])])
    profiles = frame(spark, "player_profile", [profile("p2", "MBB", T1, name="Two")])
    got = [(r.person_key, r.jersey_number, r.full_name) for r in
           serve.team_roster(curate.fact_roster(msgs), curate.dim_player(profiles), "MBB", "Ash", "2025-26").orderBy("ordinal").collect()]
    assert got == [("p10", "10", None), ("p2", "2", "Two"), ("p0", None, None)]
    stale = {(r.person_key, r.last_seen) for r in curate.stale_roster_entries(msgs).collect()}
    assert stale == {("p9", datetime.datetime(2026, 1, 1)), ("p1", datetime.datetime(2026, 1, 1))}


def test_roster_team_and_leaders(spark, dims):
    msgs = frame(spark, "team_season", [
        team("Oak", "MBB", "2025-26", T2, roster=[("p1", "1")]), team("Ash", "MBB", "2025-26", T2, roster=[("p1", "1")]),
        team("Elm", "MBB", "2025-26", T1, roster=[("p1", "1")])])
    profiles = frame(spark, "player_profile", [
        profile("p1", "MBB", T1, lines=[line("2025-26", "regular", points_pg=12.345, games_played=3),
                                        line("2025-26", "regular", points_pg=99.0),
                                        line("2024-25", "regular", points_pg=20.0), line(None, "regular")])])
    stats = curate.fact_player_season_stats(profiles, msgs)
    got = {(r.season, r.team_key, r.points_pg) for r in stats.collect()}
    assert got == {("2025-26", "Ash", decimal.Decimal("12.35")), ("2024-25", None, decimal.Decimal("20.00"))}
    named = curate.named_stat_lines(profiles, msgs)
    lead = serve.leaders(named, dims, "MBB", "2025-26", "points_pg", "MCC").collect()
    assert [(r.person_key, r.team_key, r.value) for r in lead] == [("p1", "Ash", 12.35)]
    assert serve.leaders(named, dims, "MBB", "2024-25", "points_pg", "MCC").count() == 0
    assert serve.leaders_view(named).where(F.col("team_key").isNull()).count() == 1
    with pytest.raises(ValueError):
        serve.leaders(named, dims, "MBB", "2025-26", "assists_pg", "MCC")
    with pytest.raises(ValueError):
        serve.teams(dims, "mbb", "MCC")


def test_conform_types_rounding_and_misfits(spark):
    profiles = frame(spark, "player_profile", [profile("p1", "MBB", T1, lines=[
        line("a", "regular", fg_pct=0.4445, points_pg=2.675), line("b", "regular", fg_pct=100.0),
        line("c", "regular", fg_pct=1000.0, points_pg=1e9)])])
    nan = curate.player_stats_flat(profiles).withColumn("ft_pct", F.lit(float("nan")))
    got = {r.season: (r.fg_pct, r.points_pg, r.ft_pct) for r in curate.conform_types(nan).collect()}
    assert got == {"a": (decimal.Decimal("0.445"), decimal.Decimal("2.68"), None),
                   "b": (decimal.Decimal("100.000"), None, None), "c": (None, None, None)}


def test_fact_team_season_fails_on_overflowing_pct(spark):
    msgs = frame(spark, "team_season", [team("Ash", "MBB", "2025-26", T1, conf_pct=1000.0)])
    with pytest.raises(Exception):
        curate.fact_team_season(msgs).collect()


def test_fact_game_and_recent_games(spark):
    games = frame(spark, "game", [
        game("g1", T1, date_raw="Fri Nov 7, 2025"), game("g1", T3, date_raw="Sat Nov 8, 2025", winner="Z"),
        game("g2", T1, date_raw="TBA"), game(None, T3), game("g3", T1, gender="WBB"),
        game("g4", T2, date_raw="Nov 9, 2025"), game("g5", T2, date_raw="Mon Nov 10, 2025")])
    facts = {r.game_id: (r.game_date, r.winner_team_key) for r in curate.fact_game(games).collect()}
    assert facts["g1"] == (datetime.date(2025, 11, 8), "Z") and None not in facts and facts["g4"][0] is None
    recent = [r.game_id for r in serve.recent_games(curate.fact_game(games), "MBB", "2025-26", 3).orderBy("ordinal").collect()]
    assert recent == ["g5", "g1", "g2"]


def test_profile_lines_first_wins(spark):
    profiles = frame(spark, "player_profile", [
        profile("p1", "MBB", T1, lines=[line("s", "regular", points=1), line("s", "regular", points=2),
                                        line("s", "playoff", points=3)])])
    got = sorted((r.stat_type, r.points) for r in curate.player_stats_flat(profiles).collect())
    assert got == [("playoff", 3), ("regular", 1)]
