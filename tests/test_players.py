"""Projections and returning production by hand and on the stored profiles."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from courtline import jobs
from courtline.plans.players import player_projection, returning_production
from tests.conftest import data_root
from tests.messages_builder import frame, line, profile, team

TS = "2026-01-01T00:00:00Z"


def calendar(spark):
    return spark.createDataFrame([(f"{y}-{(y + 1) % 100}", y, y + 1) for y in range(2021, 2026)], "season string, start_year int, end_year int")


def test_projection_learns_from_the_past_only(spark):
    lines = {"a": [("2021-22", 10.0), ("2022-23", 12.0), ("2023-24", 9.0)], "b": [("2021-22", 4.0), ("2022-23", 6.0), ("2024-25", 8.0)],
             "c": [("2022-23", 2.0), ("2023-24", None), ("2024-25", 0.0), ("1990-91", 5.0)]}

    def run(**changed):
        messages = [profile(k, "MBB", TS, lines=[line(s, "regular", points_pg=p) for s, p in v] + [line("2021-22", "playoff", points_pg=30.0)])
                    for k, v in (lines | changed).items()]
        return {(r.person_key, r.season): r for r in player_projection(frame(spark, "player_profile", messages * 2), calendar(spark)).collect()}

    got = run()
    assert sorted(got) == sorted((k, s) for k, v in lines.items() for s, p in v if p is not None and s != "1990-91")
    assert [got["a", "2021-22"].projected, got["b", "2021-22"].projected] == [10.0, 4.0]  # nothing to learn from yet
    # (10, 12) and (4, 6) lie on y = x + 2; from 2023-24 on, (12, 9) counts too.
    assert [round(got[k, "2022-23"].projected, 9) for k in "abc"] == [14.0, 8.0, 4.0]
    assert {k: float(r.actual) for k, r in got.items() if r.actual is not None} == {("a", "2021-22"): 12.0, ("a", "2022-23"): 9.0, ("b", "2021-22"): 6.0}
    later = run(a=lines["a"] + [("2024-25", 40.0)], b=lines["b"] + [("2025-26", 50.0)])
    assert all(later[k].projected == r.projected for k, r in got.items() if k[1] < "2024-25")


def test_projection_beats_last_seasons_value(spark):
    folder = os.path.join(data_root(), "sf0.1")
    projected = jobs.player_projection(spark, folder).where("actual is not null")
    ours, same, n = projected.agg(F.avg(F.abs(F.col("projected") - F.col("actual").cast("double"))), F.avg(F.abs(F.col("points_pg") - F.col("actual")).cast("double")),
                                  F.count("*")).first()
    assert n >= 500 and ours < same


def test_returning_production(spark):
    seasons = {"Ash": {"2023-24": "abc", "2024-25": "bcd"}, "Elm": {"2023-24": "e", "2024-25": "a"}, "Oak": {"2022-23": "f", "2024-25": "f"}}
    teams = [team(k, "MBB", s, TS, roster=[(p, "1") for p in people + people[:1]]) for k, v in seasons.items() for s, people in v.items()]
    made = {"a": (100, 40), "b": (50, None), "c": (None, 10)}
    profiles = [profile(p, "MBB", TS, lines=[line("2023-24", "regular", minutes=m, points=q), line("2023-24", "playoff", minutes=999, points=999),
                                             line("2024-25", "regular", minutes=7, points=7)]) for p, (m, q) in made.items()]
    got = {r.team_key: tuple(r)[2:] for r in returning_production(frame(spark, "team_season", teams), frame(spark, "player_profile", profiles), calendar(spark)).collect()}
    assert got == {"Ash": ("2024-25", "2023-24", 3, 2, 150, 50, 50, 10, 50 / 150, 10 / 50), "Elm": ("2024-25", "2023-24", 1, 0, 0, 0, 0, 0, None, None)}
