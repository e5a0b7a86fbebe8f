"""Changes, games without an id and forecasts, by hand and against plain loops. All games are made up."""

from __future__ import annotations

import random
from datetime import date, timedelta

from courtline.plans.curate import fact_game
from courtline.plans.scrapes import game_changes, game_forecast, games_without_id, with_games_without_id
from tests.messages_builder import frame
from tests.test_games import directory, result


def test_changes_follow_from_one_version_to_the_next(spark):
    rows = [
        result("g", "TBA", "Ash", None, "Elm", None, "2026-01-01T10:00:00Z"),
        result("g", "Fri Nov 7, 2025", "Ash", None, "Elm", None, "2026-01-03T10:00:00Z"),
        result("g", "Fri Nov 7, 2025", "Ash", 9, "Elm", 7, "2026-01-03T11:00:00Z"),
        result("g", "Fri Nov 7, 2025", "Ash", 8, "Elm", 7, "2026-01-03T11:00:00Z"),  # ties; the greater version counts
        result("g", "Fri Nov 7, 2025", "Ash", 9, "Elm", 7, "2026-02-01T11:00:00Z"),
        result("h", "", "Ash", 1, "Elm", 2, "2026-01-01T10:00:00Z"),
        result("h", None, "Ash", 1, "Elm", 2, "2026-01-01T11:00:00Z"),
        result(None, "TBA", "Ash", 1, "Elm", 2), result(None, "TBA", "Ash", 3, "Elm", 2, "2026-02-01T00:00:00Z"),
    ]
    got = sorted((r.game_id, r.changed_at.day, r.field, r.old_value, r.new_value) for r in game_changes(frame(spark, "game", rows * 2)).collect())
    assert got == [("g", 3, "date_raw", "TBA", "Fri Nov 7, 2025"), ("g", 3, "loser_score", None, "7"), ("g", 3, "winner_score", None, "9")]


def test_games_without_id_join_the_curated_games(spark):
    teams = directory(spark, ("Ash", "MBB", "Ash Owls"), ("Elm", "MBB", "Elm Foxes"))
    rows = [
        result(None, "Nov 7, 2025", "Ash Owls", 70, "Elm", 60), result(None, "11/07/2025", "Elm Foxes", 61, "Ash", 70, "2026-01-02T00:00:00Z"),
        result("g1", "Fri Nov 7, 2025", "Ash", 70, "Elm", 61),
        result(None, "TBA", "Ash", 1, "Elm", 2),                         # the same teams have a dated game
        result(None, "TBA", "Ash", 1, "Visitors", 2), result("g2", "TBA", "Ash", 1, "Visitors", 2),
        result(None, "Nov 9, 2025", "Ash", 1, "Ash Owls", 2), result(None, "Nov 9, 2025", "Ash", 1, "", 2), result(None, "Nov 9, 2025", None, 1, "Elm", 2),
    ]
    msgs = frame(spark, "game", rows)
    found = games_without_id(msgs, teams)
    got = sorted((str(r.game_date), r.team_a, r.team_b, r.score_a, r.score_b, r.game_id) for r in found.collect())
    assert got == [("2025-11-07", "Ash", "Elm", 70, 61, "g1"), ("None", "Ash", "Visitors", 1, 2, None)]
    curated = [with_games_without_id(fact_game(msgs), found).collect() for _ in range(2)]
    assert sorted(r.game_id for r in curated[0]) == sorted(r.game_id for r in curated[1]) and len(curated[0]) == 3
    made = next(r for r in curated[0] if r.game_id.startswith("made-"))
    assert (made.winner_team_key, made.winner_score, made.loser_team_key, made.loser_score) == ("Visitors", 2, "Ash", 1)


def test_forecasts_learn_from_earlier_days_only(spark):
    chance = random.Random(4)
    keys = [f"T{i}" for i in range(8)]
    teams = directory(spark, *[(k, "MBB", f"Team {k}") for k in keys])
    rows = []
    for n in range(400):
        day = (date(2025, 1, 1) + timedelta(days=n // 4)).strftime("%b %d, %Y")
        home, away = chance.sample(range(8), 2)
        margin = round(chance.gauss(4 * (home - away) + 3, 8)) or 1
        rows.append(result(f"g{n}", "Fri " + day, keys[home], None, keys[away], None, "2024-01-01T00:00:00Z"))
        if n < 396:
            first, second = (home, away) if margin > 0 else (away, home)
            rows.append(result(f"g{n}", "Fri " + day, f"Team {keys[first]}", 60 + abs(margin), keys[second], 60))
    rows += [result("same", "Fri Jan 1, 2025", "T1", None, "Team T1", None), result("undated", "TBA", "T1", None, "T2", None)]
    before = {r.game_id: r for r in game_forecast(frame(spark, "game", rows), teams).collect()}
    assert len(before) == 400 and all(0 < r.home_win_chance < 1 for r in before.values())
    assert [before[f"g{n}"].home_won for n in range(396, 400)] == [None] * 4 and before["g0"].home_win_chance == 0.5
    known = [r for r in before.values() if r.home_won is not None]
    assert sum((r.home_win_chance - r.home_won) ** 2 for r in known) / len(known) < 0.2
    turned = {f"g{n}" for n in range(200, 400)}
    later = [r | {"winner_score": r["loser_score"], "loser_score": r["winner_score"]} if r["game_id"] in turned else r for r in rows]
    after = {r.game_id: r for r in game_forecast(frame(spark, "game", later), teams).collect()}
    assert all(before[f"g{n}"].home_win_chance == after[f"g{n}"].home_win_chance for n in range(204))
    assert any(before[f"g{n}"].home_win_chance != after[f"g{n}"].home_win_chance for n in range(204, 400))
