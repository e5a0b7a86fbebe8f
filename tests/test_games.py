"""Game logs by hand, and ratings against a dense least-squares solution."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from courtline.plans.games import team_game_log, team_ratings
from tests.messages_builder import frame

DIRECTORY = "team_key string, gender string, league string, division string, display_name string"


def directory(spark, *teams):
    return spark.createDataFrame([(key, gender, "MCC", "East", name) for key, gender, name in teams], DIRECTORY)


def result(game_id, date, winner, winner_score, loser, loser_score, ts="2026-01-01T00:00:00Z", season="2025-26"):
    return {"schema": "game", "schema_version": 1, "game_id": game_id, "scraped_at": ts, "gender": "MBB", "season": season, "date_raw": date,
            "winner_display": winner, "winner_score": winner_score, "loser_display": loser, "loser_score": loser_score}


def test_names_records_and_streaks(spark):
    teams = directory(spark, ("Ash", "MBB", "Ash Owls"), ("Elm", "MBB", "Elm Foxes"), ("Oak", "MBB", "Twins"), ("Fir", "MBB", "Twins"), ("Ash", "WBB", "Ash Hens"))
    games = [
        result("g1", "Fri Nov 7, 2025", "Ash", 70, "Elm Foxes", 60),
        result("g2", "Sat Nov 8, 2025", "Elm", 50, "Ash Owls", 55),     # the higher score stands second
        result("g3", "TBA", "Elm", 80, "Ash", 70),                      # undated games come last
        result("g4", "Sun Nov 9, 2025", "Twins", 80, "Ash", 70),        # fits two teams
        result("g5", "Mon Nov 10, 2025", "Ash", 70, "Ash Owls", 60),    # one team on both sides
        result("g6", "Mon Nov 10, 2025", "Ash", None, "Elm", None),     # not played yet
        result("g7", "Mon Nov 10, 2025", "Ash Hens", 70, "Elsewhere", 60),
        result("g8", "Tue Nov 11, 2025", "Elm", 60, "Ash", 60),
        result("g8", "Tue Nov 11, 2025", "Elm", 61, "Ash", 60),         # ties with the version above; the greater score counts
        result(None, "Tue Nov 11, 2025", "Elm", 61, "Ash", 60),
    ]
    log = team_game_log(frame(spark, "game", games * 2), teams).collect()
    got = {(r.team_key, r.game_id): (r.opponent, r.opponent_key, r.points_for, r.points_against, r.won, r.wins, r.losses, r.streak) for r in log}
    assert len(log) == len(got)
    assert got == {
        ("Ash", "g1"): ("Elm Foxes", "Elm", 70, 60, True, 1, 0, 1), ("Ash", "g2"): ("Elm", "Elm", 55, 50, True, 2, 0, 2),
        ("Ash", "g4"): ("Twins", None, 70, 80, False, 2, 1, -1), ("Ash", "g8"): ("Elm", "Elm", 60, 61, False, 2, 2, -2),
        ("Ash", "g3"): ("Elm", "Elm", 70, 80, False, 2, 3, -3),
        ("Elm", "g1"): ("Ash", "Ash", 60, 70, False, 0, 1, -1), ("Elm", "g2"): ("Ash Owls", "Ash", 50, 55, False, 0, 2, -2),
        ("Elm", "g8"): ("Ash", "Ash", 61, 60, True, 1, 2, 1), ("Elm", "g3"): ("Ash", "Ash", 80, 70, True, 2, 2, 2),
    }


def test_ratings_equal_a_dense_solution(spark):
    draw = random.Random(4)
    keys = [f"T{i:02d}" for i in range(30)]
    games, played = [], defaultdict(list)
    for i in range(160):
        season, island = draw.choice(["2024-25", "2025-26"]), draw.choice([keys[:12], keys[12:14], keys[14:]])
        one, other = draw.sample(island, 2)
        a, b = draw.randint(40, 90), draw.randint(40, 90)
        games.append(result(f"g{i}", "TBA", one, a, other, b, season=season))
        if a != b:
            played[season].append((one, other, a - b))
    # A long chain of teams that each met only their neighbours.
    chain = [f"C{i:03d}" for i in range(200)]
    for i, (one, other) in enumerate(zip(chain, chain[1:])):
        games.append(result(f"c{i}", "TBA", one, 50 + i % 7, other, 40, season="2023-24"))
        played["2023-24"].append((one, other, 10 + i % 7))
    got = {(r.season, r.team_key): r for r in team_ratings(frame(spark, "game", games), directory(spark, *[(k, "MBB", k + " x") for k in keys + chain])).collect()}
    seen = 0
    for season, results in played.items():
        teams = sorted({t for one, other, _ in results for t in (one, other)})
        matrix, group = np.zeros((len(results), len(teams))), {t: {t} for t in teams}
        for row, (one, other, _) in enumerate(results):
            matrix[row, teams.index(one)], matrix[row, teams.index(other)] = 1, -1
            merged = group[one] | group[other]
            for t in merged:
                group[t] = merged
        rating = dict(zip(teams, np.linalg.lstsq(matrix, [m for *_, m in results], rcond=None)[0]))
        for t in teams:
            middle = sum(rating[x] for x in group[t]) / len(group[t])
            r = got[season, t]
            assert abs(r.rating - (100 + rating[t] - middle)) < 1e-6 * max(1, abs(r.rating))
            assert (r.group_key, r.games) == (min(group[t]), sum(t in (one, other) for one, other, _ in results))
            seen += 1
    assert seen == len(got)
