"""Small message tables for tests, built from JSON text with the message schemas.

Every team, player and game in these tables is made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from courtline.schemas import TOPIC_DDL


def frame(spark, topic: str, messages: list[dict], dt: str = "2026-02-01"):
    """A landed message table of ``topic`` from dicts (missing fields are NULL)."""
    df = spark.createDataFrame([(json.dumps(m),) for m in messages], "v string")
    parsed = df.select(F.from_json("v", TOPIC_DDL[topic]).alias("m")).select("m.*")
    return parsed.withColumn("dt", F.lit(dt).cast("date"))


def block(wins=None, losses=None, pct=None, pf=None, pa=None):
    return {"wins": wins, "losses": losses, "pct": pct, "points_for": pf, "points_against": pa, "ppg_raw": None}


def team(key, gender, season, ts, league="MCC", roster=(), conf_pct=0.5, division="East", coach="C"):
    return {"schema": "team_season", "schema_version": 1, "team_key": key, "gender": gender, "season": season,
            "scraped_at": ts, "league": league, "division": division, "head_coach": coach,
            "record": {"conference": block(5, 5, conf_pct, 1, 2), "national": None, "overall": block(9, 9, 0.5)},
            "roster": [{"person_key": p, "jersey_number": j, "full_name": None} for p, j in roster],
            "schedule": [], "season_stats_overall": [], "season_stats_league": []}


def line(season, stat_type, **stats):
    return {"season": season, "stat_type": stat_type, **stats}


def profile(key, gender, ts, name="Pat Doe", lines=()):
    return {"schema": "player_profile", "schema_version": 1, "person_key": key, "gender": gender, "scraped_at": ts,
            "full_name": name, "bio": None, "career": [], "season_stats": list(lines)}


def game(gid, ts, gender="MBB", season="2025-26", date_raw="Fri Nov 7, 2025", winner="A", wscore=1):
    return {"schema": "game", "schema_version": 1, "game_id": gid, "scraped_at": ts, "gender": gender,
            "season": season, "date_raw": date_raw, "winner_display": winner, "winner_score": wscore,
            "loser_display": "B", "loser_score": 0}
