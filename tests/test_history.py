"""Serving history, log compaction and the fill report against plain replays."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from courtline.plans import curate, history
from courtline.session import scratch_path
from tests.messages_builder import frame, game, profile, team

DAYS = [f"2026-02-{d:02d}" for d in range(1, 7)]


def landed(spark, seed=3):
    """Team messages over several landing days, some of them late or repeated."""
    draw, parts = random.Random(seed), []
    for day in DAYS:
        rows = [team(draw.choice(["Ash", "Elm", "Oak"]), "MBB", "2025-26", f"2026-{draw.choice(['01', '02'])}-{draw.randint(1, 28):02d}T00:00:00Z",
                     league=draw.choice(["MCC", None]), conf_pct=draw.choice([0.25, 0.5, None]), coach=draw.choice(["C", "D", None])) for _ in range(3)]
        parts.append(frame(spark, "team_season", rows + rows[:1], dt=day))
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table


def test_history_equals_a_day_by_day_replay(spark):
    messages = landed(spark).cache()
    before = curate.fact_team_season(messages).where("team_key = 'Ash'").withColumn("head_coach", F.lit("Before"))
    loaded = before.withColumn("scraped_at", F.lit(None).cast("timestamp"))
    got = {(r.team_key, str(r.refresh_dt)): tuple(r)[4:] for r in history.serving_history(messages, loaded).collect()}
    served = {r.team_key: tuple(r)[3:-1] for r in loaded.collect()}
    want = {}
    for day in DAYS:
        up_to = {r.team_key: tuple(r)[3:] for r in curate.fact_team_season(messages.where(F.col("dt") <= day)).collect()}
        for r in messages.where(F.col("dt") == day).select("team_key").distinct().collect():
            new, old = up_to[r.team_key], served.get(r.team_key)
            lost = sum(o is not None and o != n for o, n in zip(old or [], new))
            want[r.team_key, day] = (old is None, lost, *new, *(old or [None] * len(new)))
            served[r.team_key] = new
    assert got == want


def test_compaction_keeps_every_message_once(spark):
    games = [game("g1", "2026-01-01T00:00:00Z"), game("g1", "2026-01-02T00:00:00Z"), game(None, "2026-01-01T00:00:00Z")]
    log = frame(spark, "game", games * 3).unionByName(frame(spark, "game", games[:1], dt="2026-02-02"))
    # The same list in another order is another message.
    rosters = [team("Ash", "MBB", "2025-26", "2026-01-01T00:00:00Z", roster=r) for r in ([("a", "1"), ("b", "2")], [("b", "2"), ("a", "1")])]
    logs = {"game": log, "team_season": frame(spark, "team_season", rosters * 2)}
    root = scratch_path(spark, "compacted")
    counts = {(r.topic, str(r["dt"])): (r.rows_before, r.rows_after) for r in history.log_compaction(logs, root).collect()}
    assert counts == {("game", "2026-02-01"): (9, 3), ("game", "2026-02-02"): (1, 1), ("team_season", "2026-02-01"): (4, 2)}
    compact = {topic: history.read_compacted(messages, topic, root) for topic, messages in logs.items()}
    for topic, messages in logs.items():
        assert compact[topic].exceptAll(messages.distinct()).isEmpty() and messages.distinct().exceptAll(compact[topic]).isEmpty()
    again = history.log_compaction(compact, scratch_path(spark, "compacted")).collect()
    assert all(r.rows_before == r.rows_after for r in again)
    # A day over the file size gets more files, and nothing is lost.
    large = frame(spark, "game", [game(f"g{i}", "2026-01-01T00:00:00Z") for i in range(50)])
    assert history.compact_topic(large, "game", scratch_path(spark, "compacted"), rows_per_file=10).first().rows_after == 50


def test_fill_report(spark):
    people = [profile("a", "MBB", "2026-01-01T23:59:00Z", name="  "), profile("b", "MBB", "2026-01-01T01:00:00Z") | {"bio": {"hometown": None}},
              profile("b", "MBB", "2026-01-05T01:00:00Z", name=None, lines=[{"season": None}]) | {"bio": {"hometown": ""}}]
    rows = history.topic_fill(frame(spark, "player_profile", people), "player_profile").collect()
    day = {datetime.date(2026, 1, 1): 1, datetime.date(2026, 1, 5): 5}
    got = {(day[r.day], r.field): (r.messages, r.filled, r.share, r.previous_share) for r in rows}
    assert got == {
        (1, "person_key"): (2, 2, 1.0, None), (5, "person_key"): (1, 1, 1.0, 1.0), (1, "gender"): (2, 2, 1.0, None), (5, "gender"): (1, 1, 1.0, 1.0),
        (1, "full_name"): (2, 1, 0.5, None), (5, "full_name"): (1, 0, 0.0, 0.5), (1, "bio"): (2, 0, 0.0, None), (5, "bio"): (1, 1, 1.0, 0.0),
        (1, "career"): (2, 0, 0.0, None), (5, "career"): (1, 0, 0.0, 0.0), (1, "season_stats"): (2, 0, 0.0, None), (5, "season_stats"): (1, 1, 1.0, 0.0)}
