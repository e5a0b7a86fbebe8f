"""Pages that should be held and players without a link, by hand and against plain loops. All rows are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from courtline.plans import coverage
from tests.messages_builder import frame, profile, team

BASE = "https://stats.example"
PAGES = "source_url string, html string, scraped_at timestamp"


def test_last_good_fetch_and_failures_since(spark):
    rng = random.Random(5)
    start = datetime(2026, 1, 1)
    rows = [(f"u{rng.randrange(12)}", rng.choice(["", "", "", "<p>", None] if i % 2 else ["", "x"]), start + timedelta(hours=rng.randrange(120)))
            for i in range(150)]
    rows += [("never", "", start), ("never", "", start + timedelta(days=3)), ("undated", "", None), ("tie", "", start), ("tie", "x", start)]
    want = {}
    for url in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == url]
        good = max((t for _, html, t in mine if html != ""), default=None)
        want[url] = good, sum(html == "" and (good is None or t > good) for _, html, t in mine)
    got = {r.url: (r.last_good, r.failed_since) for r in coverage.fetches_by_page(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == want


def test_every_wanted_page_has_one_row(spark):
    teams = spark.createDataFrame([("ash", "MBB", "A"), ("ash", "MBB", "A"), ("elm", "WBB", "B"), ("oak", "other", "B"), (None, "MBB", None)],
                                  "team_key string, gender string, league string")
    calendar = spark.createDataFrame([("2024-25",), ("2025-26",), ("2025-26",), (None,)], "season string")
    msgs = frame(spark, "team_season", [team("ash", "MBB", s, "2026-01-01T00:00:00Z", roster=[("p1", "1"), (None, "2"), ("", "3")]) for s in ("2024-25", "2025-26")])
    url = f"{BASE}/teamseason.php?Gender=MBB&Season=2025-26&Team=ash"
    pages = spark.createDataFrame([(url, "x", datetime(2026, 1, 1)), (url, "", datetime(2026, 1, 2)), (url + " ", "", datetime(2026, 1, 2)), (None, "", None)], PAGES)
    rows = coverage.crawl_coverage(pages, teams, calendar, msgs, BASE).collect()
    assert len({r.url for r in rows}) == len(rows)
    # two leagues, genders and seasons; two teams in two seasons; one linked player
    assert sorted(r.kind for r in rows) == ["game"] * 8 + ["player_profile"] + ["team_season"] * 4
    assert [(r.url, r.last_good, r.failed_since) for r in rows if r.last_good or r.failed_since] == [(url, datetime(2026, 1, 1), 1)]
    empty = coverage.crawl_coverage(pages.limit(0), teams.limit(0), calendar.limit(0), msgs.limit(0), BASE)
    assert empty.collect() == []


def _team(key, season, ts, *entries, gender="MBB"):
    return team(key, gender, season, ts) | {"roster": [{"person_key": p, "full_name": n, "jersey_number": str(i)} for i, (p, n) in enumerate(entries)]}


def test_players_without_link_are_found(spark):
    old, new = "2025-01-01T00:00:00Z", "2026-01-01T00:00:00Z"
    msgs = frame(spark, "team_season", [
        _team("ash", "2024-25", old, ("p1", "Jo Reed"), ("p2", "Al Moss"), ("p3", "Al Moss"), ("p6", "Kit Dale"), ("", "Lee Ash")),
        _team("ash", "2025-26", old, (None, "Gone Later")),
        _team("ash", "2025-26", new, (None, "Jo Reed"), (None, "Jo Reed"), (None, "Al Moss"), (None, "jo reed"), (None, "Bo Finch"), ("p6", "K. Dale"),
              (None, "Kit Dale"), (None, "Lee Ash"), (None, "  "), (None, ""), (None, None), (None, "J. Reed")),
        _team("ash", "2023-24", old, ("p1", "J. Reed")),
        _team("elm", "2025-26", new, (None, "Jo Reed")), _team("ash", "2025-26", new, (None, "Jo Reed"), gender="WBB"),
    ] * 2)
    profiles = frame(spark, "player_profile", [
        profile("p5", "MBB", old, "Bo Finch") | {"career": [{"team_key": "ash"}, {"team_key": "ash"}, {"team_key": None}]},
        profile("p5", "MBB", new, "Robert Finch"), profile("p9", "MBB", old, "Jo Reed") | {"career": [{"team_key": "oak"}]},
    ])
    links = coverage.roster_links(msgs, profiles)
    got = {(r.team_key, r.gender, r.full_name): (r.candidates, r.person_key) for r in links.collect()}
    assert got == {
        ("ash", "MBB", "Jo Reed"): (1, "p1"), ("ash", "MBB", "J. Reed"): (1, "p1"), ("ash", "MBB", "Al Moss"): (2, None),
        ("ash", "MBB", "jo reed"): (0, None), ("ash", "MBB", "Bo Finch"): (1, "p5"), ("ash", "MBB", "Kit Dale"): (0, None),
        ("ash", "MBB", "Lee Ash"): (0, None), ("elm", "MBB", "Jo Reed"): (0, None), ("ash", "WBB", "Jo Reed"): (0, None)}
    roster = coverage.with_found_players(msgs, links).where("team_key = 'ash' and season = '2025-26'").collect()
    assert sorted((r.person_key, r.jersey_number) for r in roster) == [("p1", "0"), ("p5", "4"), ("p6", "5")]
