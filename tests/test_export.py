"""Dashboard pages hold exactly what the serving queries return."""

from __future__ import annotations

import json

from courtline import jobs
from courtline.plans.export import GENDERS, LEADER_TABS


def shown(df, drop=("ordinal",)):
    """Rows as a page shows them: plain JSON values."""
    return [{k: v for k, v in json.loads(r).items() if k not in drop} for r in df.toJSON().collect()]


def without_nulls(rows):
    return [{k: v for k, v in r.items() if v is not None and k != "ordinal"} for r in rows]


def test_pages_match_the_serving_queries(spark, sf0001):
    pages = {tuple(r)[:6]: r for r in jobs.dashboard_export(spark, sf0001).collect()}
    seasons = [r.season for r in jobs.seasons(spark, sf0001).collect()]
    count = {page: sum(k[0] == page for k in pages) for page in ("standings", "leaders", "teams", "games", "team", "player")}
    assert (count["standings"], count["leaders"], count["teams"], count["games"]) == (80, 80 * len(LEADER_TABS), 8, 20)
    assert count["player"] == jobs.dim_player(spark, sf0001).count()

    def check(key, df):
        page = pages[key]
        items = json.loads(page.body)
        items = items["items"] if isinstance(items, dict) else items
        want = without_nulls(shown(df.orderBy("ordinal")))
        assert (page.item_count, without_nulls(items)) == (len(want), want), key

    full = max((k for k in pages if k[0] == "standings"), key=lambda k: pages[k].item_count)
    _, gender, season, league, *_ = full
    assert gender in GENDERS and season in seasons
    check(full, jobs.standings(spark, sf0001, gender, season, league))
    busy = max((k for k in pages if k[0] == "leaders" and k[4] == "fg_pct"), key=lambda k: pages[k].item_count)
    check(busy, jobs.leaders(spark, sf0001, busy[1], busy[2], "fg_pct", busy[3], n=25))
    check(("teams", gender, "", league, "", ""), jobs.teams(spark, sf0001, gender, league))
    check(("games", gender, season, "", "", ""), jobs.recent_games(spark, sf0001, gender, season))
    team = max((k for k in pages if k[0] == "team"), key=lambda k: pages[k].item_count)
    check(team, jobs.team_roster(spark, sf0001, team[1], team[5], team[2]))
    detail = shown(jobs.team_detail(spark, sf0001, team[1], team[5], team[2]))
    assert without_nulls([json.loads(pages[team].body)["team"]]) == detail
    player = max((k for k in pages if k[0] == "player"), key=lambda k: pages[k].item_count)
    check(player, jobs.player_regular_seasons(spark, sf0001, player[1], player[5]))
