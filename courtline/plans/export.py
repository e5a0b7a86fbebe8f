"""The data of every dashboard page, built in one run from published tables.

A page request then reads one stored row instead of the message log. Each kind of page is built for
all leagues, seasons, teams or players at once, so the number of jobs doesn't follow the number of pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.ranking import top_n_per_group
from courtline.plans import curate, serve
from courtline.schemas import GENDERS
from courtline.sources import storage

PAGE_KEYS = ("page", "gender", "season", "league", "stat", "entity")
LEADER_TABS = ("points_pg", "rebounds_pg", "assists", "fg_pct", "three_pct", "steals", "blocks")
LEADERS_SHOWN, GAMES_SHOWN = 25, 200


def publish(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each table as the live version of its serving table and read it back."""
    published = {}
    for name, table in tables.items():
        path = storage.write_version(table, f"{root.rstrip('/')}/serving/{name}")
        published[name] = table.sparkSession.read.schema(table.schema).parquet(path)
    return published


def _json(column: Column) -> Column:
    return F.to_json(column, {"ignoreNullFields": "false"})


def _items(rows: DataFrame, groups: Sequence[str], order: Sequence[Column], fields: Sequence[str], most: int | None = None) -> DataFrame:
    """The rows of each page as a list in ``order``, numbered from 1."""
    if most is None:
        numbered = rows.withColumn("ordinal", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("int"))
    else:
        numbered = top_n_per_group(rows, groups, order, most, "ordinal")
    return numbered.groupBy(*groups).agg(F.sort_array(F.collect_list(F.struct("ordinal", *fields))).alias("items"))


def _pages(page: str, wanted: DataFrame, items: DataFrame, groups: Sequence[str], about: str | None = None) -> DataFrame:
    """One row for each wanted page, with or without items; ``about`` names a column to put beside them."""
    full = wanted.join(items, list(groups), "left").withColumn("items", F.coalesce("items", F.array().cast(items.schema["items"].dataType)))
    body = _json(F.col("items")) if about is None else _json(F.struct(F.col(about), F.col("items")))
    keys = [F.lit(page).alias("page"), *[F.col(k) if k in full.columns else F.lit("").alias(k) for k in PAGE_KEYS[1:]]]
    return full.select(*keys, F.size("items").alias("item_count"), body.alias("body"))


def dashboard_pages(t: dict[str, DataFrame]) -> DataFrame:
    """All pages from the published tables: standings, leaders, teams, games, team and player pages.

    ``body`` is JSON: the list of rows a page shows, in order; for a team or player page an object
    with the team's or player's own row and the ``items``.
    """
    directory = t["league_teams"]
    leagues = [r["league"] for r in directory.select("league").distinct().orderBy("league").collect()]  # a handful
    genders = F.explode(F.array(*map(F.lit, GENDERS))).alias("gender")
    seasons = t["season_calendar"].select("season").distinct().select("season", genders)
    by_league = seasons.select("*", F.explode(F.array(*map(F.lit, leagues)).cast("array<string>")).alias("league"))
    by_stat = by_league.select("*", F.explode(F.array(*map(F.lit, LEADER_TABS))).alias("stat"))
    named = directory.select("team_key", "gender", "display_name", "division")

    table = t["fact_team_season"].drop("division").join(named, ["team_key", "gender"])
    standings = _items(table, ["league", "gender", "season"], [F.col("division").asc_nulls_last(), F.coalesce("conf_pct", F.lit(0)).desc(), F.col("team_key").asc()],
                       serve.STANDINGS_COLUMNS[1:])

    lines = serve.regular(serve.with_names(t["fact_player_season_stats"], t["dim_player"])).join(directory.select("team_key", "gender", "league"), ["team_key", "gender"])
    values = F.explode(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value")) for s in LEADER_TABS])).alias("v")
    ranked = lines.select("league", "gender", "season", "full_name", "person_key", "team_key", "games_played", "points_pg", "rebounds_pg", values).select("*", "v.*")
    leaders = _items(ranked.where("value is not null"), ["league", "gender", "season", "stat"], serve.leader_order(),
                     ["full_name", "person_key", "team_key", "value", "games_played", "points_pg", "rebounds_pg"], LEADERS_SHOWN)

    teams = _items(directory, ["league", "gender"],
                   [F.col("division").asc_nulls_last(), F.col("display_name").asc_nulls_last(), F.col("team_key").asc_nulls_last()],
                   ["team_key", "gender", "league", "division", "display_name"])

    games = _items(t["fact_game"], ["gender", "season"], [F.col("game_date").desc_nulls_last(), F.col("game_id").asc()],
                   ["game_id", "game_date", "location", "winner_team_key", "winner_score", "loser_team_key", "loser_score", "comment"], GAMES_SHOWN)

    facts = ("head_coach", "conf_wins", "conf_losses", "conf_pct", "overall_wins", "overall_losses", "overall_pct")
    curated = t["fact_team_season"].select("team_key", "gender", "season", *facts, F.lit(True).alias("has_season"))
    known = curated.select("team_key", "gender", F.lit(True).alias("has_any")).distinct()
    shown = (directory.where(F.col("gender").isin(*GENDERS)).join(seasons, "gender").join(curated, ["team_key", "gender", "season"], "left")
             .join(known, ["team_key", "gender"], "left").where("has_season or has_any is null"))
    detail = F.struct("team_key", "gender", "league", "division", "display_name", *facts).alias("team")
    rosters = t["fact_roster"].join(t["dim_player"].select("person_key", "gender", "full_name"), ["person_key", "gender"], "left").withColumnRenamed("team_key", "entity")
    roster = _items(rosters, ["entity", "gender", "season"], [F.col("jersey_number").asc_nulls_last(), F.col("person_key").asc()],
                    ["person_key", "full_name", *curate.ROSTER_COLUMNS])

    players = t["dim_player"].select(F.col("person_key").alias("entity"), "gender", F.struct(*t["dim_player"].columns).alias("player"))
    played = _items(serve.regular(t["fact_player_season_stats"]).withColumnRenamed("person_key", "entity"), ["entity", "gender"], [F.col("season").desc()],
                    ["season", "team_key", "games_played", "minutes_per_game", "points_pg", "rebounds_pg", "fg_pct", "three_pct", "ft_pct"])

    return reduce(DataFrame.unionByName, [
        _pages("standings", by_league, standings, ["league", "gender", "season"]),
        _pages("leaders", by_stat, leaders, ["league", "gender", "season", "stat"]),
        _pages("teams", by_league.select("league", "gender").distinct(), teams, ["league", "gender"]),
        _pages("games", seasons, games, ["gender", "season"]),
        _pages("team", shown.select(F.col("team_key").alias("entity"), "gender", "season", detail), roster, ["entity", "gender", "season"], about="team"),
        _pages("player", players, played, ["entity", "gender"], about="player"),
    ])


def dashboard_export(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish the curated tables and directories, then replace the stored pages built from them."""
    pages = dashboard_pages(publish(tables, root))
    path = storage.write_version(pages, f"{root.rstrip('/')}/pages", partition_by=("page",))
    return pages.sparkSession.read.schema(pages.schema).parquet(path).select(*pages.columns)
