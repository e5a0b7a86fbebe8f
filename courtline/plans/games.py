"""Games seen from each team: results linked to the team directory, running records, and ratings.

Scraped games name their teams as the page showed them. A name is linked only when it fits exactly
one team of the directory, by key or by display name.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.cleaning import game_date
from courtline.operators.latest import first_per_key
from courtline.plans.curate import GAME_DATE_SQL_EXPR


def newest_games(game_msgs: DataFrame) -> DataFrame:
    """The newest version of each identified game.

    Versions that tie are told apart by scores, date and names, so input order plays no part.
    """
    named = game_msgs.where(F.col("game_id").isNotNull()).select(
        "game_id", "gender", "season", game_date("date_raw").alias("game_date"), "winner_display", "loser_display",
        "winner_score", "loser_score", "scraped_at")
    order = ["scraped_at", "winner_score", "loser_score", "game_date", "winner_display", "loser_display", "gender", "season"]
    return first_per_key(named, ["game_id"], [F.col(c).desc_nulls_last() for c in order])


def team_names(league_teams: DataFrame) -> DataFrame:
    """What each name means: (gender, name, key) for the names that fit exactly one team."""
    names = league_teams.select("gender", "team_key", F.explode(F.array("team_key", "display_name")).alias("name"))
    return (names.where("name is not null").groupBy("gender", "name")
            .agg(F.min("team_key").alias("key"), F.max("team_key").alias("last")).where("key = last").drop("last"))


def link_teams(games: DataFrame, names: DataFrame) -> DataFrame:
    """The games with winner_key and loser_key: the teams that the displayed names mean, NULL for none."""
    for side in ("winner", "loser"):
        meant = names.select("gender", F.col("name").alias(f"{side}_display"), F.col("key").alias(f"{side}_key"))
        games = games.join(meant, ["gender", f"{side}_display"], "left")
    return games


def linked_games(game_msgs: DataFrame, league_teams: DataFrame) -> DataFrame:
    """Finished games with winner_key and loser_key, NULL where a name means no team; never a team against itself."""
    games = link_teams(newest_games(game_msgs).where("winner_score <> loser_score"), team_names(league_teams))
    return games.where(~F.coalesce(F.col("winner_key") == F.col("loser_key"), F.lit(False)))


def team_game_log(game_msgs: DataFrame, league_teams: DataFrame) -> DataFrame:
    """One row per finished game and linked team: opponent, score, record and streak up to that game.

    ``streak`` counts equal outcomes in a row, negative for losses. Undated games come last.
    """
    def side(us: str, them: str):
        return F.struct(F.col(f"{us}_key").alias("team_key"), F.col(f"{them}_display").alias("opponent"), F.col(f"{them}_key").alias("opponent_key"),
                        F.col(f"{us}_score").alias("points_for"), F.col(f"{them}_score").alias("points_against"))

    sides = linked_games(game_msgs, league_teams).select(
        "gender", "season", "game_id", "game_date", F.explode(F.array(side("winner", "loser"), side("loser", "winner"))).alias("s"))
    played = (sides.select("s.*", "gender", "season", "game_id", "game_date").where("team_key is not null")
              .withColumn("won", F.col("points_for") > F.col("points_against")))
    order = Window.partitionBy("team_key", "gender", "season").orderBy(F.col("game_date").asc_nulls_last(), "game_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turned = F.coalesce(F.lag("won").over(order) != F.col("won"), F.lit(True))
    numbered = played.withColumn("n", F.row_number().over(order)).withColumn("turn", F.when(turned, F.col("n")))
    length = F.col("n") - F.max("turn").over(so_far) + 1
    return numbered.select(
        "team_key", "gender", "season", "game_id", "game_date", "opponent", "opponent_key", "points_for", "points_against", "won",
        F.count_if("won").over(so_far).cast("int").alias("wins"), F.count_if(~F.col("won")).over(so_far).cast("int").alias("losses"),
        F.when(F.col("won"), length).otherwise(-length).cast("int").alias("streak"))


def solve_ratings(one: np.ndarray, other: np.ndarray, games: np.ndarray, margin: np.ndarray, teams: int) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares ratings around 100, and the group (its lowest team number) of each team.

    Row i says that team ``one[i]`` met ``other[i]`` in ``games[i]`` games and outscored it by
    ``margin[i]`` in all. Conjugate gradients solve all groups at once and need memory for the
    pairings only.
    """
    group = np.arange(teams)
    while True:
        lowest = group.copy()
        np.minimum.at(lowest, one, group[other])
        np.minimum.at(lowest, other, group[one])
        lowest = lowest[lowest]
        if (lowest == group).all():
            break
        group = lowest

    def gather(flow: np.ndarray) -> np.ndarray:
        return np.bincount(one, flow, teams) - np.bincount(other, flow, teams)

    rating, left = np.zeros(teams), gather(margin.astype(float))
    step, size, goal = left.copy(), left @ left, 1e-24 * max(1.0, left @ left)
    for _ in range(20 * teams):
        if size <= goal:
            break
        pull = gather(games * (step[one] - step[other]))
        along = size / (step @ pull)
        rating, left = rating + along * step, left - along * pull
        size, before = left @ left, size
        step = left + size / before * step
    middle = np.bincount(group, rating, teams) / np.maximum(np.bincount(group, minlength=teams), 1)
    return rating - middle[group] + 100, group


def _rate_season(pairings: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one gender and season from its pairings."""
    pairings = pairings.sort_values(["one", "other"])
    keys = np.array(sorted({*pairings["one"], *pairings["other"]}), object)
    number = {key: i for i, key in enumerate(keys)}
    one, other = (pairings[c].map(number).to_numpy(np.int64) for c in ("one", "other"))
    games = pairings["games"].to_numpy(np.int64)
    rating, group = solve_ratings(one, other, games, pairings["margin"].to_numpy(np.int64), len(keys))
    played = np.bincount(one, games, len(keys)) + np.bincount(other, games, len(keys))
    return pd.DataFrame({"gender": pairings["gender"].iloc[0], "season": pairings["season"].iloc[0], "team_key": keys,
                         "games": played.astype("int32"), "group_key": keys[group], "rating": rating})


def team_ratings(game_msgs: DataFrame, league_teams: DataFrame) -> DataFrame:
    """Each team's strength in a season from its scoring margins and its opponents' strength.

    The ratings are those whose differences come closest, in squares, to the margins of all games.
    They average 100 within each group of teams that met directly or through others, and compare only
    there. Games are first added up by pairing, so a task holds a season's pairings, never its games.
    """
    games = linked_games(game_msgs, league_teams).where("winner_key is not null and loser_key is not null")
    ahead = F.col("winner_key") < F.col("loser_key")
    margin = F.col("winner_score").cast("long") - F.col("loser_score")
    # Whichever slot the higher score stood in, the signed difference belongs to the first slot's team.
    pairings = games.groupBy("gender", "season", F.least("winner_key", "loser_key").alias("one"), F.greatest("winner_key", "loser_key").alias("other")).agg(
        F.count("*").alias("games"), F.sum(F.when(ahead, margin).otherwise(-margin)).alias("margin"))
    return pairings.groupBy("gender", "season").applyInPandas(
        _rate_season, "gender string, season string, team_key string, games int, group_key string, rating double")


# Newest versions that tie are ordered by score, date and names.
TEAM_GAME_LOG_SQL = f"""
WITH g AS (
  SELECT *, {GAME_DATE_SQL_EXPR.format(x="date_raw")} AS game_date FROM game_msgs WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY scraped_at DESC NULLS LAST, winner_score DESC NULLS LAST,
    loser_score DESC NULLS LAST, game_date DESC NULLS LAST, winner_display DESC NULLS LAST, loser_display DESC NULLS LAST) = 1),
names AS (
  SELECT gender, name, min(team_key) AS key FROM (
    SELECT gender, team_key, team_key AS name FROM league_teams UNION ALL SELECT gender, team_key, display_name FROM league_teams)
  GROUP BY gender, name HAVING count(DISTINCT team_key) = 1),
linked AS (
  SELECT g.*, w.key AS wk, l.key AS lk FROM g
  LEFT JOIN names w ON w.gender = g.gender AND w.name = g.winner_display
  LEFT JOIN names l ON l.gender = g.gender AND l.name = g.loser_display
  WHERE g.winner_score <> g.loser_score AND (w.key IS DISTINCT FROM l.key)),
sides AS (
  SELECT wk AS team_key, gender, season, game_id, game_date, loser_display AS opponent, lk AS opponent_key,
    winner_score AS points_for, loser_score AS points_against FROM linked WHERE wk IS NOT NULL
  UNION ALL
  SELECT lk, gender, season, game_id, game_date, winner_display, wk, loser_score, winner_score FROM linked WHERE lk IS NOT NULL),
numbered AS (
  SELECT *, points_for > points_against AS won,
    row_number() OVER w AS n, row_number() OVER (PARTITION BY team_key, gender, season, points_for > points_against
      ORDER BY game_date NULLS LAST, game_id) AS same
  FROM sides WINDOW w AS (PARTITION BY team_key, gender, season ORDER BY game_date NULLS LAST, game_id))
SELECT team_key, gender, season, game_id, game_date, opponent, opponent_key, points_for, points_against, won,
  CAST(CASE WHEN won THEN same ELSE n - same END AS INTEGER) AS wins, CAST(CASE WHEN won THEN n - same ELSE same END AS INTEGER) AS losses,
  CAST((CASE WHEN won THEN 1 ELSE -1 END) * row_number() OVER (PARTITION BY team_key, gender, season, won, n - same ORDER BY n) AS INTEGER) AS streak
FROM numbered
"""
