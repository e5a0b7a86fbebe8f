"""What repeated scrapes of games tell: changes between them, games without an id, and forecasts.

A game followed live is scraped thousands of times, so every job first reduces its versions where
they are read, and no task holds a game's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.cleaning import MONTHS
from courtline.plans.games import link_teams, linked_games, newest_games, team_names

COMPARED = ("gender", "season", "date_raw", "location", "winner_display", "winner_score", "loser_display", "loser_score", "comment")
SCORES = ("winner_score", "loser_score")


def game_changes(game_msgs: DataFrame) -> DataFrame:
    """One row per change of a field between two successive versions of a game: old and new value as text.

    Empty text counts as NULL. Of versions scraped at one time the greatest counts. Versions are
    compared day by day; the last one of a day is passed on to the game's next day with versions.
    """
    fields = F.struct(*[F.col(c) if c in SCORES else F.nullif(F.col(c), F.lit("")).alias(c) for c in COMPARED])
    versions = (game_msgs.where("game_id is not null").groupBy("game_id", "scraped_at").agg(F.max(fields).alias("v"))
                .withColumn("day", F.to_date("scraped_at")))
    lasts = versions.groupBy("game_id", "day").agg(F.max(F.struct("scraped_at", "v")).alias("last"))
    next_day = F.lead("day").over(Window.partitionBy("game_id").orderBy("day"))
    passed_on = lasts.select("game_id", "last.*", next_day.alias("day"), F.lit(True).alias("is_passed_on")).where("day is not null")
    before = F.lag("v").over(Window.partitionBy("game_id", "day").orderBy("scraped_at"))
    compared = versions.withColumn("is_passed_on", F.lit(False)).unionByName(passed_on).withColumn("old", before)
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").cast("string").alias("old_value"), F.col(f"v.{c}").cast("string").alias("new_value"))
                      for c in COMPARED])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return (compared.where("not is_passed_on and old is not null").select("game_id", F.col("scraped_at").alias("changed_at"), F.explode(changed).alias("c"))
            .select("game_id", "changed_at", "c.*"))


def any_game_date(name: str) -> Column:
    """The day of a date written 'Fri Nov 7, 2025', 'Nov 7, 2025' or '11/07/2025', else NULL."""
    spelled = F.regexp_replace(name, r"^[A-Za-z]{3}\s+([A-Za-z])", "$1")
    return (F.when(spelled.rlike(rf"^(?i:{MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}$"), F.try_to_date(spelled, "MMM d, yyyy"))
            .when(F.col(name).rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(F.col(name), "M/d/yyyy")))


def games_without_id(game_msgs: DataFrame, league_teams: DataFrame) -> DataFrame:
    """The games that some message names without an id, told apart by gender, season, day and teams.

    ``game_id`` is the id that another message of the same game has. A game without a day is left out
    when the same teams have a dated one. Names of no team in the directory stand for themselves.
    """
    linked = link_teams(game_msgs.where("winner_display <> '' and loser_display <> ''"), team_names(league_teams))
    winner, loser = F.coalesce("winner_key", "winner_display"), F.coalesce("loser_key", "loser_display")
    sides = linked.where(winner != loser).select(
        "gender", "season", any_game_date("date_raw").alias("game_date"), F.least(winner, loser).alias("team_a"), F.greatest(winner, loser).alias("team_b"),
        "game_id", "scraped_at", F.when(winner < loser, F.col("winner_score")).otherwise(F.col("loser_score")).alias("score_a"),
        F.when(winner < loser, F.col("loser_score")).otherwise(F.col("winner_score")).alias("score_b"), "location", "comment")
    teams = ["gender", "season", "team_a", "team_b"]
    newest = F.max(F.when(F.col("game_id").isNull(), F.struct("scraped_at", "score_a", "score_b", "location", "comment")))
    games = sides.groupBy(*teams, "game_date").agg(newest.alias("newest"), F.min("game_id").alias("game_id")).where("newest is not null")
    has_day = F.max("game_date").over(Window.partitionBy(*teams)).isNotNull()
    return (games.withColumn("has_day", has_day).where("game_date is not null or not has_day")
            .select("gender", "season", "game_date", "team_a", "team_b", "newest.score_a", "newest.score_b", "newest.location", "newest.comment",
                    F.when(F.col("game_date").isNotNull(), F.col("game_id")).alias("game_id")))


def with_games_without_id(fact_game: DataFrame, found: DataFrame) -> DataFrame:
    """The curated games and those of ``games_without_id`` that have no id anywhere.

    Their ids are made from date and teams, so every run gives a game the same one. The side with the
    higher score stands as the winner, the first one if there is none.
    """
    parts = F.to_json(F.struct("gender", "season", "game_date", "team_a", "team_b"))
    b_won = F.coalesce(F.col("score_b") > F.col("score_a"), F.lit(False))
    pick = lambda yes, no: F.when(b_won, F.col(yes)).otherwise(F.col(no))
    made = found.where("game_id is null").select(
        F.concat(F.lit("made-"), F.sha2(parts, 256)).alias("game_id"), "gender", "season", "game_date", "location",
        pick("team_b", "team_a").alias("winner_team_key"), pick("team_a", "team_b").alias("loser_team_key"),
        pick("score_b", "score_a").alias("winner_score"), pick("score_a", "score_b").alias("loser_score"), "comment")
    return fact_game.unionByName(made)


# Games of margin zero that every team starts with, so that one result doesn't make a team strong.
EVEN_GAMES = 4
# Weight of the belief that strength says nothing, in squared tenths of a point, and of that in even chances, in games.
NO_EFFECT, EVEN_CHANCES = 100_000, 10


def game_forecast(game_msgs: DataFrame, league_teams: DataFrame) -> DataFrame:
    """The home team's chance to win each dated game, learned from the results of earlier days only.

    Before a game is played its slots hold home and away, so a message without scores tells them. A
    team's strength is its mean margin so far. How much strength and the home court count is a straight
    line fitted to all earlier results, from sums that run from day to day. Unplayed games are included.
    """
    names = team_names(league_teams)
    slots = (game_msgs.where("game_id is not null and winner_score is null and loser_score is null")
             .groupBy("game_id").agg(F.max(F.struct("scraped_at", "winner_display", "loser_display")).alias("s")))
    newest = link_teams(newest_games(game_msgs).where("game_date is not null"), names)
    higher = (F.when(F.col("winner_score") > F.col("loser_score"), F.col("winner_key")).when(F.col("winner_score") < F.col("loser_score"), F.col("loser_key")))
    known = newest.select("game_id", "gender", "season", "game_date", higher.alias("higher_key"))
    games = link_teams(known.join(slots, "game_id").select(known["*"], "s.winner_display", "s.loser_display"), names)
    games = games.where("winner_key <> loser_key").select(
        "game_id", "gender", "season", "game_date", F.col("winner_key").alias("home_key"), F.col("loser_key").alias("away_key"),
        F.when(F.col("higher_key") == F.col("winner_key"), True).when(F.col("higher_key") == F.col("loser_key"), False).alias("home_won"))

    margin = F.col("winner_score").cast("long") - F.col("loser_score")
    side = lambda key, points: F.struct(F.col(key).alias("team_key"), points.alias("margin"), F.lit(1).alias("played"))
    results = (linked_games(game_msgs, league_teams).where("game_date is not null")
               .select("gender", "game_date", F.explode(F.array(side("winner_key", margin), side("loser_key", -margin))).alias("s")).select("gender", "game_date", "s.*"))
    asked = games.select("gender", "game_date", F.explode(F.array("home_key", "away_key")).alias("team_key"), F.lit(0).cast("long").alias("margin"), F.lit(0).alias("played"))
    days = (results.where("team_key is not null").unionByName(asked).groupBy("gender", "team_key", "game_date")
            .agg(F.sum("margin").alias("margin"), F.sum("played").alias("played")))
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c, *keys: F.coalesce(F.sum(c).over(earlier(*keys)), F.lit(0))
    strength = days.select("gender", "team_key", "game_date", (so_far("margin", "gender", "team_key") / (so_far("played", "gender", "team_key") + EVEN_GAMES)).alias("strength"))
    for team in ("home", "away"):
        games = games.join(strength.withColumnsRenamed({"team_key": f"{team}_key", "strength": team}), ["gender", f"{team}_key", "game_date"])
    # Whole tenths of a point add up to the same sums in any order.
    games = games.withColumn("x", F.round(10 * (F.col("home") - F.col("away"))).cast("long")).withColumn("y", F.col("home_won").cast("long"))

    played = F.col("y").isNotNull()
    sums = {"n": F.count("y"), "x": F.sum(F.when(played, F.col("x"))), "y": F.sum("y"), "xx": F.sum(F.when(played, F.col("x") * F.col("x"))), "xy": F.sum(F.col("x") * F.col("y"))}
    daily = games.groupBy("gender", "game_date").agg(*[F.coalesce(s, F.lit(0)).alias(f"s_{c}") for c, s in sums.items()])
    learned = daily.select("gender", "game_date", *[so_far(f"s_{c}", "gender").alias(f"s_{c}") for c in sums])
    n = F.greatest("s_n", F.lit(1))
    slope = (F.col("s_xy") - F.col("s_x") * F.col("s_y") / n) / (F.col("s_xx") - F.col("s_x") * F.col("s_x") / n + NO_EFFECT)
    level = (F.col("s_y") + EVEN_CHANCES / 2) / (F.col("s_n") + EVEN_CHANCES)
    chance = F.least(F.greatest(level + slope * (F.col("x") - F.col("s_x") / n), F.lit(0.02)), F.lit(0.98))
    return games.join(learned, ["gender", "game_date"]).select(
        "game_id", "gender", "season", "game_date", "home_key", "away_key", chance.alias("home_win_chance"), "home_won")


GAME_CHANGES_SQL = """
WITH v AS (
  SELECT game_id, scraped_at, nullif(gender, '') AS gender, nullif(season, '') AS season, nullif(date_raw, '') AS date_raw, nullif(location, '') AS location,
    nullif(winner_display, '') AS winner_display, winner_score, nullif(loser_display, '') AS loser_display, loser_score, nullif(comment, '') AS comment
  FROM game_msgs WHERE game_id IS NOT NULL),
one AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY game_id, scraped_at ORDER BY gender DESC NULLS LAST, season DESC NULLS LAST,
    date_raw DESC NULLS LAST, location DESC NULLS LAST, winner_display DESC NULLS LAST, winner_score DESC NULLS LAST,
    loser_display DESC NULLS LAST, loser_score DESC NULLS LAST, comment DESC NULLS LAST) = 1),
fields AS (
  SELECT game_id, scraped_at, unnest(['gender', 'season', 'date_raw', 'location', 'winner_display', 'winner_score', 'loser_display', 'loser_score', 'comment']) AS field,
    unnest([gender, season, date_raw, location, winner_display, CAST(winner_score AS VARCHAR), loser_display, CAST(loser_score AS VARCHAR), comment]) AS new_value
  FROM one),
steps AS (
  SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS n FROM fields WINDOW w AS (PARTITION BY game_id, field ORDER BY scraped_at))
SELECT game_id, scraped_at AS changed_at, field, old_value, new_value FROM steps WHERE n > 1 AND old_value IS DISTINCT FROM new_value
"""

GAMES_WITHOUT_ID_SQL = r"""
WITH names AS (
  SELECT gender, name, min(team_key) AS key FROM (
    SELECT gender, team_key, team_key AS name FROM league_teams UNION ALL SELECT gender, team_key, display_name FROM league_teams)
  GROUP BY gender, name HAVING count(DISTINCT team_key) = 1),
g AS (
  SELECT m.*, coalesce(w.key, winner_display) AS wt, coalesce(l.key, loser_display) AS lt,
    coalesce(try_strptime(regexp_replace(date_raw, '^[A-Za-z]{3}\s+([A-Za-z])', '\1'), '%b %d, %Y'), try_strptime(date_raw, '%m/%d/%Y'))::DATE AS game_date
  FROM game_msgs m LEFT JOIN names w ON w.gender = m.gender AND w.name = winner_display LEFT JOIN names l ON l.gender = m.gender AND l.name = loser_display
  WHERE winner_display <> '' AND loser_display <> ''),
sides AS (
  SELECT gender, season, game_date, least(wt, lt) AS team_a, greatest(wt, lt) AS team_b, CASE WHEN wt < lt THEN winner_score ELSE loser_score END AS score_a,
    CASE WHEN wt < lt THEN loser_score ELSE winner_score END AS score_b, location, comment, game_id, scraped_at FROM g WHERE wt <> lt),
found AS (
  SELECT * FROM sides WHERE game_id IS NULL QUALIFY row_number() OVER (PARTITION BY gender, season, game_date, team_a, team_b ORDER BY scraped_at DESC NULLS LAST,
    score_a DESC NULLS LAST, score_b DESC NULLS LAST, location DESC NULLS LAST, comment DESC NULLS LAST) = 1)
SELECT gender, season, game_date, team_a, team_b, score_a, score_b, location, comment,
  (SELECT min(s.game_id) FROM sides s WHERE s.gender = f.gender AND s.season = f.season AND s.game_date = f.game_date AND s.team_a = f.team_a AND s.team_b = f.team_b) AS game_id
FROM found f
WHERE game_date IS NOT NULL OR NOT EXISTS (
  SELECT 1 FROM found d WHERE d.gender = f.gender AND d.season = f.season AND d.team_a = f.team_a AND d.team_b = f.team_b AND d.game_date IS NOT NULL)
"""
