"""Players from one season to the next: points projections and what a team gets back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.plans import curate


def regular_lines(profile_msgs: DataFrame) -> DataFrame:
    """Each player's regular-season lines in serving types."""
    return curate.conform_types(curate.player_stats_flat(profile_msgs)).where("stat_type = 'regular'")


def fitted_by_season(pairs: DataFrame, season_calendar: DataFrame) -> DataFrame:
    """For each start_year, the line that best predicts a season's points from the season before.

    ``pairs`` has start_year, before and after: a player's points per game in that season and in
    the one before it. The squares and products are exact decimals, so the result doesn't depend on
    row order. A season learns from all pairs up to its own; without any, slope and base are NULL.
    """
    x, y = F.col("before"), F.col("after")
    sums = pairs.groupBy("start_year").agg(F.count("*").alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"))
    so_far = Window.orderBy("start_year")  # one row per season
    names = ("n", "x", "y", "xx", "xy")
    total = season_calendar.select("start_year").distinct().join(sums, "start_year", "left").select(
        "start_year", *[F.sum(c).over(so_far).cast("double").alias(c) for c in names])
    spread = F.col("n") * F.col("xx") - F.col("x") * F.col("x")
    slope = F.when(spread > 0, (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / spread).when(F.col("n") > 0, 1.0)
    return total.withColumn("slope", slope).select("start_year", "slope", ((F.col("y") - F.col("slope") * F.col("x")) / F.col("n")).alias("base"))


def player_projection(profile_msgs: DataFrame, season_calendar: DataFrame) -> DataFrame:
    """Projected points per game of every player in the season after each of theirs, beside the outcome.

    A season's projection is learned from that season and earlier ones only, so later results never
    change it. Players tend back to the middle, which is what the fitted line says. As long as no
    player has two consecutive seasons, the projection is the season's own value.
    """
    years = season_calendar.select("season", "start_year")
    lines = regular_lines(profile_msgs).where("points_pg is not null").join(years, "season").select("person_key", "gender", "season", "start_year", "points_pg")
    # A player's consecutive lines, without joining the lines with themselves.
    mine = Window.partitionBy("person_key", "gender").orderBy("start_year")
    following = F.when(F.lead("start_year").over(mine) == F.col("start_year") + 1, F.lead("points_pg").over(mine))
    known = lines.withColumn("actual", following)
    pairs = known.where("actual is not null").select((F.col("start_year") + 1).alias("start_year"), F.col("points_pg").alias("before"), F.col("actual").alias("after"))
    line = fitted_by_season(pairs, season_calendar)
    projected = F.greatest(F.lit(0.0), F.col("base") + F.col("slope") * F.col("points_pg").cast("double"))
    own = F.greatest(F.lit(0.0), F.col("points_pg").cast("double"))
    return known.join(line, "start_year").select("person_key", "gender", "season", "points_pg",
                                                 F.when(F.col("slope").isNull(), own).otherwise(projected).alias("projected"), "actual")


def returning_production(team_msgs: DataFrame, profile_msgs: DataFrame, season_calendar: DataFrame) -> DataFrame:
    """How much of last season's roster, minutes and points each team has back.

    Only players on the same team's roster in both seasons are back. Their production counts
    whatever team it was for; a missing value counts as 0.
    """
    keys = ["team_key", "gender", "season"]
    roster = curate.fact_roster(team_msgs).select("person_key", *keys)
    years = season_calendar.select("season", "start_year")
    follows = years.select(F.col("season").alias("previous_season"), (F.col("start_year") + 1).alias("start_year")).join(years, "start_year").drop("start_year")
    made = regular_lines(profile_msgs).select("person_key", "gender", F.col("season").alias("previous_season"),
                                              F.coalesce("minutes", F.lit(0)).cast("long").alias("minutes"), F.coalesce("points", F.lit(0)).cast("long").alias("points"))
    before = roster.withColumnRenamed("season", "previous_season").join(follows, "previous_season")
    listed = before.withColumn("was", F.lit(1)).join(roster.withColumn("is_back", F.lit(1)), ["person_key", *keys], "full")
    # A season counts when the team has entries in it, returning or new.
    known = listed.join(made, ["person_key", "gender", "previous_season"], "left")
    back = F.col("was").isNotNull() & F.col("is_back").isNotNull()
    total = known.groupBy(*keys).agg(
        F.max("previous_season").alias("previous_season"), F.count("was").cast("int").alias("players_before"), F.count_if(back).cast("int").alias("players_back"),
        *[F.coalesce(F.sum(F.when(condition, F.col(c))), F.lit(0)).alias(f"{c}_{when}")
          for c in ("minutes", "points") for when, condition in (("before", F.col("was").isNotNull()), ("back", back))],
        F.count("is_back").alias("players_now"))
    shares = [F.try_divide(F.col(f"{c}_back").cast("double"), F.col(f"{c}_before").cast("double")).alias(f"{c}_share") for c in ("minutes", "points")]
    return total.where("players_before > 0 and players_now > 0").select(
        *keys, "previous_season", "players_before", "players_back", "minutes_before", "minutes_back", "points_before", "points_back", *shares)


RETURNING_PRODUCTION_SQL = f"""
WITH r AS ({curate.FACT_ROSTER_SQL}), s AS ({curate.CONFORM_TYPES_SQL}),
pairs AS (SELECT b.season AS previous_season, a.season FROM season_calendar a JOIN season_calendar b ON b.start_year = a.start_year - 1),
b AS (
  SELECT r.team_key, r.gender, p.season, p.previous_season, r.person_key,
    EXISTS (SELECT 1 FROM r n WHERE n.person_key = r.person_key AND n.team_key = r.team_key AND n.gender = r.gender AND n.season = p.season) AS back,
    coalesce(s.minutes, 0) AS minutes, coalesce(s.points, 0) AS points
  FROM r JOIN pairs p ON p.previous_season = r.season
  LEFT JOIN s ON s.person_key = r.person_key AND s.gender = r.gender AND s.season = r.season AND s.stat_type = 'regular'
  WHERE EXISTS (SELECT 1 FROM r n WHERE n.team_key = r.team_key AND n.gender = r.gender AND n.season = p.season)),
t AS (
  SELECT team_key, gender, season, previous_season, CAST(count(*) AS INTEGER) AS players_before, CAST(count(*) FILTER (back) AS INTEGER) AS players_back,
    CAST(sum(minutes) AS BIGINT) AS minutes_before, CAST(coalesce(sum(minutes) FILTER (back), 0) AS BIGINT) AS minutes_back,
    CAST(sum(points) AS BIGINT) AS points_before, CAST(coalesce(sum(points) FILTER (back), 0) AS BIGINT) AS points_back
  FROM b GROUP BY ALL)
SELECT *, CASE WHEN minutes_before <> 0 THEN minutes_back / minutes_before END AS minutes_share,
  CASE WHEN points_before <> 0 THEN points_back / points_before END AS points_share FROM t
"""
