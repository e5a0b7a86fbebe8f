"""Serving queries: standings, team pages, rosters, leaderboards, games and the two views.

These answer the questions the dashboard asks, over the curated tables: those a refresh
published, or the same tables still to be built from messages. Parameter values are
validated and always bound as column literals, never spliced into SQL text. All filters
stand after curation, so a stale version never comes back; Catalyst moves those on key
columns (gender, season) down to the Parquet scan, where a published table keeps them as
folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.cleaning import EM_DASH, number_text
from courtline.operators.ranking import number_rows, top_n, top_n_per_group
from courtline.plans import curate
from courtline.schemas import GENDERS

# Statistics a leaderboard may rank by (assists_pg is never filled, so it is not offered).
LEADER_STATS = ("points_pg", "rebounds_pg", "assists", "fg_pct", "three_pct", "ft_pct", "points",
                "total_rebounds", "steals", "blocks")


def check_gender(gender: str) -> str:
    if gender not in GENDERS:
        raise ValueError(f"gender must be one of {GENDERS}, got {gender!r}")
    return gender


def check_stat(stat: str) -> str:
    if stat not in LEADER_STATS:
        raise ValueError(f"stat must be one of {LEADER_STATS}, got {stat!r}")
    return stat


def seasons(season_calendar: DataFrame) -> DataFrame:
    """Seasons, newest first."""
    order = [F.col("start_year").desc_nulls_last(), F.col("season").asc_nulls_last()]
    return number_rows(season_calendar, order).select("ordinal", "season", "start_year", "end_year")


def teams(league_teams: DataFrame, gender: str, league: str) -> DataFrame:
    """One league's teams of one gender by division (NULL last), name and key."""
    check_gender(gender)
    t = league_teams.where((F.col("gender") == F.lit(gender)) & (F.col("league") == F.lit(league)))
    order = [F.col("division").asc_nulls_last(), F.col("display_name").asc_nulls_last(),
             F.col("team_key").asc_nulls_last()]
    return number_rows(t, order).select("ordinal", "team_key", "gender", "league", "division", "display_name")


STANDINGS_COLUMNS = ("ordinal", "display_name", "team_key", "division", "conf_wins", "conf_losses", "conf_pct",
                     "overall_wins", "overall_losses", "overall_pct", "conf_points_for", "conf_points_against")


def standings(team_seasons: DataFrame, league_teams: DataFrame, gender: str, season: str, league: str) -> DataFrame:
    """League table for one gender, season and scraped league, by division then conference win percentage."""
    ts = team_seasons.where((F.col("gender") == F.lit(gender)) & (F.col("season") == F.lit(season))
                            & (F.col("league") == F.lit(league))).drop("division")
    joined = ts.join(league_teams.select("team_key", "gender", "display_name", "division"), ["team_key", "gender"], "inner")
    order = [F.col("division").asc_nulls_last(), F.coalesce(F.col("conf_pct"), F.lit(0)).desc(),
             F.col("team_key").asc()]
    return number_rows(joined, order).select(*STANDINGS_COLUMNS)


def team_detail(league_teams: DataFrame, team_seasons: DataFrame, gender: str, team_key: str,
                season: str = "2025-26") -> DataFrame:
    """One team's directory entry with coach and record for a season.

    The team is left-joined to all its seasons and only then filtered to the requested
    season, so a team without any season gives one row of NULL facts, while a team that
    has only other seasons gives no row, as does an unknown team.
    """
    team = league_teams.where((F.col("gender") == F.lit(gender)) & (F.col("team_key") == F.lit(team_key)))
    facts = team_seasons.where((F.col("gender") == F.lit(gender)) & (F.col("team_key") == F.lit(team_key))).select(
        "team_key", "gender", "season", "head_coach", "conf_wins", "conf_losses", "conf_pct", "overall_wins",
        "overall_losses", "overall_pct")
    joined = team.join(facts, ["team_key", "gender"], "left")
    kept = joined.where((F.col("season") == F.lit(season)) | F.col("season").isNull())
    return kept.select("team_key", "gender", "league", "division", "display_name", "head_coach", "conf_wins",
                       "conf_losses", "conf_pct", "overall_wins", "overall_losses", "overall_pct")


def team_roster(rosters: DataFrame, players: DataFrame, gender: str, team_key: str, season: str) -> DataFrame:
    """A team's roster for one season with player names, by jersey number as text."""
    entries = rosters.where((F.col("gender") == F.lit(gender)) & (F.col("team_key") == F.lit(team_key))
                            & (F.col("season") == F.lit(season)))
    joined = entries.join(players.select("person_key", "gender", "full_name"), ["person_key", "gender"], "left")
    order = [F.col("jersey_number").asc_nulls_last(), F.col("person_key").asc()]
    return number_rows(joined, order).select("ordinal", "person_key", "full_name", *curate.ROSTER_COLUMNS)


def with_names(stat_lines: DataFrame, players: DataFrame) -> DataFrame:
    """Curated stat lines with each player's full_name, as the leaderboards take them."""
    return stat_lines.join(players.select("person_key", "gender", "full_name"), ["person_key", "gender"], "left")


def regular(named_lines: DataFrame) -> DataFrame:
    return named_lines.where(F.col("stat_type") == F.lit("regular"))


def leader_candidates(named_lines: DataFrame, league_teams: DataFrame, stat: str, league: str) -> DataFrame:
    """Regular-season lines ranked by ``stat``: rostered, stat present, team in the league."""
    check_stat(stat)
    lines = regular(named_lines).where(F.col("team_key").isNotNull() & F.col(stat).isNotNull())
    dims = league_teams.where(F.col("league") == F.lit(league)).select("team_key", "gender")
    return lines.join(dims, ["team_key", "gender"], "inner").withColumn("value", F.col(stat).cast("double"))


def leader_order() -> list[Column]:
    """Leaderboard order: value descending, ties by person_key."""
    return [F.col("value").desc(), F.col("person_key").asc()]


def leaders(named_lines: DataFrame, league_teams: DataFrame, gender: str, season: str, stat: str = "points_pg",
            league: str = "MCC", n: int = 20) -> DataFrame:
    """Top n players of one gender, season and league by a regular-season statistic."""
    check_gender(gender)
    mine = named_lines.where((F.col("gender") == F.lit(gender)) & (F.col("season") == F.lit(season)))
    cand = leader_candidates(mine, league_teams, stat, league)
    return top_n(cand, leader_order(), n).select("ordinal", "full_name", "person_key", "team_key", "value",
                                               "games_played", "points_pg", "rebounds_pg")


def leader_ranks(named_lines: DataFrame, league_teams: DataFrame, stat: str = "points_pg", league: str = "MCC",
                 n: int = 25) -> DataFrame:
    """The n best of every (gender, season) for one statistic, numbered without shared ranks."""
    cand = leader_candidates(named_lines, league_teams, stat, league)
    ranked = top_n_per_group(cand, ["gender", "season"], leader_order(), n)
    return ranked.select("gender", "season", "rank", "person_key", "team_key", "value")


def leaderboard_snapshot(named_lines: DataFrame, league_teams: DataFrame, n: int = 20) -> DataFrame:
    """Top n of every league, gender, season and allowed statistic, in one pass.

    Each candidate line is unpivoted into one row per statistic, and a single ranked
    window over (league, gender, season, stat) keeps the n best of each.
    """
    lines = regular(named_lines).where(F.col("team_key").isNotNull())
    lines = lines.join(league_teams.select("team_key", "gender", "league"), ["team_key", "gender"], "inner")
    pairs = ", ".join(f"'{s}', CAST({s} AS DOUBLE)" for s in LEADER_STATS)
    long = lines.select("league", "gender", "season", "person_key", "full_name", "team_key",
                        F.expr(f"stack({len(LEADER_STATS)}, {pairs}) AS (stat, value)"))
    long = long.where(F.col("value").isNotNull())
    ranked = top_n_per_group(long, ["league", "gender", "season", "stat"], leader_order(), n)
    return ranked.select("league", "gender", "season", "stat", "rank", "person_key", "full_name", "team_key",
                         "value")


def recent_games(games: DataFrame, gender: str, season: str, n: int = 200) -> DataFrame:
    """The n latest-dated games of one gender and season, undated games last."""
    g = games.where((F.col("gender") == F.lit(gender)) & (F.col("season") == F.lit(season)))
    order = [F.col("game_date").desc_nulls_last(), F.col("game_id").asc()]
    return top_n(g, order, n).select("ordinal", "game_id", "game_date", "location", "winner_team_key",
                                     "winner_score", "loser_team_key", "loser_score", "comment")


def standings_view(team_seasons: DataFrame, league_teams: DataFrame, league: str) -> DataFrame:
    """Every team season of one league with display name and the scraped division."""
    ts = team_seasons.where(F.col("league") == F.lit(league))
    joined = ts.join(league_teams.select("team_key", "gender", "display_name"), ["team_key", "gender"], "inner")
    return joined.select("display_name", "team_key", "gender", "season", "division", "conf_wins", "conf_losses",
                         "conf_pct", "overall_wins", "overall_losses")


def leaders_view(named_lines: DataFrame) -> DataFrame:
    """Every regular-season stat line with the player's name; no roster, league or games filter."""
    return regular(named_lines).select("full_name", "person_key", "gender", "season", "team_key", "points_pg", "rebounds_pg",
                    "assists_pg", "games_played")


def player_regular_seasons(stat_lines: DataFrame, gender: str, person_key: str) -> DataFrame:
    """One player's regular-season lines, newest season first."""
    s = regular(stat_lines).where((F.col("gender") == F.lit(gender)) & (F.col("person_key") == F.lit(person_key)))
    return number_rows(s, [F.col("season").desc()]).select(
        "ordinal", "season", "team_key", "games_played", "minutes_per_game", "points_pg", "rebounds_pg", "fg_pct",
        "three_pct", "ft_pct")


def _season_desc_then_type(left: Column, right: Column) -> Column:
    ls, rs = left.getField("season"), right.getField("season")
    lt, rt = left.getField("stat_type"), right.getField("stat_type")
    return (F.when(ls > rs, -1).when(ls < rs, 1).when(lt < rt, -1).when(lt > rt, 1).otherwise(0))


DETAIL_STAT_FIELDS = ("season", "team_key", "stat_type") + curate.STAT_NAMES


def player_detail(players: DataFrame, stat_lines: DataFrame, gender: str, person_key: str) -> DataFrame:
    """One player's directory row with every stat line nested, newest season first, then stat type.

    An unknown player gives no row; a player without stat lines gets an empty list. The
    list is one player's lines, so it stays small.
    """
    chosen = (F.col("gender") == F.lit(gender)) & (F.col("person_key") == F.lit(person_key))
    player, stats = players.where(chosen), stat_lines.where(chosen)
    nested = stats.groupBy("person_key", "gender").agg(
        F.array_sort(F.collect_list(F.struct(*DETAIL_STAT_FIELDS)), _season_desc_then_type).alias("stats"))
    empty = F.array().cast(nested.schema["stats"].dataType)
    return player.join(nested, ["person_key", "gender"], "left").withColumn(
        "stats", F.coalesce(F.col("stats"), empty))


def division_label(col: Column) -> Column:
    return F.when(col.isNull() | (col == ""), F.lit(EM_DASH)).otherwise(col)


def standings_by_division(standings_df: DataFrame) -> DataFrame:
    """Standings grouped by division label in standings order; an em dash for a missing division."""
    s = standings_df.withColumn("_label", division_label(F.col("division")))
    g = s.groupBy("_label").agg(
        F.min("ordinal").alias("_first"),
        F.count("*").cast("int").alias("n"),
        F.sort_array(F.collect_list(F.struct("ordinal", "team_key"))).alias("_members"))
    g = g.withColumn("teams", F.transform("_members", lambda m: m.getField("team_key")))
    return number_rows(g, [F.col("_first").asc()], "group_ordinal").select(
        "group_ordinal", F.col("_label").alias("division"), "n", "teams")


def display_columns(standings_df: DataFrame) -> DataFrame:
    """Standings rows as display text: fixed decimals, em dash for missing values, W-L strings."""
    def record(w: str, lo: str) -> Column:
        return F.concat(number_text(F.col(w)), F.lit("-"), number_text(F.col(lo)))

    return standings_df.select(
        "team_key",
        F.when(F.col("display_name").isNull() | (F.col("display_name") == ""), F.col("team_key"))
         .otherwise(F.col("display_name")).alias("team_text"),
        record("conf_wins", "conf_losses").alias("conf_record"),
        number_text(F.col("conf_pct").cast("decimal(6,3)")).alias("pct_text"),
        record("overall_wins", "overall_losses").alias("overall_record"),
        number_text(F.col("conf_points_for")).alias("pf_text"),
        number_text(F.col("conf_points_against")).alias("pa_text"))


# DuckDB statements of what the serving queries return. Parameters appear as @name@
# markers; ``bind_sql`` fills them in as quoted literals (names ending in _col as identifiers).

def bind_sql(sql: str, **params) -> str:
    for k, v in params.items():
        if k.endswith("_col"):
            lit = '"' + str(v).replace('"', '""') + '"'
        else:
            lit = str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"
        sql = sql.replace(f"@{k}@", lit)
    return sql


_LATEST_TEAM = curate.LATEST_TEAM_SEASONS_SQL
PCT_SQL = curate.PCT_SQL

SEASONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_year DESC NULLS LAST, season) AS INTEGER) AS ordinal,
  season, start_year, end_year FROM season_calendar
"""

TEAMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY division NULLS LAST, display_name, team_key) AS INTEGER) AS ordinal,
  team_key, gender, league, division, display_name
FROM league_teams WHERE gender = @gender@ AND league = @league@
"""

STANDINGS_SQL = f"""
WITH t AS ({_LATEST_TEAM}),
s AS (
  SELECT l.display_name, t.team_key, l.division,
    t.record.conference.wins AS conf_wins, t.record.conference.losses AS conf_losses,
    {PCT_SQL.format(x="t.record.conference.pct")} AS conf_pct,
    t.record.overall.wins AS overall_wins, t.record.overall.losses AS overall_losses,
    {PCT_SQL.format(x="t.record.overall.pct")} AS overall_pct,
    t.record.conference.points_for AS conf_points_for, t.record.conference.points_against AS conf_points_against
  FROM t JOIN league_teams l ON t.team_key = l.team_key AND t.gender = l.gender
  WHERE t.gender = @gender@ AND t.season = @season@ AND t.league = @league@)
SELECT CAST(row_number() OVER (ORDER BY division NULLS LAST, coalesce(conf_pct, 0) DESC, team_key) AS INTEGER)
  AS ordinal, * FROM s
"""

TEAM_DETAIL_SQL = f"""
WITH t AS ({_LATEST_TEAM})
SELECT l.team_key, l.gender, l.league, l.division, l.display_name, t.head_coach,
  t.record.conference.wins AS conf_wins, t.record.conference.losses AS conf_losses,
  {PCT_SQL.format(x="t.record.conference.pct")} AS conf_pct,
  t.record.overall.wins AS overall_wins, t.record.overall.losses AS overall_losses,
  {PCT_SQL.format(x="t.record.overall.pct")} AS overall_pct
FROM league_teams l LEFT JOIN t ON t.team_key = l.team_key AND t.gender = l.gender
WHERE l.gender = @gender@ AND l.team_key = @team_key@ AND (t.season = @season@ OR t.season IS NULL)
"""

TEAM_ROSTER_SQL = f"""
WITH r AS ({curate.FACT_ROSTER_SQL}), p AS ({curate.LATEST_PROFILES_SQL})
SELECT CAST(row_number() OVER (ORDER BY r.jersey_number NULLS LAST, r.person_key) AS INTEGER) AS ordinal,
  r.person_key, p.full_name, r.jersey_number, r.position, r.height_inches, r.eligibility, r.hometown,
  r.high_school
FROM r LEFT JOIN p ON r.person_key = p.person_key AND r.gender = p.gender
WHERE r.gender = @gender@ AND r.team_key = @team_key@ AND r.season = @season@
"""

_LINES_WITH_NAMES = f"""
SELECT f.*, p.full_name FROM ({curate.FACT_PLAYER_SEASON_STATS_SQL}) f
JOIN ({curate.LATEST_PROFILES_SQL}) p ON f.person_key = p.person_key AND f.gender = p.gender
WHERE f.stat_type = 'regular'
"""

LEADERS_SQL = f"""
WITH c AS (
  SELECT s.*, CAST(s.@stat_col@ AS DOUBLE) AS value FROM ({_LINES_WITH_NAMES}) s
  JOIN league_teams l ON s.team_key = l.team_key AND s.gender = l.gender
  WHERE l.league = @league@ AND s.gender = @gender@ AND s.season = @season@ AND s.@stat_col@ IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY value DESC, person_key) AS INTEGER) AS ordinal, full_name, person_key,
  team_key, value, games_played, points_pg, rebounds_pg
FROM c ORDER BY value DESC, person_key LIMIT @n@
"""

LEADER_RANKS_SQL = f"""
WITH c AS (
  SELECT s.*, CAST(s.@stat_col@ AS DOUBLE) AS value FROM ({_LINES_WITH_NAMES}) s
  JOIN league_teams l ON s.team_key = l.team_key AND s.gender = l.gender
  WHERE l.league = @league@ AND s.@stat_col@ IS NOT NULL),
r AS (SELECT gender, season, CAST(row_number() OVER (PARTITION BY gender, season ORDER BY value DESC, person_key)
  AS INTEGER) AS rank, person_key, team_key, value FROM c)
SELECT * FROM r WHERE rank <= @n@
"""

LEADERBOARD_SNAPSHOT_SQL = f"""
WITH c AS (
  SELECT l.league, s.* FROM ({_LINES_WITH_NAMES}) s
  JOIN league_teams l ON s.team_key = l.team_key AND s.gender = l.gender),
u AS (
  SELECT league, gender, season, person_key, full_name, team_key, stat, value FROM (
    UNPIVOT (SELECT league, gender, season, person_key, full_name, team_key,
      CAST(points_pg AS DOUBLE) AS points_pg, CAST(rebounds_pg AS DOUBLE) AS rebounds_pg,
      CAST(assists AS DOUBLE) AS assists, CAST(fg_pct AS DOUBLE) AS fg_pct, CAST(three_pct AS DOUBLE) AS three_pct,
      CAST(ft_pct AS DOUBLE) AS ft_pct, CAST(points AS DOUBLE) AS points,
      CAST(total_rebounds AS DOUBLE) AS total_rebounds, CAST(steals AS DOUBLE) AS steals,
      CAST(blocks AS DOUBLE) AS blocks FROM c)
    ON points_pg, rebounds_pg, assists, fg_pct, three_pct, ft_pct, points, total_rebounds, steals, blocks
    INTO NAME stat VALUE value)),
r AS (SELECT league, gender, season, stat, CAST(row_number() OVER (PARTITION BY league, gender, season, stat
  ORDER BY value DESC, person_key) AS INTEGER) AS rank, person_key, full_name, team_key, value FROM u)
SELECT * FROM r WHERE rank <= @n@
"""

RECENT_GAMES_SQL = f"""
WITH g AS ({curate.FACT_GAME_SQL})
SELECT CAST(row_number() OVER (ORDER BY game_date DESC NULLS LAST, game_id) AS INTEGER) AS ordinal, game_id,
  game_date, location, winner_team_key, winner_score, loser_team_key, loser_score, comment
FROM g WHERE gender = @gender@ AND season = @season@
ORDER BY game_date DESC NULLS LAST, game_id LIMIT @n@
"""

STANDINGS_VIEW_SQL = f"""
WITH t AS ({_LATEST_TEAM})
SELECT l.display_name, t.team_key, t.gender, t.season, t.division,
  t.record.conference.wins AS conf_wins, t.record.conference.losses AS conf_losses,
  {PCT_SQL.format(x="t.record.conference.pct")} AS conf_pct,
  t.record.overall.wins AS overall_wins, t.record.overall.losses AS overall_losses
FROM t JOIN league_teams l ON t.team_key = l.team_key AND t.gender = l.gender
WHERE t.league = @league@
"""

LEADERS_VIEW_SQL = f"""
SELECT full_name, person_key, gender, season, team_key, points_pg, rebounds_pg, assists_pg, games_played
FROM ({_LINES_WITH_NAMES})
"""

PLAYER_REGULAR_SEASONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY season DESC) AS INTEGER) AS ordinal, season, team_key, games_played,
  minutes_per_game, points_pg, rebounds_pg, fg_pct, three_pct, ft_pct
FROM ({curate.FACT_PLAYER_SEASON_STATS_SQL})
WHERE stat_type = 'regular' AND gender = @gender@ AND person_key = @person_key@
"""

STANDINGS_BY_DIVISION_SQL = f"""
WITH s AS ({STANDINGS_SQL}),
g AS (SELECT CASE WHEN division IS NULL OR division = '' THEN '—' ELSE division END AS division,
  min(ordinal) AS first, CAST(count(*) AS INTEGER) AS n, list(team_key ORDER BY ordinal) AS teams
  FROM s GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY first) AS INTEGER) AS group_ordinal, division, n, teams FROM g
"""

DISPLAY_COLUMNS_SQL = f"""
WITH s AS ({STANDINGS_SQL})
SELECT team_key, CASE WHEN display_name IS NULL OR display_name = '' THEN team_key ELSE display_name END
    AS team_text,
  coalesce(CAST(conf_wins AS VARCHAR), '—') || '-' || coalesce(CAST(conf_losses AS VARCHAR), '—') AS conf_record,
  coalesce(CAST(conf_pct AS VARCHAR), '—') AS pct_text,
  coalesce(CAST(overall_wins AS VARCHAR), '—') || '-' || coalesce(CAST(overall_losses AS VARCHAR), '—')
    AS overall_record,
  coalesce(CAST(conf_points_for AS VARCHAR), '—') AS pf_text,
  coalesce(CAST(conf_points_against AS VARCHAR), '—') AS pa_text
FROM s
"""

PLAYER_DETAIL_SQL = f"""
WITH p AS ({curate.DIM_PLAYER_SQL}), s AS ({curate.FACT_PLAYER_SEASON_STATS_SQL}),
n AS (SELECT person_key, gender, list(struct_pack(season, team_key, stat_type, games_played, games_started,
    minutes, minutes_per_game, fg_made, fg_attempted, fg_pct, three_made, three_attempted, three_pct, ft_made,
    ft_attempted, ft_pct, offensive_reb, defensive_reb, total_rebounds, rebounds_pg, personal_fouls, assists,
    assists_pg, turnovers, blocks, steals, points, points_pg) ORDER BY season DESC, stat_type) AS stats
  FROM s GROUP BY ALL)
SELECT p.*, coalesce(n.stats, []) AS stats FROM p LEFT JOIN n USING (person_key, gender)
WHERE p.gender = @gender@ AND p.person_key = @person_key@
"""
