"""Curation: from landed messages to the star schema.

Each landed topic keeps every scrape of a record. Curation keeps the newest version of
every natural key (see ``operators.latest``), flattens nested records and lists into
rows, and gives player stat lines the serving types and the team whose roster lists the
player that season.

List dedup (a player listed twice in one roster, a stat line repeated on one profile)
is done inside each row with higher-order array functions, so it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.cleaning import game_date
from courtline.operators.latest import first_per_key, latest_per_key
from courtline.schemas import STAT_LINE_SERVING, TOPIC_KEYS

TEAM_KEYS = TOPIC_KEYS["team_season"]
PROFILE_KEYS = TOPIC_KEYS["player_profile"]
GAME_KEYS = TOPIC_KEYS["game"]


def latest_team_seasons(team_msgs: DataFrame) -> DataFrame:
    """Newest scrape of every (team_key, gender, season)."""
    return latest_per_key(team_msgs, TEAM_KEYS)


def latest_profiles(profile_msgs: DataFrame) -> DataFrame:
    """Newest profile of every (person_key, gender)."""
    return latest_per_key(profile_msgs, PROFILE_KEYS)


def latest_games(game_msgs: DataFrame) -> DataFrame:
    """Newest version of every identified game; messages without game_id identify nothing."""
    return latest_per_key(game_msgs, GAME_KEYS)


def first_of_each(df: DataFrame, column: str, key: Callable[[Column], Column]) -> DataFrame:
    """Replace array ``column`` by its elements whose key did not occur earlier in the list.

    O(n log n) per list and no shuffle: the (key, position) pairs are sorted once (staged
    as a column, so the sort runs once), an element is kept when its predecessor in that
    order has a different key, and the kept elements are put back in list order.
    """
    by_key = f"_{column}_by_key"
    staged = df.withColumn(by_key, F.array_sort(F.transform(
        column, lambda e, i: F.struct(key(e).alias("k"), i.alias("i"), e.alias("e")))))
    ordered = F.col(by_key)
    firsts = F.filter(ordered, lambda x, j: (j == 0) | ~F.get(ordered, j - 1).getField("k").eqNullSafe(x.getField("k")))
    restored = F.array_sort(F.transform(firsts, lambda x: F.struct(x.getField("i").alias("i"), x.getField("e").alias("e"))))
    return staged.withColumn(column, F.transform(restored, lambda x: x.getField("e"))).drop(by_key)


def pct_decimal(col: Column) -> Column:
    """A rate as decimal(6,3), rounded half away from zero; failing the job when it does not fit."""
    return col.cast("decimal(6,3)")


def record_columns(with_points: bool = True) -> list[Column]:
    """conf_* and overall_* columns from the record's conference and overall blocks."""
    cols = []
    for prefix, block in (("conf", "conference"), ("overall", "overall")):
        b = F.col("record").getField(block)
        cols += [b.getField("wins").alias(f"{prefix}_wins"), b.getField("losses").alias(f"{prefix}_losses"),
                 pct_decimal(b.getField("pct")).alias(f"{prefix}_pct")]
        if with_points:
            cols += [b.getField("points_for").alias(f"{prefix}_points_for"),
                     b.getField("points_against").alias(f"{prefix}_points_against")]
    return cols


def fact_team_season(team_msgs: DataFrame) -> DataFrame:
    """Curated team seasons: the newest scrape of each team season, records flattened."""
    return flatten_team_seasons(latest_team_seasons(team_msgs))


def flatten_team_seasons(latest: DataFrame) -> DataFrame:
    """Flatten already-reduced team season messages to the fact_team_season columns."""
    return latest.select("team_key", "gender", "season", "league", "division", "head_coach", *record_columns())


ROSTER_COLUMNS = ("jersey_number", "position", "height_inches", "eligibility", "hometown", "high_school")


def roster_entries(latest: DataFrame) -> DataFrame:
    """One row per distinct listed player of each reduced team season message (first listing wins)."""
    listed = latest.select("team_key", "gender", "season", "scraped_at",
                           F.filter("roster", lambda e: e.getField("person_key").isNotNull()).alias("_listed"))
    firsts = first_of_each(listed, "_listed", lambda e: e.getField("person_key"))
    return firsts.select("team_key", "gender", "season", "scraped_at", F.explode("_listed").alias("e"))


def fact_roster(team_msgs: DataFrame) -> DataFrame:
    """Curated rosters: players listed by the newest scrape of each team season."""
    e = roster_entries(latest_team_seasons(team_msgs))
    return e.select(F.col("e.person_key").alias("person_key"), "gender", "team_key", "season",
                    *[F.col("e." + c).alias(c) for c in ROSTER_COLUMNS],
                    F.lit(None).cast("string").alias("prior_team"))


def dim_player(profile_msgs: DataFrame) -> DataFrame:
    """Curated players: the newest profile of each player, bio flattened."""
    p = latest_profiles(profile_msgs)
    return p.select("person_key", "gender", "full_name",
                    *[F.col("bio").getField(c).alias(c) for c in ("hometown", "position", "height_inches",
                                                                   "high_school")])


STAT_NAMES = tuple(name for name, _ in STAT_LINE_SERVING)


def stat_lines_of(latest_profiles_df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct (season, stat_type) line of reduced profiles, in message types."""
    valid = F.filter("season_stats", lambda e: e.getField("season").isNotNull() & e.getField("stat_type").isNotNull())
    lines = latest_profiles_df.select("person_key", "gender", *extra, valid.alias("_lines"))
    firsts = first_of_each(lines, "_lines",
                           lambda e: F.struct(e.getField("season").alias("s"), e.getField("stat_type").alias("t")))
    exploded = firsts.select("person_key", "gender", *extra, F.explode("_lines").alias("e"))
    stat_cols = [F.lit(None).cast("double").alias(n) if n == "assists_pg" else F.col("e." + n).alias(n)
                 for n in STAT_NAMES]
    return exploded.select("person_key", "gender", *extra, F.col("e.season").alias("season"),
                           F.col("e.stat_type").alias("stat_type"), *stat_cols)


def player_stats_flat(profile_msgs: DataFrame) -> DataFrame:
    """Season stat lines of each player's newest profile, with the message's own types."""
    return stat_lines_of(latest_profiles(profile_msgs))


def conform_types(stats_flat: DataFrame) -> DataFrame:
    """Serving column order and types; rates rounded half away from zero, misfits and NaN NULL."""
    keep = [c for c in stats_flat.columns if c not in STAT_NAMES]
    return stats_flat.select(*keep, *[F.col(n).try_cast(t).alias(n) for n, t in STAT_LINE_SERVING])


def roster_team_of_season(team_msgs: DataFrame) -> DataFrame:
    """(person_key, gender, season) -> team_key of the newest team season whose roster lists the player.

    Several teams can list one player in a season; the team whose scrape is newest wins,
    then the lowest team_key. Reduced to one row per key so that joining it never
    multiplies stat lines.
    """
    latest = latest_team_seasons(team_msgs)
    members = latest.select(
        "team_key", "gender", "season", "scraped_at",
        F.explode(F.array_distinct(F.filter(F.transform("roster", lambda e: e.getField("person_key")),
                                            lambda k: k.isNotNull()))).alias("person_key"))
    pick = first_per_key(members, ["person_key", "gender", "season"],
                         [F.col("scraped_at").desc(), F.col("team_key").asc()])
    return pick.select("person_key", "gender", "season", "team_key")


def with_roster_team(stat_lines: DataFrame, team_msgs: DataFrame) -> DataFrame:
    """Add team_key to stat lines from the rosters (NULL for a season without roster)."""
    team = roster_team_of_season(team_msgs)
    joined = stat_lines.join(team, ["person_key", "gender", "season"], "left")
    head = ["person_key", "gender", "season", "team_key", "stat_type"]
    return joined.select(*head, *[c for c in stat_lines.columns if c not in head])


def fact_player_season_stats(profile_msgs: DataFrame, team_msgs: DataFrame) -> DataFrame:
    """Curated player season stats in serving types, each line with its roster team."""
    return with_roster_team(conform_types(player_stats_flat(profile_msgs)), team_msgs)


def named_stat_lines(profile_msgs: DataFrame, team_msgs: DataFrame) -> DataFrame:
    """``fact_player_season_stats`` with each player's full_name, carried along from the same newest profile."""
    lines = stat_lines_of(latest_profiles(profile_msgs), extra=("full_name",))
    return with_roster_team(conform_types(lines), team_msgs)


def fact_game(game_msgs: DataFrame) -> DataFrame:
    """Curated games: the newest version of each identified game, date parsed.

    winner/loser team keys hold the displayed names as scraped; they need not match the
    team directory, so nothing joins on them.
    """
    g = latest_games(game_msgs)
    return g.select("game_id", "gender", "season", game_date("date_raw").alias("game_date"), "location",
                    F.col("winner_display").alias("winner_team_key"), F.col("loser_display").alias("loser_team_key"),
                    "winner_score", "loser_score", "comment")


def team_schedule_flat(team_msgs: DataFrame) -> DataFrame:
    """Schedule lines of the newest scrape of each team season, numbered from 1."""
    t = latest_team_seasons(team_msgs)
    x = t.select("team_key", "gender", "season", F.posexplode("schedule").alias("pos", "e"))
    fields = ("section", "date_raw", "location", "opponent_raw", "result", "team_score", "opponent_score",
              "score_raw", "comment")
    return x.select("team_key", "gender", "season", (F.col("pos") + 1).cast("int").alias("line"),
                    *[F.col("e." + f).alias(f) for f in fields])


def player_career_flat(profile_msgs: DataFrame) -> DataFrame:
    """Playing-career lines of each player's newest profile, numbered from 1."""
    p = latest_profiles(profile_msgs)
    x = p.select("person_key", "gender", F.posexplode("career").alias("pos", "e"))
    return x.select("person_key", "gender", (F.col("pos") + 1).cast("int").alias("line"),
                    F.col("e.season").alias("season"), F.col("e.team_display").alias("team_display"),
                    F.col("e.team_key").alias("team_key"), F.col("e.gender").alias("team_gender"),
                    *[F.col("e." + f).alias(f) for f in ("jersey_number", "eligibility", "team_finish",
                                                         "league_record", "overall_record")])


def stale_roster_entries(team_msgs: DataFrame) -> DataFrame:
    """Roster entries listed by earlier scrapes but not by the newest one of their team season.

    Upserts never delete, so these are the rows a serving roster keeps showing after a
    player was cut. last_seen is the newest scrape that still listed the player.
    """
    keys = ["person_key", "gender", "team_key", "season"]
    listed = (team_msgs
              .select("team_key", "gender", "season", "scraped_at", F.explode("roster.person_key").alias("person_key"))
              .where(F.col("person_key").isNotNull())
              .groupBy(*keys).agg(F.max("scraped_at").alias("last_seen")))
    current = fact_roster(team_msgs).select(*keys)
    return listed.join(current, keys, "left_anti").select(*keys, "last_seen")


LATEST_GAMES_SQL = """
SELECT * FROM game_msgs WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY scraped_at DESC NULLS LAST,
  schema DESC NULLS LAST, schema_version DESC NULLS LAST, source_url DESC NULLS LAST, gender DESC NULLS LAST,
  season DESC NULLS LAST, date_raw DESC NULLS LAST, location DESC NULLS LAST, winner_display DESC NULLS LAST,
  winner_score DESC NULLS LAST, loser_display DESC NULLS LAST, loser_score DESC NULLS LAST,
  comment DESC NULLS LAST, dt DESC NULLS LAST) = 1
"""

LATEST_TEAM_SEASONS_SQL = """
SELECT * FROM team_season_msgs
QUALIFY row_number() OVER (PARTITION BY team_key, gender, season ORDER BY scraped_at DESC NULLS LAST,
  schema DESC NULLS LAST, schema_version DESC NULLS LAST, source_url DESC NULLS LAST, league DESC NULLS LAST,
  division DESC NULLS LAST, head_coach DESC NULLS LAST, record DESC NULLS LAST, dt DESC NULLS LAST) = 1
"""

LATEST_PROFILES_SQL = """
SELECT * FROM player_profile_msgs
QUALIFY row_number() OVER (PARTITION BY person_key, gender ORDER BY scraped_at DESC NULLS LAST,
  schema DESC NULLS LAST, schema_version DESC NULLS LAST, source_url DESC NULLS LAST, full_name DESC NULLS LAST,
  bio DESC NULLS LAST, dt DESC NULLS LAST) = 1
"""

# Half-away-from-zero rounding of a double at its shortest decimal representation.
PCT_SQL = "CAST(ROUND(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,12)), 3) AS DECIMAL(6,3))"

FACT_TEAM_SEASON_SQL = f"""
WITH t AS ({LATEST_TEAM_SEASONS_SQL})
SELECT team_key, gender, season, league, division, head_coach,
  record.conference.wins AS conf_wins, record.conference.losses AS conf_losses,
  {PCT_SQL.format(x="record.conference.pct")} AS conf_pct,
  record.conference.points_for AS conf_points_for, record.conference.points_against AS conf_points_against,
  record.overall.wins AS overall_wins, record.overall.losses AS overall_losses,
  {PCT_SQL.format(x="record.overall.pct")} AS overall_pct,
  record.overall.points_for AS overall_points_for, record.overall.points_against AS overall_points_against
FROM t
"""

FACT_ROSTER_SQL = f"""
WITH t AS ({LATEST_TEAM_SEASONS_SQL}),
e AS (SELECT team_key, gender, season, u.pos, u.e FROM t,
      (SELECT unnest(t.roster) AS e, generate_subscripts(t.roster, 1) AS pos) u)
SELECT e.person_key, gender, team_key, season, e.jersey_number, e.position, e.height_inches, e.eligibility,
  e.hometown, e.high_school, CAST(NULL AS VARCHAR) AS prior_team
FROM e WHERE e.person_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team_key, gender, season, e.person_key ORDER BY pos) = 1
"""

DIM_PLAYER_SQL = f"""
WITH p AS ({LATEST_PROFILES_SQL})
SELECT person_key, gender, full_name, bio.hometown, bio.position, bio.height_inches, bio.high_school FROM p
"""

_STATS_FLAT_SELECT = """
SELECT person_key, gender, e.season, e.stat_type, e.games_played, e.games_started, e.minutes,
  e.minutes_per_game, e.fg_made, e.fg_attempted, e.fg_pct, e.three_made, e.three_attempted, e.three_pct,
  e.ft_made, e.ft_attempted, e.ft_pct, e.offensive_reb, e.defensive_reb, e.total_rebounds, e.rebounds_pg,
  e.personal_fouls, e.assists, CAST(NULL AS DOUBLE) AS assists_pg, e.turnovers, e.blocks, e.steals, e.points,
  e.points_pg
"""

PLAYER_STATS_FLAT_SQL = f"""
WITH p AS ({LATEST_PROFILES_SQL}),
e AS (SELECT person_key, gender, u.pos, u.e FROM p,
      (SELECT unnest(p.season_stats) AS e, generate_subscripts(p.season_stats, 1) AS pos) u)
{_STATS_FLAT_SELECT}
FROM e WHERE e.season IS NOT NULL AND e.stat_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_key, gender, e.season, e.stat_type ORDER BY pos) = 1
"""

# Rounded decimal that becomes NULL (not an error) when it does not fit; NaN and inf too.
DECIMAL_SQL = ("CASE WHEN isfinite({x}) THEN TRY_CAST(ROUND(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,12)), {s}) "
        "AS DECIMAL({p},{s})) END")

CONFORM_TYPES_SQL = f"""
WITH f AS ({PLAYER_STATS_FLAT_SQL})
SELECT person_key, gender, season, stat_type, games_played, games_started, minutes,
  {DECIMAL_SQL.format(x="minutes_per_game", p=5, s=2)} AS minutes_per_game, fg_made, fg_attempted,
  {DECIMAL_SQL.format(x="fg_pct", p=6, s=3)} AS fg_pct, three_made, three_attempted,
  {DECIMAL_SQL.format(x="three_pct", p=6, s=3)} AS three_pct, ft_made, ft_attempted,
  {DECIMAL_SQL.format(x="ft_pct", p=6, s=3)} AS ft_pct, offensive_reb, defensive_reb, total_rebounds,
  {DECIMAL_SQL.format(x="rebounds_pg", p=5, s=2)} AS rebounds_pg, personal_fouls, assists,
  CAST(NULL AS DECIMAL(5,2)) AS assists_pg, turnovers, blocks, steals, points,
  {DECIMAL_SQL.format(x="points_pg", p=5, s=2)} AS points_pg
FROM f
"""

ROSTER_TEAM_OF_SEASON_SQL = f"""
WITH t AS ({LATEST_TEAM_SEASONS_SQL}),
m AS (SELECT DISTINCT team_key, gender, season, scraped_at, u.e.person_key AS person_key
      FROM t, (SELECT unnest(t.roster) AS e) u WHERE u.e.person_key IS NOT NULL)
SELECT person_key, gender, season, team_key FROM m
QUALIFY row_number() OVER (PARTITION BY person_key, gender, season ORDER BY scraped_at DESC, team_key) = 1
"""

FACT_PLAYER_SEASON_STATS_SQL = f"""
WITH c AS ({CONFORM_TYPES_SQL}), r AS ({ROSTER_TEAM_OF_SEASON_SQL})
SELECT c.person_key, c.gender, c.season, r.team_key, c.stat_type, games_played, games_started, minutes,
  minutes_per_game, fg_made, fg_attempted, fg_pct, three_made, three_attempted, three_pct, ft_made, ft_attempted,
  ft_pct, offensive_reb, defensive_reb, total_rebounds, rebounds_pg, personal_fouls, assists, assists_pg,
  turnovers, blocks, steals, points, points_pg
FROM c LEFT JOIN r ON c.person_key = r.person_key AND c.gender = r.gender AND c.season = r.season
"""

# Leading three-letter word removed, then 'MMM d, yyyy' read strictly.
GAME_DATE_SQL_EXPR = (
    "CASE WHEN regexp_matches(regexp_replace({x}, '^[A-Za-z]{{3}}\\s+', ''), "
    "'^(?i:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{{1,2}}, [0-9]{{4}}$') "
    "THEN CAST(try_strptime(regexp_replace({x}, '^[A-Za-z]{{3}}\\s+', ''), '%b %d, %Y') AS DATE) END"
)

FACT_GAME_SQL = f"""
WITH g AS ({LATEST_GAMES_SQL})
SELECT game_id, gender, season, {GAME_DATE_SQL_EXPR.format(x="date_raw")} AS game_date, location,
  winner_display AS winner_team_key, loser_display AS loser_team_key, winner_score, loser_score, comment
FROM g
"""

TEAM_SCHEDULE_FLAT_SQL = f"""
WITH t AS ({LATEST_TEAM_SEASONS_SQL})
SELECT team_key, gender, season, CAST(u.pos AS INTEGER) AS line, u.e.section, u.e.date_raw, u.e.location,
  u.e.opponent_raw, u.e.result, u.e.team_score, u.e.opponent_score, u.e.score_raw, u.e.comment
FROM t, (SELECT unnest(t.schedule) AS e, generate_subscripts(t.schedule, 1) AS pos) u
"""

PLAYER_CAREER_FLAT_SQL = f"""
WITH p AS ({LATEST_PROFILES_SQL})
SELECT person_key, gender, CAST(u.pos AS INTEGER) AS line, u.e.season, u.e.team_display, u.e.team_key,
  u.e.gender AS team_gender, u.e.jersey_number, u.e.eligibility, u.e.team_finish, u.e.league_record,
  u.e.overall_record
FROM p, (SELECT unnest(p.career) AS e, generate_subscripts(p.career, 1) AS pos) u
"""

STALE_ROSTER_ENTRIES_SQL = f"""
WITH listed AS (
  SELECT u.k AS person_key, gender, team_key, season, max(scraped_at) AS last_seen
  FROM team_season_msgs, (SELECT unnest(team_season_msgs.roster).person_key AS k) u
  WHERE u.k IS NOT NULL GROUP BY ALL),
cur AS ({FACT_ROSTER_SQL})
SELECT l.* FROM listed l ANTI JOIN cur c
  ON l.person_key = c.person_key AND l.gender = c.gender AND l.team_key = c.team_key AND l.season = c.season
"""
