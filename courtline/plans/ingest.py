"""Ingest: which pages to collect, and stored pages turned into keyed messages.

Each message is assembled from one page's structure with array expressions only
(roster, schedule and stat lists are built inside the row), so turning pages into
messages needs no shuffle. Pages that are empty or lack what their kind needs are
set apart with their reason and never stop the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.latest import first_per_key
from courtline.plans import curate, extract, serve
from courtline.schemas import GENDERS, STAT_TYPES, TOPIC_DDL, struct_type
from courtline.sources import messages, storage


def page_targets(league_teams: DataFrame, base: str, season: str, league: str) -> DataFrame:
    """Pages to collect for a season: a league schedule page per gender, a page per gender and seeded team."""
    spark = league_teams.sparkSession
    genders = spark.createDataFrame([(g,) for g in GENDERS], "gender string")
    games = genders.select(
        F.lit("game").alias("kind"), "gender", F.lit(league).alias("entity_key"),
        F.concat(F.lit(f"{base}/seasongames.php?Gender="), F.col("gender"), F.lit(f"&Season={season}&League={league}"))
        .alias("url"))
    teams = league_teams.where((F.col("league") == F.lit(league)) & F.col("gender").isin(*GENDERS))
    team_pages = teams.select(
        F.lit("team_season").alias("kind"), "gender", F.col("team_key").alias("entity_key"),
        F.concat(F.lit(f"{base}/teamseason.php?Gender="), F.col("gender"), F.lit(f"&Season={season}&Team="),
                 F.col("team_key")).alias("url"))
    return games.unionByName(team_pages)


def season_targets(league_teams: DataFrame, season_calendar: DataFrame, base: str) -> DataFrame:
    """The addresses of ``page_targets`` for every league of the directory and every season of the calendar."""
    seasons = F.explode(season_calendar.agg(F.collect_set("season")).scalar()).alias("season")
    leagues = league_teams.select("league").distinct().select("league", F.explode(F.array(*[F.lit(g) for g in GENDERS])).alias("gender"))
    games = leagues.select("gender", "league", seasons).select(F.lit("game").alias("kind"), F.concat(
        F.lit(f"{base}/seasongames.php?Gender="), "gender", F.lit("&Season="), "season", F.lit("&League="), "league").alias("url"))
    teams = league_teams.where(F.col("gender").isin(*GENDERS) & F.col("league").isNotNull()).select("gender", "team_key", seasons)
    return games.unionByName(teams.select(F.lit("team_season").alias("kind"), F.concat(
        F.lit(f"{base}/teamseason.php?Gender="), "gender", F.lit("&Season="), "season", F.lit("&Team="), "team_key").alias("url")))


def profile_targets(team_msgs: DataFrame, base: str) -> DataFrame:
    """Each distinct player listed in any roster (all versions), with the profile page to collect."""
    listed = team_msgs.select("gender", F.explode("roster.person_key").alias("person_key"))
    listed = listed.where(F.col("person_key").isNotNull() & (F.col("person_key") != "")).distinct()
    return listed.select("person_key", "gender", F.concat(
        F.lit(f"{base}/person.php?Gender="), F.col("gender"), F.lit("&Person="), F.col("person_key")).alias("url"))


# --- message assembly ------------------------------------------------------------------

def _strip_field(arr: Column, drop: str) -> Column:
    """Elements of an array of structs without the field ``drop``."""
    return F.transform(arr, lambda e: e.dropFields(drop))


TEAM_STAT_TABLES = "_team_stat_tables"


def _team_stat_list(k: int) -> Column:
    t = F.get(F.col(TEAM_STAT_TABLES), k)
    rows = F.transform(extract.rows_after_header(t), lambda x: extract.padded(x.getField("row").getField("cells"), 20))
    kept = F.filter(rows, lambda c: F.get(c, 0) != "")
    built = F.transform(kept, lambda c: F.struct(F.get(c, 0).alias("player_name"),
                                                 *extract.typed_stat_fields(c, extract.TEAM_STAT_CELLS)))
    return F.coalesce(built, F.array())


_STATS_ORDER = ("games_played", "minutes", "minutes_per_game", "three_made", "three_attempted", "three_pct",
                "fg_made", "fg_attempted", "fg_pct", "ft_made", "ft_attempted", "ft_pct", "offensive_reb",
                "defensive_reb", "total_rebounds", "rebounds_pg", "personal_fouls", "assists", "turnovers", "blocks",
                "steals", "points", "points_pg")


def _player_stat_list() -> Column:
    labels = F.array(*[F.lit(s) for s in STAT_TYPES])

    def lines_of(t: Column, k: Column) -> Column:
        rows = F.transform(extract.rows_after_header(t),
                           lambda x: extract.padded(x.getField("row").getField("cells"), 19))
        kept = F.filter(rows, lambda c: (F.get(c, 0) != "") & ~F.lower(F.get(c, 0)).startswith("total"))

        def line(c: Column) -> Column:
            typed = extract.typed_stat_map(c, extract.PLAYER_STAT_CELLS)
            stats = [typed.get(n, F.lit(None).cast("int")).alias(n) for n in _STATS_ORDER]
            return F.struct(F.get(c, 0).alias("season"), F.get(labels, k).alias("stat_type"),
                            typed["games_started"].alias("games_started"), *stats)
        return F.transform(kept, line)

    return F.coalesce(F.flatten(F.transform(extract.stat_tables(), lines_of)), F.array())


def team_season_docs(team_pages: DataFrame, league_codes) -> DataFrame:
    """One nested team_season message per team page structure.

    The record row, schedule rows and the two stat tables are staged as columns first,
    so each table search runs once per page.
    """
    staged = extract.with_schedule_rows(extract.with_record_cells(team_pages)).withColumn(
        TEAM_STAT_TABLES, F.slice(extract.matching_tables(extract.is_team_stat_table), 1, 2))
    body = staged.select(
        F.lit("team_season").alias("schema"), F.lit(1).alias("schema_version"), "source_url", "scraped_at",
        F.col("entity_key").alias("team_key"), "gender", "season", *extract.team_header_columns(league_codes),
        extract.record_struct().alias("record"),
        _strip_field(extract.roster_array(), "row_pos").alias("roster"),
        _strip_field(extract.schedule_array(), "line").alias("schedule"),
        _team_stat_list(0).alias("season_stats_overall"), _team_stat_list(1).alias("season_stats_league"))
    return body.select(*[f.name for f in struct_type(TOPIC_DDL["team_season"]).fields])


def player_profile_docs(profile_pages: DataFrame) -> DataFrame:
    """One nested player_profile message per profile page structure."""
    bio = F.struct(*extract.bio_columns())
    career = F.transform(extract.career_array(), lambda e: F.struct(
        e.getField("season").alias("season"), e.getField("team_display").alias("team_display"),
        e.getField("team_key").alias("team_key"), e.getField("team_gender").alias("gender"),
        e.getField("jersey_number").alias("jersey_number"), e.getField("eligibility").alias("eligibility"),
        e.getField("team_finish").alias("team_finish"), e.getField("league_record").alias("league_record"),
        e.getField("overall_record").alias("overall_record")))
    return profile_pages.select(
        F.lit("player_profile").alias("schema"), F.lit(1).alias("schema_version"), "source_url", "scraped_at",
        F.col("entity_key").alias("person_key"), "gender", extract.player_name_column().alias("full_name"),
        bio.alias("bio"), career.alias("career"), _player_stat_list().alias("season_stats"))


def game_docs(game_pages: DataFrame) -> DataFrame:
    """One game message per row of each league schedule page structure."""
    g = extract.league_games(game_pages, extra=("scraped_at",))
    return g.select(F.lit("game").alias("schema"), F.lit(1).alias("schema_version"), "source_url", "scraped_at",
                    "gender", "season", "game_id", "date_raw", "location", "winner_display", "winner_score",
                    "loser_display", "loser_score", "comment")


def page_ingest(pages: DataFrame, league_codes, quarantine_root: str | None = None) -> DataFrame:
    """Stored pages to keyed topic records; empty and failing pages set apart with their reason."""
    tagged = extract.with_page_status(pages)
    if quarantine_root:
        storage.write_version(tagged.where(F.col("status") != "parsed"), quarantine_root, partition_by=("status",))
    good = tagged.where(F.col("status") == "parsed").drop("status", "error")
    cols = ["page_id", "kind", "source_url", "gender", "season", "entity_key", "scraped_at", "html"]

    def structure(kind: str) -> DataFrame:
        # Filter before the Python pass: it is opaque to the optimizer, so a filter after
        # it would not stop other kinds' pages from being read.
        return extract.read_structure(good.where(F.col("kind") == kind).select(*cols))

    team = team_season_docs(structure("team_season"), league_codes)
    prof = player_profile_docs(structure("player_profile"))
    games = game_docs(structure("game"))
    return (messages.envelope(team, "team_season").unionByName(messages.envelope(prof, "player_profile"))
            .unionByName(messages.envelope(games, "game")))


# --- standings straight from pages -----------------------------------------------------

def standings_from_pages(pages: DataFrame, league_teams: DataFrame, league_codes, gender: str, season: str,
                         league: str) -> DataFrame:
    """League table from the newest stored page of each team season, records read from the page."""
    team_pages = pages.where((F.col("kind") == "team_season") & (F.col("html") != "")
                             & (F.col("gender") == F.lit(gender)) & (F.col("season") == F.lit(season)))
    # Only ids and times are shuffled to find the newest pages; the markup stays where it was read.
    order = [F.col("scraped_at").desc(), F.col("page_id").desc()]
    keys = ["entity_key", "gender", "season"]
    newest = first_per_key(team_pages.select(*keys, "scraped_at", "page_id"), keys, order).select("page_id")
    s = extract.read_structure(team_pages.join(newest, "page_id", "left_semi").select("page_id", "scraped_at", *keys, "html"))
    rec = extract.with_record_cells(s).select(
        "page_id", "scraped_at", "entity_key", F.col("entity_key").alias("team_key"), "gender", "season",
        *extract.team_header_columns(league_codes), extract.record_struct().alias("record"))
    # A page stored twice still gives one row.
    return serve.standings(curate.flatten_team_seasons(first_per_key(rec, keys, order)), league_teams, gender, season, league)


PAGE_TARGETS_SQL = """
SELECT 'game' AS kind, g AS gender, @league@ AS entity_key,
  @base@ || '/seasongames.php?Gender=' || g || '&Season=' || @season@ || '&League=' || @league@ AS url
FROM (VALUES ('MBB'), ('WBB')) v(g)
UNION ALL
SELECT 'team_season', gender, team_key,
  @base@ || '/teamseason.php?Gender=' || gender || '&Season=' || @season@ || '&Team=' || team_key
FROM league_teams WHERE league = @league@ AND gender IN ('MBB', 'WBB')
"""

PROFILE_TARGETS_SQL = """
SELECT DISTINCT u.k AS person_key, gender, @base@ || '/person.php?Gender=' || gender || '&Person=' || u.k AS url
FROM team_season_msgs, (SELECT unnest(team_season_msgs.roster).person_key AS k) u
WHERE u.k IS NOT NULL AND u.k <> ''
"""
