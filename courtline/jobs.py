"""Runnable jobs: each reads the tables of one data folder and returns a DataFrame.

Every function takes ``(spark, folder)`` plus keyword parameters with defaults, reads
the stored tables it needs from ``folder`` and hands them to the DataFrame-level code
in ``courtline.plans`` and ``courtline.streaming``. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import merge, quality
from courtline.plans import columns, coverage, curate, export, extract, games, history, ingest, load, monitor, players, refresh, scrapes, serve
from courtline.session import ensure_utc, scratch_path
from courtline.sources import messages, storage
from courtline.sources.tables import read_table, table_path
from courtline.streaming import topics


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of ``folder``; the session is pinned to UTC first (all jobs work in UTC)."""
    ensure_utc(spark)
    return read_table(spark, folder, name)


# --- curation -------------------------------------------------------------------------

def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of every game in the landed game log."""
    return curate.latest_games(_t(spark, folder, "game_msgs"))


def fact_team_season(spark: SparkSession, folder: str) -> DataFrame:
    """Curated team seasons: the newest scrape of each team season with its conference and overall records."""
    return curate.fact_team_season(_t(spark, folder, "team_season_msgs"))


def fact_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rosters: one row per player listed by the newest scrape of each team season."""
    return curate.fact_roster(_t(spark, folder, "team_season_msgs"))


def roster_links(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Who the roster entries without a link are; the curated rosters with the players found are written under ``root``."""
    team_msgs = _t(spark, folder, "team_season_msgs")
    found = coverage.roster_links(team_msgs, _t(spark, folder, "player_profile_msgs"))
    links = spark.read.parquet(storage.write_version(found, scratch_path(spark, "roster-links")))
    storage.write_version(coverage.with_found_players(team_msgs, links), root or scratch_path(spark, "curated-rosters"))
    return links


def dim_player(spark: SparkSession, folder: str) -> DataFrame:
    """Curated players: each player's newest profile with name and bio."""
    return curate.dim_player(_t(spark, folder, "player_profile_msgs"))


def player_stats_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Season stat lines of each player's newest profile, in the message's own types."""
    return curate.player_stats_flat(_t(spark, folder, "player_profile_msgs"))


def fact_game(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Curated games: the newest version of each identified game, from the snapshot written under ``root``."""
    return load.snapshot_write(curate.fact_game(_t(spark, folder, "game_msgs")), root or scratch_path(spark, "curated-games"))


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Player stat lines in serving order and types, rates rounded to fixed decimals."""
    return curate.conform_types(curate.player_stats_flat(_t(spark, folder, "player_profile_msgs")))


def fact_player_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Curated player stat lines in serving types, each with the team whose roster lists the player."""
    return curate.fact_player_season_stats(_t(spark, folder, "player_profile_msgs"),
                                           _t(spark, folder, "team_season_msgs"))


def team_schedule_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule lines of the newest scrape of each team season."""
    return curate.team_schedule_flat(_t(spark, folder, "team_season_msgs"))


def player_career_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Playing-career lines of each player's newest profile."""
    return curate.player_career_flat(_t(spark, folder, "player_profile_msgs"))


def stale_roster_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Roster entries earlier scrapes listed but the newest scrape of the team season dropped."""
    return curate.stale_roster_entries(_t(spark, folder, "team_season_msgs"))


# --- serving --------------------------------------------------------------------------
# With ``published``, the output root of a refresh, a query reads the tables published there
# instead of building them from the folder's messages.

# Parameters the registered serving queries run with.
DEFAULT_GENDER = "MBB"
DEFAULT_SEASON = "2025-26"
DEFAULT_LEAGUE = "MCC"
DEFAULT_STAT = "points_pg"


def _smallest(df: DataFrame, col: str):
    """The smallest non-NULL value of ``col`` (one scalar computed by an aggregate)."""
    return df.agg(F.min(col)).first()[0]


def default_team(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER, league: str = DEFAULT_LEAGUE):
    """First seeded team (by key) of a league and gender: the team shown when none is chosen."""
    t = _t(spark, folder, "league_teams")
    return _smallest(t.where((F.col("gender") == gender) & (F.col("league") == league)), "team_key")


def default_roster_team(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER,
                        season: str = DEFAULT_SEASON):
    """First team (by key) with a listed player that season: the roster shown when none is chosen."""
    t = _t(spark, folder, "team_season_msgs").where((F.col("gender") == gender) & (F.col("season") == season))
    return _smallest(curate.fact_roster(t), "team_key")


def default_player(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER):
    """First player (by key) with a regular-season line: the player shown when none is chosen."""
    s = curate.player_stats_flat(_t(spark, folder, "player_profile_msgs").where(F.col("gender") == gender))
    return _smallest(s.where(F.col("stat_type") == "regular"), "person_key")


def seasons(spark: SparkSession, folder: str) -> DataFrame:
    """The season list, newest first."""
    return serve.seasons(_t(spark, folder, "season_calendar"))


def teams(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """One league's teams of one gender, by division and name."""
    return serve.teams(_t(spark, folder, "league_teams"), gender, league)


def _curated(job, spark: SparkSession, folder: str, published: str | None) -> DataFrame:
    """The curated table that ``job`` builds from messages, or as a refresh under ``published`` left it."""
    ensure_utc(spark)
    return refresh.published_table(spark, published, job.__name__) if published else job(spark, folder)


def _named_stat_lines(spark: SparkSession, folder: str, published: str | None) -> DataFrame:
    """Curated stat lines with player names, for the leaderboards."""
    if published:
        return serve.with_names(_curated(fact_player_season_stats, spark, folder, published),
                                _curated(dim_player, spark, folder, published))
    return curate.named_stat_lines(_t(spark, folder, "player_profile_msgs"), _t(spark, folder, "team_season_msgs"))


def standings(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER, season: str = DEFAULT_SEASON,
              league: str = DEFAULT_LEAGUE, published: str | None = None) -> DataFrame:
    """League table for one gender and season, by division and conference win percentage."""
    return serve.standings(_curated(fact_team_season, spark, folder, published), _t(spark, folder, "league_teams"),
                           gender, season, league)


def standings_by_division(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER, season: str = DEFAULT_SEASON,
                          league: str = DEFAULT_LEAGUE, published: str | None = None) -> DataFrame:
    """The league table grouped by division in standings order."""
    return serve.standings_by_division(standings(spark, folder, gender, season, league, published))


def display_columns(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER, season: str = DEFAULT_SEASON,
                    league: str = DEFAULT_LEAGUE, published: str | None = None) -> DataFrame:
    """The league table as display text (fixed decimals, em dashes, W-L strings)."""
    return serve.display_columns(standings(spark, folder, gender, season, league, published))


def team_detail(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER, team_key: str | None = None,
                season: str = DEFAULT_SEASON, published: str | None = None) -> DataFrame:
    """One team's directory entry with coach and record for a season."""
    team_key = team_key if team_key is not None else default_team(spark, folder, gender)
    return serve.team_detail(_t(spark, folder, "league_teams"), _curated(fact_team_season, spark, folder, published),
                             gender, team_key, season)


def team_roster(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER, team_key: str | None = None,
                season: str = DEFAULT_SEASON, published: str | None = None) -> DataFrame:
    """A team's roster for one season with player names, by jersey number as text."""
    team_key = team_key if team_key is not None else default_roster_team(spark, folder, gender, season)
    return serve.team_roster(_curated(fact_roster, spark, folder, published), _curated(dim_player, spark, folder, published),
                             gender, team_key, season)


def leaders(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER, season: str = DEFAULT_SEASON,
            stat: str = DEFAULT_STAT, league: str = DEFAULT_LEAGUE, n: int = 20, published: str | None = None) -> DataFrame:
    """Top players of one gender, season and league by a regular-season statistic."""
    return serve.leaders(_named_stat_lines(spark, folder, published), _t(spark, folder, "league_teams"),
                         gender, season, stat, league, n)


def leader_ranks(spark: SparkSession, folder: str, stat: str = DEFAULT_STAT, league: str = DEFAULT_LEAGUE,
                 n: int = 25, published: str | None = None) -> DataFrame:
    """The n best of every gender and season for one statistic, numbered without shared ranks."""
    return serve.leader_ranks(_named_stat_lines(spark, folder, published), _t(spark, folder, "league_teams"), stat, league, n)


def leaderboard_snapshot(spark: SparkSession, folder: str, n: int = 20, published: str | None = None) -> DataFrame:
    """Top 20 of every league, gender, season and allowed statistic in one pass."""
    return serve.leaderboard_snapshot(_named_stat_lines(spark, folder, published), _t(spark, folder, "league_teams"), n)


def recent_games(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER, season: str = DEFAULT_SEASON,
                 n: int = 200, published: str | None = None) -> DataFrame:
    """The most recent games of one gender and season, undated games last."""
    table = refresh.published_table(spark, published, "fact_game") if published else curate.fact_game(_t(spark, folder, "game_msgs"))
    return serve.recent_games(table, gender, season, n)


def standings_view(spark: SparkSession, folder: str, league: str = DEFAULT_LEAGUE, published: str | None = None) -> DataFrame:
    """Every team season of one league with display name and scraped division."""
    return serve.standings_view(_curated(fact_team_season, spark, folder, published), _t(spark, folder, "league_teams"), league)


def leaders_view(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    """Every regular-season stat line with the player's name."""
    return serve.leaders_view(_named_stat_lines(spark, folder, published))


def player_regular_seasons(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER,
                           person_key: str | None = None, published: str | None = None) -> DataFrame:
    """One player's regular-season lines, newest season first."""
    person_key = person_key if person_key is not None else default_player(spark, folder, gender)
    return serve.player_regular_seasons(_curated(fact_player_season_stats, spark, folder, published), gender, person_key)


def player_detail(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER,
                  person_key: str | None = None, published: str | None = None) -> DataFrame:
    """One player's directory row with every stat line nested, newest season first."""
    person_key = person_key if person_key is not None else default_player(spark, folder, gender)
    return serve.player_detail(_curated(dim_player, spark, folder, published),
                               _curated(fact_player_season_stats, spark, folder, published), gender, person_key)


# --- seasons compared ------------------------------------------------------------------

def team_game_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's finished games with opponent, score, running record and streak."""
    return games.team_game_log(_t(spark, folder, "game_msgs"), _t(spark, folder, "league_teams"))


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's strength per season from scoring margins and opponents."""
    return games.team_ratings(_t(spark, folder, "game_msgs"), _t(spark, folder, "league_teams"))


def game_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change to a game between two scrapes, with the old and the new value."""
    return scrapes.game_changes(_t(spark, folder, "game_msgs"))


def games_without_id(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Games that arrive without an id; those that have none anywhere join the curated games written under ``root``."""
    game_msgs = _t(spark, folder, "game_msgs")
    found = scrapes.games_without_id(game_msgs, _t(spark, folder, "league_teams"))
    load.snapshot_write(scrapes.with_games_without_id(curate.fact_game(game_msgs), found), root or scratch_path(spark, "curated-games"))
    return found


def game_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The home team's chance to win each game, from earlier results only, beside the outcome."""
    return scrapes.game_forecast(_t(spark, folder, "game_msgs"), _t(spark, folder, "league_teams"))


def player_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Projected points per game for every player's following season, beside the outcome."""
    return players.player_projection(_t(spark, folder, "player_profile_msgs"), _t(spark, folder, "season_calendar"))


def returning_production(spark: SparkSession, folder: str) -> DataFrame:
    """How much of last season's roster, minutes and points each team has back."""
    return players.returning_production(_t(spark, folder, "team_season_msgs"), _t(spark, folder, "player_profile_msgs"),
                                        _t(spark, folder, "season_calendar"))


# --- the log and the serving tables over time --------------------------------------------

def serving_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each refresh wrote to the serving team seasons and what it replaced."""
    return history.serving_history(_t(spark, folder, "team_season_msgs"), _t(spark, folder, "loaded_team_seasons"))


def log_compaction(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rewrite the landed log without repeats and small files; rows per topic and day before and after."""
    return history.log_compaction(_msg_tables(spark, folder), root or scratch_path(spark, "compacted-log"))


def scrape_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often each message field is filled per scrape day."""
    return history.scrape_fill_report(_msg_tables(spark, folder))


def dashboard_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the curated tables and the data of every dashboard page built from them."""
    messages_by_topic = _msg_tables(spark, folder)
    tables = refresh.curated_tables(*[messages_by_topic[topic] for topic in ("team_season", "player_profile", "game")])
    directories = {name: _t(spark, folder, name) for name in ("league_teams", "season_calendar")}
    return export.dashboard_export(tables | directories, root or scratch_path(spark, "dashboard"))


# --- page extraction ------------------------------------------------------------------

ROSTER_LABELS = extract.ROSTER_HEADER


def _pages(spark: SparkSession, folder: str, kind: str | None = None) -> DataFrame:
    """The stored pages, optionally of one kind."""
    pages = _t(spark, folder, "web_pages")
    return extract.pages_of_kind(pages, kind) if kind else pages


def _structure(spark: SparkSession, folder: str, kind: str | None = None) -> DataFrame:
    """Page structure of the stored pages (of one kind); only html and the needed columns reach Python."""
    return extract.read_structure(_pages(spark, folder, kind).select("page_id", "html"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: visible text joined by spaces and by newlines, and its bold texts."""
    return _structure(spark, folder).select("page_id", "text", "lines", "bold")


def page_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every table row of every page with its cell texts and links."""
    return extract.table_rows(_structure(spark, folder))


def table_by_header(spark: SparkSession, folder: str, labels=ROSTER_LABELS) -> DataFrame:
    """Per page, the first table whose header row mentions every label."""
    return extract.table_by_header(_structure(spark, folder), labels)


def league_codes(spark: SparkSession, folder: str) -> Column:
    """League codes of the team directory, looked up when the job runs."""
    return extract.league_codes(_t(spark, folder, "league_teams"))


def team_header(spark: SparkSession, folder: str) -> DataFrame:
    """Head coach, league and division from the text of each team page."""
    return extract.team_header(_structure(spark, folder, "team_season"), league_codes(spark, folder))


def team_record(spark: SparkSession, folder: str) -> DataFrame:
    """Conference, national and overall records from each team page's record table."""
    return extract.team_record(_structure(spark, folder, "team_season"))


def team_roster_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Roster entries of each team page with the player key from the name link."""
    return extract.team_roster_rows(_structure(spark, folder, "team_season"))


def team_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule games of each team page, each tagged with its section."""
    return extract.team_schedule(_structure(spark, folder, "team_season"))


def section_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every schedule-table row of each team page with the section it stands under."""
    return extract.section_fill(_structure(spark, folder, "team_season"))


def team_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Overall and league player stat tables of each team page as typed rows."""
    return extract.team_player_stats(_structure(spark, folder, "team_season"))


def player_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's name read from their profile page."""
    return extract.player_name(_structure(spark, folder, "player_profile"))


def player_bio(spark: SparkSession, folder: str) -> DataFrame:
    """Hometown, position, height and high school read from each profile page."""
    return extract.player_bio(_structure(spark, folder, "player_profile"))


def player_career(spark: SparkSession, folder: str) -> DataFrame:
    """Playing-career rows of each profile page with team key and gender from the link."""
    return extract.player_career(_structure(spark, folder, "player_profile"))


def player_stat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Season stat lines of each profile page, stat tables labelled by their order."""
    return extract.player_stat_lines(_structure(spark, folder, "player_profile"))


def table_ordinal_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Stat tables of each profile page labelled by order; beyond the fourth dropped."""
    return extract.table_ordinal_labels(_structure(spark, folder, "player_profile"))


def league_games(spark: SparkSession, folder: str) -> DataFrame:
    """One game per row of each league schedule page, with the game id from its links."""
    pages = _pages(spark, folder, "game").select("page_id", "source_url", "gender", "season", "html")
    return extract.league_games(extract.read_structure(pages))


def page_quarantine(spark: SparkSession, folder: str, quarantine_root: str | None = None) -> DataFrame:
    """Status of every stored page; pages set aside are written with their reason under ``quarantine_root``."""
    pages = _t(spark, folder, "web_pages")
    storage.write_version(extract.pages_set_aside(pages), quarantine_root or scratch_path(spark, "page-quarantine"))
    return extract.page_status(pages)


# --- cell and column cleaning -----------------------------------------------------------

def _cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every table cell of every stored page."""
    return extract.table_cells(_structure(spark, folder))


def clean_int_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every table cell read as a whole number where it holds one."""
    return columns.clean_int_columns(_cells(spark, folder))


def clean_float_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every table cell read as a decimal number, percent signs dropped without rescaling."""
    return columns.clean_float_columns(_cells(spark, folder))


def split_pair_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every 'a-b' table cell split into two whole numbers."""
    return columns.split_pair_columns(_cells(spark, folder))


def link_key_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Person, team, gender and game keys of every distinct link on the pages."""
    return columns.link_key_columns(_structure(spark, folder))


def height_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct height text in inches and back in display form."""
    return columns.height_columns(_t(spark, folder, "team_season_msgs"), _t(spark, folder, "player_profile_msgs"))


def game_date_column(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw game date text parsed into a date."""
    return columns.game_date_column(_t(spark, folder, "game_msgs"))


# --- messages and topics --------------------------------------------------------------

# Run timestamp stamped on messages without scraped_at, when the caller gives none.
DEFAULT_RUN_TS = "2026-03-01 06:00:00"


def message_envelope(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Game messages as keyed JSON records, a missing scrape time stamped with run_ts."""
    return messages.envelope(_t(spark, folder, "game_msgs"), "game", run_ts).select(
        "topic", "msg_key", "value")


def topic_publish(spark: SparkSession, folder: str, run_ts: str | None = None) -> DataFrame:
    """All three message types as keyed JSON records routed to their topics."""
    return messages.topic_records(_t(spark, folder, "team_season_msgs"), _t(spark, folder, "player_profile_msgs"),
                                  _t(spark, folder, "game_msgs"), run_ts)


def raw_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The landed game log decoded with the game schema; unreadable lines kept visible."""
    return messages.raw_scan(_t(spark, folder, "topic_records"), "game")


def message_validation(spark: SparkSession, folder: str, quarantine_root: str | None = None) -> DataFrame:
    """Status of every distinct record, validated once and written by status.

    The written table keeps each quarantined record's value and reason under
    ``status=quarantined``; valid records keep only their identity.
    """
    checked = messages.validate(_t(spark, folder, "topic_records"))
    quarantine_root = quarantine_root or scratch_path(spark, "message-validation")
    kept = checked.withColumn("msg_value", F.when(F.col("status") == "quarantined", F.col("msg_value")))
    path = storage.write_version(kept, quarantine_root, partition_by=("status",))
    return spark.read.parquet(path).select("topic", "topic_partition", "record_offset", "status", "reason")


# --- merges, loads and gates ------------------------------------------------------------

def keyed_upsert(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Serving team seasons after upserting the curated league, division and coach."""
    source = curate.fact_team_season(_t(spark, folder, "team_season_msgs")).select(
        "team_key", "gender", "season", "league", "division", "head_coach")
    return merge.keyed_upsert(_t(spark, folder, "loaded_team_seasons"), source, load.TEAM_SEASON_KEYS,
                              insert_defaults={"scraped_at": F.lit(run_ts).cast("timestamp")})


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """The season list plus well-formed seasons seen in messages that it lacks."""
    seen = load.seasons_seen(_t(spark, folder, "team_season_msgs"), _t(spark, folder, "game_msgs"))
    return merge.insert_if_absent(_t(spark, folder, "season_calendar"), seen, ("season",))


def seed_dimensions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Seed the team directory and season list into the serving dimensions; dim_team read back."""
    root = root or scratch_path(spark, "serving-dims")
    return load.seed_dimensions(spark, _t(spark, folder, "league_teams"), _t(spark, folder, "season_calendar"), root)


def snapshot_write(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the curated game snapshot (folders by season and gender) and read it back."""
    root = root or scratch_path(spark, "fact-game-snapshot")
    return load.snapshot_write(curate.fact_game(_t(spark, folder, "game_msgs")), root)


def serving_stage_write(spark: SparkSession, folder: str, staging_root: str | None = None,
                        run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Curated team seasons written into a fresh staging table and read back."""
    staging_root = staging_root or scratch_path(spark, "team-seasons-stage")
    return load.stage_team_seasons(curate.fact_team_season(_t(spark, folder, "team_season_msgs")), staging_root,
                                   run_ts)


def serving_upsert(spark: SparkSession, folder: str, serving_root: str | None = None,
                   run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Merge curated team seasons into the serving table; the merged table read back."""
    serving_root = serving_root or scratch_path(spark, "team-seasons")
    return load.serving_upsert(spark, _t(spark, folder, "loaded_team_seasons"),
                               curate.fact_team_season(_t(spark, folder, "team_season_msgs")), serving_root, run_ts)


def serving_scan(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER,
                 season: str = DEFAULT_SEASON) -> DataFrame:
    """Serving team-season rows for a gender and season bound as parameters."""
    return load.serving_scan(spark, _t(spark, folder, "loaded_team_seasons"), gender, season)


def season_quality_gate(spark: SparkSession, folder: str, season: str = DEFAULT_SEASON) -> DataFrame:
    """The gate row; raises QualityGateError after reporting when the season has no team rows."""
    return quality.enforce(quality.season_gate(_t(spark, folder, "loaded_team_seasons"), season),
                           f"season quality gate for {season}")


def constraint_audit(spark: SparkSession, folder: str, findings_root: str | None = None) -> DataFrame:
    """One row per rule; the offending rows are written, named by rule and key, under ``findings_root``."""
    offenders = monitor.audit_offenders(_t(spark, folder, "team_season_msgs"), _t(spark, folder, "player_profile_msgs"),
                                        _t(spark, folder, "game_msgs"), _t(spark, folder, "league_teams"),
                                        _t(spark, folder, "season_calendar"))
    findings_root = findings_root or scratch_path(spark, "audit-findings")
    path = storage.write_version(offenders, findings_root)
    return monitor.constraint_audit(spark.read.parquet(path), spark)


def incremental_refresh(spark: SparkSession, folder: str, cutoff: str | None = None,
                        state_root: str | None = None) -> DataFrame:
    """Two runs: landing days before the cutoff, then only days on or after it, folded into stored state."""
    msgs = _t(spark, folder, "team_season_msgs")
    if cutoff is None:
        bounds = msgs.agg(F.min("dt"), F.max("dt")).first()
        cutoff = str(bounds[0] + (bounds[1] - bounds[0]) / 2) if bounds[0] is not None else "1970-01-01"
    state_root = state_root or scratch_path(spark, "team-season-state")
    load.incremental_team_seasons(msgs, state_root, until=cutoff)
    return load.incremental_team_seasons(_t(spark, folder, "team_season_msgs"), state_root, since=cutoff)


# --- monitoring ---------------------------------------------------------------------------

def _msg_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three landed message tables by topic."""
    return {"team_season": _t(spark, folder, "team_season_msgs"),
            "player_profile": _t(spark, folder, "player_profile_msgs"), "game": _t(spark, folder, "game_msgs")}


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed messages, distinct keys and roster entries per message type."""
    return monitor.ingest_counts(_msg_tables(spark, folder))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and landing day: messages, late landings and already-superseded landings."""
    return monitor.late_arrivals_report(_msg_tables(spark, folder))


def schedule_record_check(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped records beside wins and losses counted from the same scrape's schedule."""
    return monitor.schedule_record_check(_t(spark, folder, "team_season_msgs"))


def ingest_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys and exact records per topic and arrival day."""
    return monitor.ingest_key_cardinality(_t(spark, folder, "topic_records"))


# --- collection targets and page messages -------------------------------------------------

DEFAULT_BASE_URL = "https://hoops.stats.example"


def page_targets(spark: SparkSession, folder: str, base: str = DEFAULT_BASE_URL, season: str = DEFAULT_SEASON,
                 league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Pages to collect for a season: league schedules and one page per seeded team."""
    return ingest.page_targets(_t(spark, folder, "league_teams"), base, season, league)


def profile_targets(spark: SparkSession, folder: str, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Each distinct rostered player once, with the profile page to collect."""
    return ingest.profile_targets(_t(spark, folder, "team_season_msgs"), base)


def crawl_coverage(spark: SparkSession, folder: str, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every page that should be held: when it was last fetched well and how often it has failed since."""
    return coverage.crawl_coverage(_t(spark, folder, "web_pages"), _t(spark, folder, "league_teams"),
                                   _t(spark, folder, "season_calendar"), _t(spark, folder, "team_season_msgs"), base)


def _parsed_structure(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Page structure of the pages of one kind whose status is parsed."""
    pages = extract.with_page_status(_pages(spark, folder, kind))
    return extract.read_structure(pages.where(F.col("status") == "parsed").drop("status", "error"))


def team_season_docs(spark: SparkSession, folder: str) -> DataFrame:
    """One nested team_season message per parsed team page."""
    return ingest.team_season_docs(_parsed_structure(spark, folder, "team_season"), league_codes(spark, folder))


def player_profile_docs(spark: SparkSession, folder: str) -> DataFrame:
    """One nested player_profile message per parsed profile page."""
    return ingest.player_profile_docs(_parsed_structure(spark, folder, "player_profile"))


def page_ingest(spark: SparkSession, folder: str, quarantine_root: str | None = None) -> DataFrame:
    """Every stored page turned into keyed topic records; bad pages set apart."""
    quarantine_root = quarantine_root or scratch_path(spark, "page-quarantine")
    return ingest.page_ingest(_t(spark, folder, "web_pages"), league_codes(spark, folder), quarantine_root)


def standings_from_pages(spark: SparkSession, folder: str, gender: str = DEFAULT_GENDER,
                         season: str = DEFAULT_SEASON, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """League table read straight from the newest stored team pages."""
    return ingest.standings_from_pages(_t(spark, folder, "web_pages"), _t(spark, folder, "league_teams"),
                                       league_codes(spark, folder), gender, season, league)


# --- streaming ------------------------------------------------------------------------------

def _records_source(folder: str) -> str:
    """Path of the stored broker records, read as a stream."""
    return table_path(folder, "topic_records")


def raw_landing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Drain the topic stream into the raw log and read the landed records back."""
    root = root or scratch_path(spark, "raw-landing")
    stream = topics.file_record_stream(spark, _records_source(folder))
    topics.await_all(topics.land_raw(stream, root + "/raw", root + "/checkpoint"))
    return topics.read_landed(spark, root + "/raw")


def topic_subscribe(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Drain the topic stream into typed rows per topic and decoded envelopes; the envelopes read back."""
    root = root or scratch_path(spark, "topic-subscribe")
    stream = topics.file_record_stream(spark, _records_source(folder))
    topics.await_all([*topics.land_typed(stream, root + "/typed", root + "/typed_checkpoints"),
                      topics.subscribe(stream, root + "/out", root + "/checkpoint")])
    return topics.read_subscribed(spark, root + "/out")


def streaming_latest_games(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Drain the topic stream into the newest version of every game and read it back."""
    root = root or scratch_path(spark, "latest-games")
    stream = topics.file_record_stream(spark, _records_source(folder))
    topics.await_all(topics.latest_games(stream, root + "/table", root + "/checkpoint"))
    return topics.read_latest_games(spark, root + "/table")


def streaming_ingest_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Drain the topic stream into running counts per topic and arrival day."""
    root = root or scratch_path(spark, "ingest-counts")
    stream = topics.file_record_stream(spark, _records_source(folder))
    topics.await_all(topics.ingest_counts(stream, root + "/table", root + "/checkpoint"))
    return topics.read_ingest_counts(spark, root + "/table")


# --- refresh runs -----------------------------------------------------------------------------

def curate_refresh(spark: SparkSession, folder: str, out_root: str | None = None,
                   run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Rebuild, audit and publish the curated tables; the run report."""
    out_root = out_root or scratch_path(spark, "curate-refresh")
    report = refresh.curate_refresh(spark, _t(spark, folder, "team_season_msgs"),
                                    _t(spark, folder, "player_profile_msgs"), _t(spark, folder, "game_msgs"),
                                    _t(spark, folder, "league_teams"), _t(spark, folder, "season_calendar"),
                                    _t(spark, folder, "loaded_team_seasons"), out_root, run_ts)
    return report.frame(spark)


def daily_refresh(spark: SparkSession, folder: str, out_root: str | None = None, run_ts: str = DEFAULT_RUN_TS,
                  season: str = DEFAULT_SEASON) -> DataFrame:
    """The scheduled run (pages, stream, curate, publish, gate); the run report."""
    out_root = out_root or scratch_path(spark, "daily-refresh")
    return refresh.daily_refresh(spark, _t(spark, folder, "web_pages"), _records_source(folder),
                                 _t(spark, folder, "team_season_msgs"), _t(spark, folder, "player_profile_msgs"),
                                 _t(spark, folder, "game_msgs"), _t(spark, folder, "league_teams"),
                                 _t(spark, folder, "season_calendar"), _t(spark, folder, "loaded_team_seasons"),
                                 league_codes(spark, folder), out_root, run_ts, season)
