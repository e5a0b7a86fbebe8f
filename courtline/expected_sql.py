"""DuckDB statements that state what each query returns, keyed by job name.

Each statement reads the stored tables registered as views under their own names and
is kept beside the job it describes; this module only gathers them so that tests can
compare every job with its statement.
"""

from __future__ import annotations

from courtline import jobs
from courtline.operators import quality
from courtline.plans import columns, coverage, curate, extract, games, history, ingest, load, monitor, players, scrapes, serve
from courtline.sources import messages
from courtline.streaming import topics

_G, _S, _L, _STAT = jobs.DEFAULT_GENDER, jobs.DEFAULT_SEASON, jobs.DEFAULT_LEAGUE, jobs.DEFAULT_STAT

# SQL forms of the data-chosen defaults of jobs.default_team, default_roster_team and default_player.
_DEFAULT_TEAM = "(SELECT min(team_key) FROM league_teams WHERE gender = @gender@ AND league = @league@)"
_DEFAULT_ROSTER_TEAM = f"""(SELECT min(team_key) FROM ({curate.FACT_ROSTER_SQL})
  WHERE gender = @gender@ AND season = @season@)"""
_DEFAULT_PLAYER = f"""(SELECT min(person_key) FROM ({curate.PLAYER_STATS_FLAT_SQL})
  WHERE gender = @gender@ AND stat_type = 'regular')"""


def naive_utc(sql: str, *columns: str) -> str:
    """The statement with its zone-aware timestamp columns given as naive UTC timestamps, as Spark returns them."""
    repl = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({repl}) FROM ({sql})"


def _serving(sql: str, **params) -> str:
    return serve.bind_sql(sql, gender=_G, season=_S, league=_L, stat_col=_STAT, **params)


def expected_sql() -> dict[str, str]:
    return {
        "latest_per_key": naive_utc(curate.LATEST_GAMES_SQL, "scraped_at"),
        "fact_team_season": curate.FACT_TEAM_SEASON_SQL,
        "fact_roster": curate.FACT_ROSTER_SQL,
        "dim_player": curate.DIM_PLAYER_SQL,
        "player_stats_flat": curate.PLAYER_STATS_FLAT_SQL,
        "fact_game": curate.FACT_GAME_SQL,
        "conform_types": curate.CONFORM_TYPES_SQL,
        "fact_player_season_stats": curate.FACT_PLAYER_SEASON_STATS_SQL,
        "team_schedule_flat": curate.TEAM_SCHEDULE_FLAT_SQL,
        "player_career_flat": curate.PLAYER_CAREER_FLAT_SQL,
        "stale_roster_entries": naive_utc(curate.STALE_ROSTER_ENTRIES_SQL, "last_seen"),
        "team_game_log": games.TEAM_GAME_LOG_SQL,
        "game_changes": scrapes.GAME_CHANGES_SQL,
        "games_without_id": scrapes.GAMES_WITHOUT_ID_SQL,
        "returning_production": players.RETURNING_PRODUCTION_SQL,
        "scrape_fill_report": history.SCRAPE_FILL_REPORT_SQL,
        "log_compaction": history.LOG_COMPACTION_SQL,
        "seasons": serve.SEASONS_SQL,
        "teams": _serving(serve.TEAMS_SQL),
        "standings": _serving(serve.STANDINGS_SQL),
        "standings_by_division": _serving(serve.STANDINGS_BY_DIVISION_SQL),
        "display_columns": _serving(serve.DISPLAY_COLUMNS_SQL),
        "team_detail": _serving(serve.TEAM_DETAIL_SQL.replace("@team_key@", _DEFAULT_TEAM)),
        "team_roster": _serving(serve.TEAM_ROSTER_SQL.replace("@team_key@", _DEFAULT_ROSTER_TEAM)),
        "leaders": _serving(serve.LEADERS_SQL, n=20),
        "leader_ranks": _serving(serve.LEADER_RANKS_SQL, n=25),
        "leaderboard_snapshot": _serving(serve.LEADERBOARD_SNAPSHOT_SQL, n=20),
        "recent_games": _serving(serve.RECENT_GAMES_SQL, n=200),
        "standings_view": _serving(serve.STANDINGS_VIEW_SQL),
        "leaders_view": serve.LEADERS_VIEW_SQL,
        "player_regular_seasons": _serving(serve.PLAYER_REGULAR_SEASONS_SQL.replace("@person_key@", _DEFAULT_PLAYER)),
        "player_detail": _serving(serve.PLAYER_DETAIL_SQL.replace("@person_key@", _DEFAULT_PLAYER)),
        "height_columns": columns.HEIGHT_COLUMNS_SQL,
        "game_date_column": columns.GAME_DATE_COLUMN_SQL,
        "page_quarantine": extract.PAGE_QUARANTINE_SQL,
        "page_targets": serve.bind_sql(ingest.PAGE_TARGETS_SQL, base=jobs.DEFAULT_BASE_URL, season=_S, league=_L),
        "crawl_coverage": serve.bind_sql(coverage.CRAWL_COVERAGE_SQL, base=jobs.DEFAULT_BASE_URL),
        "roster_links": coverage.ROSTER_LINKS_SQL,
        "profile_targets": serve.bind_sql(ingest.PROFILE_TARGETS_SQL, base=jobs.DEFAULT_BASE_URL),
        "ingest_counts": monitor.INGEST_COUNTS_SQL,
        "schedule_record_check": monitor.SCHEDULE_RECORD_CHECK_SQL,
        "late_arrivals_report": monitor.LATE_ARRIVALS_REPORT_SQL,
        "ingest_key_cardinality": monitor.INGEST_KEY_CARDINALITY_SQL,
        "constraint_audit": monitor.CONSTRAINT_AUDIT_SQL,
        "keyed_upsert": naive_utc(load.KEYED_UPSERT_SQL, "scraped_at"),
        "serving_upsert": naive_utc(load.SERVING_UPSERT_SQL, "scraped_at"),
        "serving_stage_write": naive_utc(load.SERVING_STAGE_WRITE_SQL, "scraped_at"),
        "snapshot_write": load.SNAPSHOT_WRITE_SQL,
        "incremental_refresh": load.INCREMENTAL_REFRESH_SQL,
        "seed_dimensions": load.SEED_DIMENSIONS_SQL,
        "serving_scan": naive_utc(_serving(load.SERVING_SCAN_SQL), "scraped_at"),
        "insert_if_absent": load.INSERT_IF_ABSENT_SQL,
        "season_quality_gate": _serving(quality.SEASON_QUALITY_GATE_SQL),
        "raw_scan": naive_utc(messages.RAW_SCAN_SQL, "scraped_at"),
        "message_validation": messages.MESSAGE_VALIDATION_SQL,
        "raw_landing": topics.RAW_LANDING_SQL,
        "topic_subscribe": naive_utc(topics.TOPIC_SUBSCRIBE_SQL, "scraped_at"),
        "streaming_latest_games": naive_utc(topics.STREAMING_LATEST_GAMES_SQL, "scraped_at"),
        "streaming_ingest_counts": topics.STREAMING_INGEST_COUNTS_SQL,
    }
