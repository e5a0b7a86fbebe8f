"""Loading curated data into serving tables.

Serving tables are versioned table folders (``sources.storage``): every load writes a
new version that becomes live when its commit marker is written, so a load is all or
nothing, a failed load leaves the previous version live, and a load may read the live
version of the table it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.latest import latest_per_key
from courtline.operators.merge import check_unique, insert_if_absent, keyed_upsert
from courtline.plans import curate
from courtline.schemas import DIM_SEASON_DDL, DIM_TEAM_DDL, struct_type
from courtline.sources import storage

FACT_GAME_DDL = ("game_id string, gender string, season string, game_date date, location string, "
                 "winner_team_key string, loser_team_key string, winner_score int, loser_score int, comment string")


def snapshot_write(games: DataFrame, root: str) -> DataFrame:
    """Replace the curated game snapshot at ``root`` (folders by season, then gender) and read it back."""
    storage.write_version(games, root, partition_by=("season", "gender"))
    back = storage.read_current(games.sparkSession, root, schema=struct_type(
        "game_id string, game_date date, location string, winner_team_key string, loser_team_key string, "
        "winner_score int, loser_score int, comment string, season string, gender string"))
    return back.select(*[f.name for f in struct_type(FACT_GAME_DDL).fields])


def stage_team_seasons(fact: DataFrame, staging_root: str, run_ts: str) -> DataFrame:
    """Write curated team seasons with scraped_at = run_ts into a fresh staging table; read it back.

    Each call writes a new staging version, so the staging table holds exactly this
    run's rows, never rows appended to an earlier run's.
    """
    staged = fact.withColumn("scraped_at", F.lit(run_ts).cast("timestamp"))
    path = storage.write_version(staged, staging_root)
    return fact.sparkSession.read.parquet(path)


TEAM_SEASON_KEYS = ("team_key", "gender", "season")


def serving_upsert(spark: SparkSession, target: DataFrame | None, source: DataFrame, serving_root: str,
                   run_ts: str, keys: tuple[str, ...] = TEAM_SEASON_KEYS) -> DataFrame:
    """Merge ``source`` into a serving table on its keys in one step, never deleting rows.

    The rows are merged into the live version under ``serving_root``; ``target`` is what
    serving held before its first load there (None: nothing). Duplicate source keys fail
    the load before anything is written. The source is first written to a staging
    version, which is removed again whether or not the load succeeds; the merged table
    becomes live when its version commits. Rerunning with the same source gives the same
    table, scraped_at included.
    """
    check_unique(source, keys)
    staged_path = storage.write_version(source, serving_root.rstrip("/") + "_stage")
    try:
        staged = spark.read.parquet(staged_path)
        live = storage.read_current(spark, serving_root)
        if live is None:
            first = staged.withColumn("scraped_at", F.lit(run_ts).cast("timestamp")).limit(0)
            live = first if target is None else target
        merged = keyed_upsert(live, staged, keys, insert_defaults={"scraped_at": F.lit(run_ts).cast("timestamp")},
                              check=False)
        return spark.read.parquet(storage.write_version(merged, serving_root))
    finally:
        storage.remove_own(spark, staged_path)


def serving_scan(spark: SparkSession, serving: DataFrame, gender: str, season: str) -> DataFrame:
    """Serving rows for gender and season, both bound as query parameters (never spliced into text)."""
    return spark.sql("SELECT * FROM {serving} WHERE gender = :gender AND season = :season",
                     args={"gender": gender, "season": season}, serving=serving)


def seed_dimensions(spark: SparkSession, teams: DataFrame, seasons: DataFrame, root: str) -> DataFrame:
    """Seed dim_team (upsert on team_key, gender) and dim_season (insert when absent) under ``root``.

    Seeding again with the same input changes nothing; a changed league, division or
    display name overwrites the stored one; an existing season keeps its years.
    """
    team_root, season_root = root.rstrip("/") + "/dim_team", root.rstrip("/") + "/dim_season"
    team_src = teams.select(*[f.name for f in struct_type(DIM_TEAM_DDL).fields]).distinct()
    current = storage.read_current(spark, team_root) or spark.createDataFrame([], struct_type(DIM_TEAM_DDL))
    storage.write_version(keyed_upsert(current, team_src, ("team_key", "gender")), team_root)
    season_src = seasons.select(*[f.name for f in struct_type(DIM_SEASON_DDL).fields]).distinct()
    cur_seasons = storage.read_current(spark, season_root) or spark.createDataFrame([], struct_type(DIM_SEASON_DDL))
    storage.write_version(insert_if_absent(cur_seasons, season_src, ("season",)), season_root)
    return storage.read_current(spark, team_root)


def seasons_seen(*message_tables: DataFrame) -> DataFrame:
    """Distinct well-formed seasons of messages, with their years."""
    s = None
    for t in message_tables:
        part = t.select("season")
        s = part if s is None else s.unionByName(part)
    s = s.where(F.col("season").rlike(r"^[0-9]{4}-[0-9]{2}\z")).distinct()
    start = F.substring("season", 1, 4).cast("int")
    return s.select("season", start.alias("start_year"), (start + 1).alias("end_year"))


# --- incremental curation ----------------------------------------------------------------

# Columns of a team season message that curation and its version order need (lists are not kept).
TEAM_STATE_COLUMNS = ("schema", "schema_version", "source_url", "scraped_at", "team_key", "gender", "season",
                      "league", "division", "head_coach", "record", "dt")


def fold_newest(new: DataFrame, keys: tuple[str, ...], state_root: str) -> DataFrame:
    """Fold new messages into the stored newest version of every key, and read the state back.

    The result equals the newest version over all messages ever folded: an older one that
    lands late never replaces the stored version. Folding a message twice changes nothing.
    """
    state = storage.read_current(new.sparkSession, state_root)
    combined = new if state is None else state.select(*new.columns).unionByName(new)
    storage.write_version(latest_per_key(combined, keys), state_root)
    return storage.read_current(new.sparkSession, state_root)


def landed_between(msgs: DataFrame, since=None, until=None) -> DataFrame:
    """Messages whose landing day is in [since, until); None leaves an end open."""
    if since is not None:
        msgs = msgs.where(F.col("dt") >= F.lit(since).cast("date"))
    if until is not None:
        msgs = msgs.where(F.col("dt") < F.lit(until).cast("date"))
    return msgs


def incremental_team_seasons(team_msgs: DataFrame, state_root: str, since=None, until=None) -> DataFrame:
    """Curated team seasons after folding the messages landed in [since, until) into stored state.

    The state holds each key's newest message without its lists. Only landing days in the
    window are read.
    """
    new = landed_between(team_msgs, since, until).select(*TEAM_STATE_COLUMNS)
    return curate.flatten_team_seasons(fold_newest(new, curate.TEAM_KEYS, state_root))


# --- DuckDB statements of what the load jobs return -------------------------------------------

# The run timestamp the registered load jobs stamp, as a DuckDB literal.
RUN_TS_SQL = "TIMESTAMPTZ '2026-03-01 06:00:00+00'"

_FACT_COLUMNS = ("league", "division", "head_coach", "conf_wins", "conf_losses", "conf_pct", "conf_points_for",
                 "conf_points_against", "overall_wins", "overall_losses", "overall_pct", "overall_points_for",
                 "overall_points_against")


def _upsert_sql(supplied: tuple[str, ...]) -> str:
    cols = []
    for c in _FACT_COLUMNS:
        if c in supplied:
            cols.append(f"CASE WHEN s.team_key IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}")
        else:
            cols.append(f"t.{c}")
    return (f"WITH s AS ({curate.FACT_TEAM_SEASON_SQL})\n"
            "SELECT coalesce(t.team_key, s.team_key) AS team_key, coalesce(t.gender, s.gender) AS gender, "
            "coalesce(t.season, s.season) AS season, " + ", ".join(cols) + ", "
            f"CASE WHEN t.team_key IS NOT NULL THEN t.scraped_at ELSE {RUN_TS_SQL} END AS scraped_at "
            "FROM loaded_team_seasons t FULL OUTER JOIN s "
            "ON t.team_key = s.team_key AND t.gender = s.gender AND t.season = s.season")


KEYED_UPSERT_SQL = _upsert_sql(("league", "division", "head_coach"))
SERVING_UPSERT_SQL = _upsert_sql(_FACT_COLUMNS)
SERVING_STAGE_WRITE_SQL = f"SELECT *, {RUN_TS_SQL} AS scraped_at FROM ({curate.FACT_TEAM_SEASON_SQL})"
SNAPSHOT_WRITE_SQL = curate.FACT_GAME_SQL
INCREMENTAL_REFRESH_SQL = curate.FACT_TEAM_SEASON_SQL
SEED_DIMENSIONS_SQL = "SELECT DISTINCT team_key, gender, league, division, display_name FROM league_teams"
SERVING_SCAN_SQL = "SELECT * FROM loaded_team_seasons WHERE gender = @gender@ AND season = @season@"

INSERT_IF_ABSENT_SQL = """
WITH s AS (SELECT DISTINCT season FROM (SELECT season FROM team_season_msgs UNION ALL SELECT season FROM game_msgs)
  WHERE regexp_full_match(season, '[0-9]{4}-[0-9]{2}'))
SELECT * FROM season_calendar
UNION ALL
SELECT season, CAST(substr(season, 1, 4) AS INTEGER), CAST(substr(season, 1, 4) AS INTEGER) + 1 FROM s
WHERE season NOT IN (SELECT season FROM season_calendar)
"""
