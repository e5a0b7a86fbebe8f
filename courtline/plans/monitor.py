"""Monitoring of the landed log and the pre-publication constraint audit.

The late-arrival report must compare each message with other versions of its key. A
live-polled game can hold a large share of all rows, so versions are never compared
row by row: the rows are first reduced to the newest scrape per (key, landing day),
a small table whose size is keys x days, and each row is then tested against the
prefix maximum of that table. In the join back to the rows, hot (key, day) groups
are salted, so one such group is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.plans import curate
from courtline.schemas import GENDERS, STAT_TYPES, TOPIC_KEYS

TOPICS = ("team_season", "player_profile", "game")


def _key_struct(topic: str) -> Column:
    return F.struct(*[F.col(k) for k in TOPIC_KEYS[topic]])


def _key_present(topic: str) -> Column:
    cond = F.lit(True)
    for k in TOPIC_KEYS[topic]:
        cond = cond & F.col(k).isNotNull()
    return cond


def ingest_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per topic: landed messages, distinct natural keys, and roster entries of team messages."""
    parts = []
    for topic in TOPICS:
        df = tables[topic]
        roster = (F.coalesce(F.sum(F.size("roster")), F.lit(0)).cast("long") if topic == "team_season"
                  else F.lit(None).cast("long"))
        keys = F.count_distinct(F.when(_key_present(topic), _key_struct(topic)))
        parts.append(df.agg(F.count(F.lit(1)).alias("messages"), keys.alias("keys"), roster.alias("roster_entries"))
                     .select(F.lit(topic).alias("topic"), "messages", F.col("keys").cast("long"), "roster_entries"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Tasks over which the rows of one key and landing day are spread when they meet the per-day table.
SALT_BUCKETS = 8


def superseded_flags(df: DataFrame, keys: tuple[str, ...], salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Add ``superseded``: another row of the key has a newer scrape that landed on an earlier day.

    Rows meet a per-(key, day) table of the newest scrape landed before that day. A
    live-polled game can put a large share of all rows into one (key, day) group, so every
    row gets one of ``salt_buckets`` buckets from its own content, and the per-day table is
    repeated per bucket. That table grows with keys and days, so both sides are sorted and
    merged; it is never gathered on the driver to be sent to every task.
    """
    per_day = df.groupBy(*keys, "dt").agg(F.max("scraped_at").alias("_day_newest"))
    w = Window.partitionBy(*keys).orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    prior = (per_day.select(*keys, "dt", F.max("_day_newest").over(w).alias("_newest_before"))
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets)).cast("int"))
    joined = salted.join(prior.hint("merge"), [*keys, "dt", "_salt"], "left").drop("_salt")
    return joined.withColumn("superseded", F.coalesce(F.col("_newest_before") > F.col("scraped_at"), F.lit(False)))


def late_arrivals_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per topic and landing day: messages, late landings and already-superseded landings."""
    parts = []
    for topic in TOPICS:
        keys = TOPIC_KEYS[topic]
        df = tables[topic].select(*keys, "scraped_at", "dt")
        keyed = superseded_flags(df.where(_key_present(topic)), keys)
        unkeyed = df.where(~_key_present(topic)).withColumn("superseded", F.lit(False))
        rows = keyed.select("dt", "scraped_at", "superseded").unionByName(
            unkeyed.select("dt", "scraped_at", "superseded"))
        late = F.col("dt") > F.to_date("scraped_at")
        parts.append(rows.groupBy("dt").agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(late).cast("long").alias("late"),
            F.count_if("superseded").cast("long").alias("superseded"))
            .select(F.lit(topic).alias("topic"), "dt", "messages", "late", "superseded"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_key_cardinality(records: DataFrame, lg_k: int = 14, exact_below: int = 400) -> DataFrame:
    """Per topic and arrival day: estimated distinct keys (HLL sketch) and exact record count.

    A sketch with 2^14 buckets has about 0.8% relative error. Groups whose estimate is
    under ``exact_below`` are counted exactly instead (a second, small pass over only
    those groups), so small counts are never estimated.
    """
    r = records.select("topic", F.to_date("record_ts").alias("dt"), "msg_key", "topic_partition", "record_offset")
    est = r.groupBy("topic", "dt").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("msg_key", lg_k)).alias("_est"),
        F.count(F.lit(1)).alias("records"))
    small = est.where(F.col("_est") < exact_below).select("topic", "dt")
    exact = (r.join(small, ["topic", "dt"], "left_semi")
             .select("topic", "dt", "msg_key").distinct()
             .groupBy("topic", "dt").agg(F.count(F.lit(1)).alias("_exact")))
    out = est.join(exact, ["topic", "dt"], "left")
    return out.select("topic", "dt", F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("approx_keys"),
                      "records")


def schedule_record_check(team_msgs: DataFrame) -> DataFrame:
    """Scraped records beside the wins and losses counted from the same scrape's schedule lines.

    For the newest scrape of each team season: W and L results over all schedule lines
    and over lines in the conference section, next to the overall and conference
    records. ``matches`` is true when both pairs agree, false when either differs, NULL
    when a record block is missing. Counting happens inside each row (no shuffle).
    """
    t = curate.latest_team_seasons(team_msgs)

    def count(result: str, section: str | None = None) -> Column:
        def keep(x: Column) -> Column:
            cond = x.getField("result") == result
            return cond & (x.getField("section") == section) if section else cond
        return F.size(F.filter("schedule", keep)).cast("int")

    out = t.select(
        "team_key", "gender", "season",
        count("W").alias("schedule_wins"), count("L").alias("schedule_losses"),
        F.col("record.overall.wins").alias("overall_wins"), F.col("record.overall.losses").alias("overall_losses"),
        count("W", "conference").alias("conf_schedule_wins"), count("L", "conference").alias("conf_schedule_losses"),
        F.col("record.conference.wins").alias("conf_wins"), F.col("record.conference.losses").alias("conf_losses"))
    matches = ((F.col("schedule_wins") == F.col("overall_wins")) & (F.col("schedule_losses") == F.col("overall_losses"))
               & (F.col("conf_schedule_wins") == F.col("conf_wins"))
               & (F.col("conf_schedule_losses") == F.col("conf_losses")))
    return out.withColumn("matches", matches)


def _bad_gender(c: Column) -> Column:
    return ~F.coalesce(c.isin(*GENDERS), F.lit(False))


def _over_1000(c: Column) -> Column:
    return F.coalesce(~F.isnan(c) & (F.abs(c) >= 1000), F.lit(False))


AUDIT_RULES = ("dim_team_key", "dim_player_name", "dim_player_gender", "fact_game_gender",
               "fact_team_season_season", "fact_team_season_team", "fact_team_season_pct", "fact_stats_type",
               "fact_stats_range", "fact_game_required")

# Rules whose failure stops a refresh. Rows that break one of the others are kept out of what is published.
BLOCKING_RULES = ("dim_team_key",)

STAT_RANGE_COLUMNS = ("fg_pct", "three_pct", "ft_pct", "minutes_per_game", "rebounds_pg", "assists_pg", "points_pg")


def row_key(key_cols) -> Column:
    """The key of a row as JSON text."""
    return F.to_json(F.struct(*[F.col(k) for k in key_cols]))


def _findings(df: DataFrame, rules: dict[str, Column], key_cols) -> DataFrame:
    """(rule, row_key, row_values) for every rule a row breaks, from one pass over ``df``."""
    broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules.items()]), lambda r: r.isNotNull())
    values = F.to_json(F.struct(*[c for c in df.columns if not c.startswith("_")]))
    return df.select(F.explode(broken).alias("rule"), row_key(key_cols).alias("row_key"), values.alias("row_values"))


def without_offenders(rows: DataFrame, offenders: DataFrame, rule_prefix: str, key_cols) -> DataFrame:
    """``rows`` without those that ``offenders`` names, by key, for a rule that begins with ``rule_prefix``."""
    named = offenders.where(F.col("rule").startswith(rule_prefix)).select("row_key")
    return rows.join(named, row_key(key_cols) == named["row_key"], "left_anti")


def audit_offenders(team_msgs: DataFrame, profile_msgs: DataFrame, game_msgs: DataFrame, league_teams: DataFrame,
                    season_calendar: DataFrame) -> DataFrame:
    """Every row that breaks a serving constraint, as (rule, row_key, row_values).

    Each curated table is computed once and checked against all of its rules in the
    same pass; the directory tables it is checked against are small dimensions.
    """
    team_key_counts = league_teams.groupBy("team_key", "gender").agg(F.count(F.lit(1)).alias("_n"))
    dup_teams = league_teams.join(team_key_counts.where("_n > 1"), ["team_key", "gender"], "left_semi")
    players = curate.dim_player(profile_msgs)
    games = curate.fact_game(game_msgs)
    latest = curate.latest_team_seasons(team_msgs)
    ts = (latest.select("team_key", "gender", "season", "league", "division", "head_coach", "record", F.col("record.conference.pct").alias("_cp"),
                        F.col("record.overall.pct").alias("_op"))
          .join(season_calendar.select("season", F.lit(True).alias("_known_season")).distinct(), ["season"], "left")
          .join(league_teams.select("team_key", "gender", F.lit(True).alias("_known_team")).distinct(),
                ["team_key", "gender"], "left"))
    stats = curate.player_stats_flat(profile_msgs)
    range_bad = F.lit(False)
    for c in STAT_RANGE_COLUMNS:
        range_bad = range_bad | _over_1000(F.col(c))
    parts = [
        _findings(dup_teams, {"dim_team_key": F.lit(True)}, ("team_key", "gender")),
        _findings(players, {"dim_player_name": F.col("full_name").isNull(),
                            "dim_player_gender": _bad_gender(F.col("gender"))}, ("person_key", "gender")),
        _findings(games, {"fact_game_gender": _bad_gender(F.col("gender")),
                          "fact_game_required": F.col("gender").isNull() | F.col("season").isNull()}, ("game_id",)),
        _findings(ts, {"fact_team_season_season": F.col("_known_season").isNull(),
                       "fact_team_season_team": F.col("_known_team").isNull(),
                       "fact_team_season_pct": _over_1000(F.col("_cp")) | _over_1000(F.col("_op"))},
                  ("team_key", "gender", "season")),
        _findings(stats, {"fact_stats_type": ~F.coalesce(F.col("stat_type").isin(*STAT_TYPES), F.lit(False)),
                          "fact_stats_range": range_bad}, ("person_key", "gender", "season", "stat_type")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_audit(offenders: DataFrame, spark) -> DataFrame:
    """One row per rule, always present: violations and whether the rule passed."""
    rules = spark.createDataFrame([(r,) for r in AUDIT_RULES], "rule string")
    counts = offenders.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    out = rules.join(counts, ["rule"], "left")
    v = F.coalesce(F.col("violations"), F.lit(0)).cast("long")
    return out.select("rule", v.alias("violations"), (v == 0).alias("passed"))


# --- DuckDB statements of what the monitoring jobs return -------------------------------------

INGEST_COUNTS_SQL = """
SELECT 'team_season' AS topic, count(*) AS messages, count(DISTINCT (team_key, gender, season)) AS keys,
  sum(len(roster)) AS roster_entries FROM team_season_msgs
UNION ALL
SELECT 'player_profile', count(*), count(DISTINCT (person_key, gender)) FILTER (WHERE person_key IS NOT NULL
  AND gender IS NOT NULL), NULL FROM player_profile_msgs
UNION ALL
SELECT 'game', count(*), count(DISTINCT game_id), NULL FROM game_msgs
"""

LATE_ARRIVALS_REPORT_SQL = """
WITH t AS (
  SELECT 'team_season' AS topic, CASE WHEN team_key IS NOT NULL AND gender IS NOT NULL AND season IS NOT NULL
    THEN team_key || chr(1) || gender || chr(1) || season END AS k, scraped_at, dt FROM team_season_msgs
  UNION ALL SELECT 'player_profile', CASE WHEN person_key IS NOT NULL AND gender IS NOT NULL
    THEN person_key || chr(1) || gender END, scraped_at, dt FROM player_profile_msgs
  UNION ALL SELECT 'game', game_id, scraped_at, dt FROM game_msgs),
r AS (SELECT t.topic, t.dt, t.scraped_at, t.k IS NOT NULL AND EXISTS (
  SELECT 1 FROM t s WHERE s.topic = t.topic AND s.k = t.k AND s.scraped_at > t.scraped_at AND s.dt < t.dt) AS sup
  FROM t)
SELECT topic, dt, count(*) AS messages, count(*) FILTER (WHERE dt > CAST(timezone('UTC', scraped_at) AS DATE)) AS late,
  count(*) FILTER (WHERE sup) AS superseded FROM r GROUP BY ALL
"""

# Exact distinct keys: the sketch is exact for the small per-day groups of the test folders.
INGEST_KEY_CARDINALITY_SQL = """
SELECT topic, CAST(timezone('UTC', record_ts) AS DATE) AS dt, CAST(count(DISTINCT msg_key) AS DOUBLE) AS approx_keys,
  count(*) AS records FROM topic_records GROUP BY ALL
"""

_STAT_FLAT = curate.PLAYER_STATS_FLAT_SQL
_GENDER_BAD = "NOT coalesce({c} IN ('MBB', 'WBB'), false)"
_OVER = "coalesce(NOT isnan({c}) AND abs({c}) >= 1000, false)"

CONSTRAINT_AUDIT_SQL = f"""
WITH dup AS (SELECT count(*) AS n FROM league_teams l JOIN (SELECT team_key, gender FROM league_teams
    GROUP BY ALL HAVING count(*) > 1) d USING (team_key, gender)),
p AS ({curate.DIM_PLAYER_SQL}),
g AS ({curate.FACT_GAME_SQL}),
t AS ({curate.LATEST_TEAM_SEASONS_SQL}),
s AS ({_STAT_FLAT}),
counts AS (
  SELECT 'dim_team_key' AS rule, (SELECT n FROM dup) AS violations
  UNION ALL SELECT 'dim_player_name', (SELECT count(*) FROM p WHERE full_name IS NULL)
  UNION ALL SELECT 'dim_player_gender', (SELECT count(*) FROM p WHERE {_GENDER_BAD.format(c="gender")})
  UNION ALL SELECT 'fact_game_gender', (SELECT count(*) FROM g WHERE {_GENDER_BAD.format(c="gender")})
  UNION ALL SELECT 'fact_team_season_season', (SELECT count(*) FROM t WHERE season NOT IN
    (SELECT season FROM season_calendar WHERE season IS NOT NULL))
  UNION ALL SELECT 'fact_team_season_team', (SELECT count(*) FROM t ANTI JOIN league_teams l
    ON t.team_key = l.team_key AND t.gender = l.gender)
  UNION ALL SELECT 'fact_team_season_pct', (SELECT count(*) FROM t WHERE
    {_OVER.format(c="record.conference.pct")} OR {_OVER.format(c="record.overall.pct")})
  UNION ALL SELECT 'fact_stats_type', (SELECT count(*) FROM s WHERE
    NOT coalesce(stat_type IN ('regular', 'playoff', 'national', 'overall'), false))
  UNION ALL SELECT 'fact_stats_range', (SELECT count(*) FROM s WHERE {_OVER.format(c="fg_pct")}
    OR {_OVER.format(c="three_pct")} OR {_OVER.format(c="ft_pct")} OR {_OVER.format(c="minutes_per_game")}
    OR {_OVER.format(c="rebounds_pg")} OR {_OVER.format(c="assists_pg")} OR {_OVER.format(c="points_pg")})
  UNION ALL SELECT 'fact_game_required', (SELECT count(*) FROM g WHERE gender IS NULL OR season IS NULL))
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM counts
"""

SCHEDULE_RECORD_CHECK_SQL = f"""
WITH t AS ({curate.LATEST_TEAM_SEASONS_SQL}),
c AS (SELECT team_key, gender, season,
  CAST(len(list_filter(schedule, lambda x: x.result = 'W')) AS INTEGER) AS schedule_wins,
  CAST(len(list_filter(schedule, lambda x: x.result = 'L')) AS INTEGER) AS schedule_losses,
  record.overall.wins AS overall_wins, record.overall.losses AS overall_losses,
  CAST(len(list_filter(schedule, lambda x: x.result = 'W' AND x.section = 'conference')) AS INTEGER) AS conf_schedule_wins,
  CAST(len(list_filter(schedule, lambda x: x.result = 'L' AND x.section = 'conference')) AS INTEGER) AS conf_schedule_losses,
  record.conference.wins AS conf_wins, record.conference.losses AS conf_losses FROM t)
SELECT *, schedule_wins = overall_wins AND schedule_losses = overall_losses AND conf_schedule_wins = conf_wins
  AND conf_schedule_losses = conf_losses AS matches FROM c
"""
