"""Refresh runs: the scheduled pipeline that rebuilds, audits and publishes.

``curate_refresh`` rebuilds the curated tables from the whole landed log, audits them,
and only when every blocking rule passes writes their snapshots and merges them into the
serving tables. Rows that break another rule are kept out and written apart. ``daily_refresh`` first ingests stored pages and drains
the topic stream into the landed log, folds what is new into the stored newest version of
every record, runs ``curate_refresh`` over those, then applies the season quality gate. So
its work follows the new messages and the number of records, not the length of the history.
Each returns a small report (one row per step) and raises ``QualityGateError`` when asked to
fail loudly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.quality import QualityGateError, season_gate
from courtline.plans import curate, ingest, load, monitor
from courtline.schemas import TOPIC_DDL, TOPIC_KEYS
from courtline.sources import messages, storage
from courtline.streaming import topics

LANDING_DAYS_DDL = "topic string, newest_day date"
REPORT_DDL = "step string, target string, rows bigint, status string, detail string"


@dataclass
class Report:
    rows: list = field(default_factory=list)

    def add(self, step: str, target: str, rows: int | None, status: str, detail: str | None = None) -> None:
        self.rows.append((step, target, rows, status, detail))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, REPORT_DDL)


# Curated tables with their serving table and its key, in loading order.
CURATED = {
    "fact_team_season": ("team_seasons", ("team_key", "gender", "season")),
    "fact_roster": ("rosters", ("person_key", "gender", "team_key", "season")),
    "dim_player": ("players", ("person_key", "gender")),
    "fact_player_season_stats": ("player_season_stats", ("person_key", "gender", "season", "stat_type")),
    "fact_game": ("games", ("game_id",)),
}


# What the audit rules of each curated table begin with.
RULES_OF = {"fact_player_season_stats": "fact_stats"} | {name: name for name in ("fact_team_season", "dim_player", "fact_game")}


def curated_tables(team_msgs: DataFrame, profile_msgs: DataFrame, game_msgs: DataFrame,
                   offenders: DataFrame | None = None) -> dict[str, DataFrame]:
    """The curated tables by name, without the rows that ``offenders`` of an audit names."""
    def sound(name: str, rows: DataFrame) -> DataFrame:
        return rows if offenders is None else monitor.without_offenders(rows, offenders, RULES_OF[name] + "_", CURATED[name][1])

    return {
        # Filtered before its rates are made decimals: a rate that breaks a rule doesn't fit.
        "fact_team_season": curate.flatten_team_seasons(sound("fact_team_season", curate.latest_team_seasons(team_msgs))),
        "fact_roster": curate.fact_roster(team_msgs),
        "dim_player": sound("dim_player", curate.dim_player(profile_msgs)),
        "fact_player_season_stats": sound("fact_player_season_stats", curate.fact_player_season_stats(profile_msgs, team_msgs)),
        "fact_game": sound("fact_game", curate.fact_game(game_msgs)),
    }


def published_table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The curated table ``name`` as the last refresh under ``out_root`` published it."""
    nothing = [spark.createDataFrame([], TOPIC_DDL[topic]) for topic in topics.TOPICS]
    schema = curated_tables(*nothing)[name].schema
    table = storage.read_current(spark, f"{out_root.rstrip('/')}/snapshots/{name}", schema=schema)
    if table is None:
        raise FileNotFoundError(f"no {name} was published under {out_root}")
    return table.select(*schema.names)


def curate_refresh(spark: SparkSession, team_msgs: DataFrame, profile_msgs: DataFrame, game_msgs: DataFrame,
                   league_teams: DataFrame, season_calendar: DataFrame, serving_team_seasons: DataFrame,
                   out_root: str, run_ts: str, blocking_rules=monitor.BLOCKING_RULES,
                   report: Report | None = None) -> Report:
    """Rebuild and audit the curated tables, then publish their snapshots and merge all into serving.

    A failed blocking rule raises ``QualityGateError`` before anything is published. Rows that
    break another rule are kept out and all others published. Either way the offending rows stay
    under ``audit_findings`` with the rule they break.
    """
    report = report or Report()
    offenders = monitor.audit_offenders(team_msgs, profile_msgs, game_msgs, league_teams, season_calendar)
    findings_root = out_root.rstrip("/") + "/audit_findings"
    storage.write_version(offenders, findings_root)
    offenders = storage.read_current(spark, findings_root)
    audit = monitor.constraint_audit(offenders, spark).collect()
    blocking = [r for r in audit if not r["passed"] and r["rule"] in blocking_rules]
    for r in audit:
        report.add("audit", r["rule"], r["violations"], "passed" if r["passed"] else "failed" if r in blocking else "kept out",
                   None if r["passed"] else f"offending rows under {findings_root}")
    if blocking:
        failed = ", ".join(f"{r['rule']} ({r['violations']})" for r in blocking)
        raise QualityGateError(f"nothing was published, failed rules: {failed}; offending rows under {findings_root}")
    tables = curated_tables(team_msgs, profile_msgs, game_msgs, offenders)
    for name in CURATED:
        part = ("season", "gender") if name != "dim_player" else ()
        path = storage.write_version(tables[name], out_root.rstrip("/") + "/snapshots/" + name, partition_by=part)
        report.add("snapshot", name, spark.read.parquet(path).count(), "written", path)
    for name, (target, keys) in CURATED.items():
        serving_root = out_root.rstrip("/") + "/serving/" + target
        loaded = serving_team_seasons if name == "fact_team_season" else None
        merged = load.serving_upsert(spark, loaded, published_table(spark, out_root, name), serving_root, run_ts, keys)
        report.add("serving_upsert", target, merged.count(), "merged", serving_root)
    return report


def check_season(team_seasons: list[DataFrame], season: str) -> None:
    """Stop a run whose serving table would have no team in ``season``, before anything is published."""
    rows = reduce(DataFrame.unionByName, [t.select("season") for t in team_seasons])
    if not season_gate(rows, season).first()["passed"]:
        raise QualityGateError(f"nothing was published: no team rows for season {season}")


def daily_refresh(spark: SparkSession, pages: DataFrame, record_source: str, team_msgs: DataFrame,
                  profile_msgs: DataFrame, game_msgs: DataFrame, league_teams: DataFrame,
                  season_calendar: DataFrame, serving_team_seasons: DataFrame, league_codes, out_root: str,
                  run_ts: str, season: str = "2025-26", blocking_rules=monitor.BLOCKING_RULES) -> DataFrame:
    """The scheduled run: pages to messages, stream to landed log, curate, publish, season gate.

    ``pages`` are the pages to read in this run; giving earlier ones again changes nothing. Of the
    three message tables only landing days from the last run's newest day on are read.
    """
    report = Report()
    root = out_root.rstrip("/")
    outbox = root + "/outbox"
    page_records = ingest.page_ingest(pages, league_codes, quarantine_root=root + "/page_quarantine")
    storage.write_version(page_records, outbox)
    page_records = storage.read_current(spark, outbox)
    report.add("page_ingest", "outbox", page_records.count(), "published", outbox)

    stream = topics.file_record_stream(spark, record_source)
    topics.await_all(topics.land_raw(stream, root + "/raw", root + "/checkpoints/raw"))

    tables = {"team_season": team_msgs, "player_profile": profile_msgs, "game": game_msgs}
    seen = storage.read_current(spark, root + "/landing_days", schema=LANDING_DAYS_DDL)
    since = {r.topic: r.newest_day for r in seen.collect()} if seen is not None else {}
    run_day = F.to_date(F.lit(run_ts).cast("timestamp"))
    for topic, table in tables.items():
        from_pages = messages.decode_frame(page_records.where(F.col("topic") == topic).withColumn("dt", run_day),
                                           "value", TOPIC_DDL[topic], keep=("dt",))
        new = load.landed_between(table, since.get(topic)).unionByName(from_pages)
        load.fold_newest(new, TOPIC_KEYS[topic], f"{root}/newest/{topic}")

    def fold_landed(landed: DataFrame) -> None:
        for topic in tables:
            load.fold_newest(topics.landed_topic(landed, topic), TOPIC_KEYS[topic], f"{root}/newest/{topic}")
        report.add("raw_landing", "raw", landed.count(), "landed", root + "/raw")

    topics.await_all(topics.each_new_landing(spark, root + "/raw", root + "/checkpoints/newest", fold_landed))
    days = [(topic, table.agg(F.max("dt")).first()[0]) for topic, table in tables.items()]
    storage.write_version(spark.createDataFrame(days, LANDING_DAYS_DDL), root + "/landing_days")

    newest = {topic: storage.read_current(spark, f"{root}/newest/{topic}") for topic in tables}
    for topic, state in newest.items():
        report.add("newest_versions", topic, state.count(), "written", f"{root}/newest/{topic}")
    served = storage.read_current(spark, root + "/serving/team_seasons")
    check_season([served or serving_team_seasons, newest["team_season"]], season)
    curate_refresh(spark, newest["team_season"], newest["player_profile"], newest["game"], league_teams,
                   season_calendar, serving_team_seasons, root, run_ts, blocking_rules, report)

    gate = season_gate(storage.read_current(spark, root + "/serving/team_seasons"), season).first()
    report.add("season_gate", season, gate["n"], "passed")
    return report.frame(spark)
