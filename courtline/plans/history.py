"""What happened to the landed log and the serving table over time.

``serving_history`` replays every refresh of the serving team seasons in one plan.
``log_compaction`` rewrites the log without exact repeats and small files.
``scrape_fill_report`` shows how often each message field was filled per scrape day.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from courtline.operators.latest import latest_per_key, version_order
from courtline.plans import curate
from courtline.sources import storage

ENVELOPE = ("schema", "schema_version", "source_url", "scraped_at", "dt")
ROWS_PER_FILE = 1_000_000


def serving_history(team_msgs: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per team season and refresh day, the curated values written and the ones they replaced.

    One refresh runs per landing day and writes every team season with a message of that day, each
    as its newest message up to then says. So a late, older message writes the same values again.
    ``inserted`` marks a key that was not served before; ``overwritten`` counts the values that were
    there and are now others or NULL.
    """
    keys = list(curate.TEAM_KEYS)
    order = version_order(team_msgs, [*keys, "dt"])
    daily = latest_per_key(team_msgs, [*keys, "dt"])
    # The newest message so far is the greatest of the days' newest: versions compare as structs.
    so_far = Window.partitionBy(*keys).orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    written = F.max(F.struct(*[F.col(c) for c in order], F.col("dt"))).over(so_far)
    newest = daily.select(*keys, F.col("dt").alias("refresh_dt"), written.alias("m")).select(*keys, "refresh_dt", "m.*")
    flat = newest.select(*keys, "refresh_dt", "league", "division", "head_coach", *curate.record_columns())
    values = flat.columns[4:]

    served = loaded.dropDuplicates(keys).select(*keys, F.struct(*values).alias("loaded"))
    days = Window.partitionBy(*keys).orderBy("refresh_dt")
    replaced = (flat.withColumn("new", F.struct(*values)).join(served, keys, "left")
                .withColumn("old", F.coalesce(F.lag("new").over(days), F.col("loaded"))))
    changed = [F.when(F.col(f"old.{c}").isNotNull() & ~F.col(f"old.{c}").eqNullSafe(F.col(c)), 1).otherwise(0) for c in values]
    return replaced.select(*keys, "refresh_dt", F.col("old").isNull().alias("inserted"), sum(changed, F.lit(0)).cast("int").alias("overwritten"),
                           *values, *[F.col(f"old.{c}").alias(f"old_{c}") for c in values])


def compact_topic(messages: DataFrame, topic: str, root: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write one topic's messages once each under ``root``; rows per landing day before and after.

    Rows that agree in every column, nested values included, are the same message. A landing day
    becomes one file for every ``rows_per_file`` messages. The compacted log is a new version: readers
    keep the last complete one until this one is committed.
    """
    spark, table = messages.sparkSession, f"{root.rstrip('/')}/{topic}"
    before = messages.groupBy("dt").agg(F.count("*").alias("rows_before"))
    files = before.select(F.col("dt").alias("day"), F.ceil(F.col("rows_before") / rows_per_file).alias("files"))
    dealt = messages.distinct().join(files, F.col("dt").eqNullSafe(F.col("day")))
    place = F.pmod(F.xxhash64(*messages.columns), F.col("files"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    storage.write_version(dealt.repartition(tasks, "dt", place).select(*messages.columns), table, partition_by=("dt",))
    after = storage.read_current(spark, table, schema=messages.schema).groupBy(F.col("dt").alias("day")).agg(F.count("*").alias("rows_after"))
    return before.join(after, F.col("dt").eqNullSafe(F.col("day"))).select(F.lit(topic).alias("topic"), "dt", "rows_before", "rows_after")


def log_compaction(logs: dict[str, DataFrame], root: str) -> DataFrame:
    """Compact the log of every topic; curated tables built from the result are the same."""
    return reduce(DataFrame.unionByName, [compact_topic(messages, topic, root) for topic, messages in logs.items()])


def read_compacted(messages: DataFrame, topic: str, root: str) -> DataFrame:
    """The compacted log of a topic, with the columns of ``messages``."""
    return storage.read_current(messages.sparkSession, f"{root.rstrip('/')}/{topic}", schema=messages.schema).select(*messages.columns)


def _has_value(column: Column, kind: DataType) -> Column:
    """Whether any value inside a struct, at any depth, is not NULL."""
    if isinstance(kind, StructType) and kind.fields:
        return reduce(or_, [_has_value(column.getField(f.name), f.dataType) for f in kind])
    return column.isNotNull()


def holds_something(column: Column, kind: DataType) -> Column:
    """Whether a field is filled: text with a visible character, a list with elements, a struct with a value."""
    if isinstance(kind, StringType):
        filled = column.rlike(r"(?U)\S")
    elif isinstance(kind, ArrayType):
        filled = F.size(column) > 0
    else:
        filled = _has_value(column, kind)
    return F.coalesce(filled, F.lit(False))


def topic_fill(messages: DataFrame, topic: str) -> DataFrame:
    """Per scrape day and field, how many messages have the field filled; one scan for all fields."""
    fields = [f for f in messages.schema if f.name not in ENVELOPE]
    per_day = messages.where("scraped_at is not null").groupBy(F.to_date("scraped_at").alias("day")).agg(
        F.count("*").alias("messages"), *[F.count_if(holds_something(F.col(f.name), f.dataType)).alias(f.name) for f in fields])
    long = per_day.unpivot(["day", "messages"], [f.name for f in fields], "field", "filled").withColumn("share", F.col("filled") / F.col("messages"))
    before = F.lag("share").over(Window.partitionBy("field").orderBy("day"))
    return long.select(F.lit(topic).alias("topic"), "day", "field", "messages", "filled", "share", before.alias("previous_share"))


def scrape_fill_report(logs: dict[str, DataFrame]) -> DataFrame:
    """How often each message field is filled per scrape day, beside the last day before that has messages."""
    return reduce(DataFrame.unionByName, [topic_fill(messages, topic) for topic, messages in logs.items()])


def _fill_sql() -> str:
    """One statement per topic and field over the landed tables."""
    block = " OR ".join(f"record.{b}.{f} IS NOT NULL" for b in ("conference", "national", "overall")
                        for f in ("wins", "losses", "pct", "points_for", "points_against", "ppg_raw"))
    bio = " OR ".join(f"bio.{f} IS NOT NULL" for f in ("hometown", "position", "height_raw", "height_inches", "high_school"))
    text = r"regexp_matches({0}, '[^\s\x{{0B}}\x{{85}}\p{{Z}}]')"
    fields = {
        "team_season": {"record": block} | {f: f"len({f}) > 0" for f in ("roster", "schedule", "season_stats_overall", "season_stats_league")}
        | {f: text.format(f) for f in ("team_key", "gender", "season", "league", "division", "head_coach")},
        "player_profile": {"bio": bio, "career": "len(career) > 0", "season_stats": "len(season_stats) > 0"}
        | {f: text.format(f) for f in ("person_key", "gender", "full_name")},
        "game": {f: f"{f} IS NOT NULL" for f in ("winner_score", "loser_score")}
        | {f: text.format(f) for f in ("gender", "season", "game_id", "date_raw", "location", "winner_display", "loser_display", "comment")},
    }
    parts = [f"SELECT '{topic}' AS topic, CAST(scraped_at AS DATE) AS day, '{name}' AS field, count(*) AS messages, "
             f"count(*) FILTER ({test}) AS filled FROM {topic}_msgs GROUP BY 2" for topic, tests in fields.items() for name, test in tests.items()]
    return (f"WITH f AS ({' UNION ALL '.join(parts)}) SELECT *, filled / messages AS share, "
            "lag(filled / messages) OVER (PARTITION BY topic, field ORDER BY day) AS previous_share FROM f")


SCRAPE_FILL_REPORT_SQL = _fill_sql()

LOG_COMPACTION_SQL = " UNION ALL ".join(
    f"SELECT '{topic}' AS topic, dt, sum(n)::BIGINT AS rows_before, count(*) AS rows_after "
    f"FROM (SELECT dt, m, count(*) AS n FROM {topic}_msgs m GROUP BY dt, m) GROUP BY dt" for topic in ("team_season", "player_profile", "game"))
