"""Streaming jobs over the three message topics.

The stream is a table of broker records (topic, partition, offset, key, value,
broker time): Kafka in production, a folder of record files offline. Every job keeps
its progress in a checkpoint folder, so a stopped job resumes where it left off and
neither repeats nor loses records:

* ``land_raw``: the append-only raw log, JSON lines in folders by status, topic and
  arrival day, at most 200 records per file; values that are not one JSON object get the
  status quarantined, all others landed. A record redelivered with the same (topic, partition,
  offset) lands once (streaming dedup on that identity).
* ``subscribe``: records decoded with their topic's schema.
* ``latest_games``: the newest version of every game, kept as streaming aggregation
  state (max over the version order), so late or out-of-order records can never make
  an older version win. Each batch appends only the games whose newest version
  changed; readers take the greatest version per game.
* ``ingest_counts``: messages, corrupt values and distinct keys per topic and arrival
  day, kept as aggregation state per (topic, day, key); each batch appends the keys
  whose running counts changed, and readers roll up each key's latest count.

Nothing here uses a watermark: lateness never drops a record. Deduplication state
grows with the number of distinct records; deployments should use the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtline.functions.cleaning import game_date
from courtline.operators.latest import first_per_key
from courtline.plans.curate import GAME_DATE_SQL_EXPR
from courtline.schemas import TOPIC_DDL, struct_type
from courtline.sources import messages, storage

RECORD_DDL = ("topic string, topic_partition int, record_offset bigint, msg_key string, msg_value string, "
              "record_ts timestamp")
IDENTITY = ("topic", "topic_partition", "record_offset")
TOPICS = ("team_season", "player_profile", "game")
LANDED_DDL = ("topic_partition int, record_offset bigint, record_ts timestamp, value string, status string, topic string, "
              "dt date")
MAX_RECORDS_PER_FILE = 200


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path`` (file sources then read a single file like a folder)."""
    if any(ch in path for ch in "*?[{"):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def file_record_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records from files (a folder, a glob, or one file), read as a stream."""
    r = spark.readStream.schema(RECORD_DDL).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(exact_glob(path)).select(*struct_type(RECORD_DDL).fieldNames())


def kafka_record_stream(spark: SparkSession, bootstrap_servers: str, topics=TOPICS,
                        starting_offsets: str = "earliest") -> DataFrame:
    """Broker records of ``topics`` from Kafka, from the earliest offset on a first start."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets)
           .option("failOnDataLoss", "true").load())
    return raw.select("topic", F.col("partition").alias("topic_partition"), F.col("offset").alias("record_offset"),
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
                      F.col("timestamp").alias("record_ts"))


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _path(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def land_raw(records: DataFrame, log_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start landing the stream in the raw log; what is not one JSON object is quarantined there."""
    status = F.when(messages.is_json_object(F.col("msg_value")), "landed").otherwise("quarantined")
    rows = records.dropDuplicates(list(IDENTITY)).select(
        "topic", "topic_partition", "record_offset", "record_ts", F.col("msg_value").alias("value"),
        F.to_date("record_ts").alias("dt"), status.alias("status"))
    w = (rows.writeStream.format("json").outputMode("append").partitionBy("status", "topic", "dt")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).option("checkpointLocation", checkpoint))
    return _trigger(w, trigger).start(log_root)


def read_landed(spark: SparkSession, log_root: str, status: str = "landed") -> DataFrame:
    """The records of one status in the raw log (only files committed by the sink), one row per record."""
    return spark.read.schema(LANDED_DDL).json(log_root).where(F.col("status") == F.lit(status)).select(
        "topic", "topic_partition", "record_offset", "dt", "value")


def each_new_landing(spark: SparkSession, log_root: str, checkpoint: str, handle) -> StreamingQuery:
    """Start handing the records landed since the last call to ``handle``, as a DataFrame.

    After a failure the same records are handed over again.
    """
    new = spark.readStream.schema(LANDED_DDL).json(log_root).where("status = 'landed'")
    return (new.writeStream.foreachBatch(lambda batch, _: handle(batch)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def landed_topic(landed: DataFrame, topic: str) -> DataFrame:
    """Landed messages of one topic decoded with its schema, with their arrival day."""
    lines = landed.where(F.col("topic") == F.lit(topic))
    return messages.decode_frame(lines, "value", TOPIC_DDL[topic], keep=("dt",)).select(
        *[f.name for f in struct_type(TOPIC_DDL[topic]).fields], "dt")


SUBSCRIBED_DDL = ("topic string, topic_partition int, record_offset bigint, schema string, scraped_at timestamp, "
                  "gender string, season string, corrupt boolean")


def decoded_envelope(records: DataFrame) -> DataFrame:
    """Envelope fields of each record, decoded with its topic's schema (each value parsed once).

    A field the topic's schema lacks (season of a player_profile) is NULL.
    """
    names = ("schema", "scraped_at", "gender", "season")
    cols = {n: F.lit(None) for n in names}
    for topic in TOPICS:
        fields = {f.name: f.dataType for f in struct_type(TOPIC_DDL[topic]).fields}
        present = [n for n in names if n in fields]
        ddl = ", ".join(f"{n} {fields[n].simpleString()}" for n in present)
        typed = dict(zip(present, messages.decode_parsed(ddl)))
        for n in present:
            cols[n] = F.when(F.col("topic") == topic, typed[n]).otherwise(cols[n])
    parsed = messages.with_parsed(records, "msg_value")
    return parsed.select("topic", "topic_partition", "record_offset",
                         cols["schema"].cast("string").alias("schema"),
                         cols["scraped_at"].cast("timestamp").alias("scraped_at"),
                         cols["gender"].cast("string").alias("gender"), cols["season"].cast("string").alias("season"),
                         F.col(messages.PARSED).isNull().alias("corrupt"))


def subscribe(records: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start decoding the stream into a table of envelopes, each record once."""
    unique = records.dropDuplicates(list(IDENTITY))
    w = (decoded_envelope(unique).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint))
    return _trigger(w, trigger).start(out_root)


def subscribe_typed(records: DataFrame, topic: str) -> DataFrame:
    """The stream's messages of one topic as full typed rows (for landing and curation)."""
    unique = records.where(F.col("topic") == F.lit(topic)).dropDuplicates(list(IDENTITY))
    dated = unique.withColumn("dt", F.to_date("record_ts"))
    return messages.decode_frame(dated, "msg_value", TOPIC_DDL[topic], keep=("dt",)).select(
        *[f.name for f in struct_type(TOPIC_DDL[topic]).fields], "dt")


def land_typed(records: DataFrame, out_root: str, checkpoints: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start landing each topic's messages as typed rows under ``out_root/<topic>``, in folders by arrival day."""
    started = []
    for topic in TOPICS:
        w = (subscribe_typed(records, topic).writeStream.format("parquet").outputMode("append").partitionBy("dt")
             .option("checkpointLocation", f"{checkpoints}/{topic}"))
        started.append(_trigger(w, trigger).start(f"{out_root}/{topic}"))
    return started


def read_subscribed(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(SUBSCRIBED_DDL).parquet(out_root)


# --- newest version of every game -------------------------------------------------------

GAME_VERSION_FIELDS = ("scraped_at", "gender", "season", "date_raw", "location", "winner_display", "winner_score",
                       "loser_display", "loser_score", "comment", "schema", "schema_version", "source_url")


def newest_game_versions(records: DataFrame) -> DataFrame:
    """Streaming aggregation: per game_id the greatest version (scraped_at first, then the payload)."""
    games = records.where(F.col("topic") == "game")
    decoded = messages.decode_frame(games, "msg_value", TOPIC_DDL["game"])
    usable = decoded.where(F.col("game_id").isNotNull() & F.col("scraped_at").isNotNull())
    best = usable.groupBy("game_id").agg(F.max(F.struct(*GAME_VERSION_FIELDS)).alias("v"))
    return best.select("game_id", "v.*")


def _games_table_row(df: DataFrame) -> DataFrame:
    """The published columns of a newest game version (date parsed)."""
    return df.select("game_id", "gender", "season", "scraped_at", game_date("date_raw").alias("game_date"),
                     "winner_display", "winner_score", "loser_display", "loser_score", "comment")


# Every this many batches the change log is compacted into a snapshot that reads start from.
COMPACT_EVERY = 50
COMPACTED = "compacted"
COVERED_FILE = "_covered.json"


def _append_changes(table_root: str, ddl: str, reduce, compact_every: int = COMPACT_EVERY):
    """foreachBatch body: append the batch's changed rows, tagged with the batch id, as a new version.

    Each batch writes only the keys whose state changed, so its cost follows the change
    volume rather than the table size. A batch replayed after a failure writes the same
    rows again under the same batch id, which readers treat as one. Every
    ``compact_every`` batches the log is compacted (see ``compact_changes``).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        storage.write_version(batch.withColumn("_batch", F.lit(batch_id).cast("long")), table_root)
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact_changes(batch.sparkSession, table_root, ddl, reduce)
    return write


def _snapshot(spark: SparkSession, table_root: str) -> tuple[str | None, set[str]]:
    """Newest compacted snapshot of a change log and the change versions it covers."""
    path = storage.current_version(spark, f"{table_root.rstrip('/')}/{COMPACTED}")
    if path is None:
        return None, set()
    return path, set(json.loads(storage.read_text(spark, f"{path}/{COVERED_FILE}") or "[]"))


def read_changes(spark: SparkSession, table_root: str, ddl: str) -> DataFrame:
    """The newest compacted snapshot plus every committed change version it does not cover."""
    snapshot, covered = _snapshot(spark, table_root)
    paths = [f"{table_root.rstrip('/')}/{v}" for v in storage.committed_versions(spark, table_root)
             if v not in covered]
    if snapshot:
        paths.append(snapshot)
    if not paths:
        return spark.createDataFrame([], struct_type(ddl + ", _batch bigint"))
    return spark.read.schema(struct_type(ddl + ", _batch bigint")).parquet(*paths)


def compact_changes(spark: SparkSession, table_root: str, ddl: str, reduce) -> str:
    """Write the reduced change log as a snapshot version recording the change versions it covers.

    Nothing is deleted: later reads simply start from the newest snapshot. A change
    version committed while compacting is either covered or read on top; both
    reductions are idempotent, so reading a change twice changes nothing.
    """
    covered = storage.committed_versions(spark, table_root)
    reduced = reduce(read_changes(spark, table_root, ddl))
    path = storage.write_version(reduced, f"{table_root.rstrip('/')}/{COMPACTED}")
    storage.write_text(spark, f"{path}/{COVERED_FILE}", json.dumps(covered))
    return path


def latest_games(records: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None,
                 compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start keeping the newest version of every game; changes are appended under ``table_root``."""
    sink = _append_changes(table_root, GAME_CHANGES_DDL, newest_game_changes, compact_every)
    w = (newest_game_versions(records).writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint))
    return _trigger(w, trigger).start()


GAME_CHANGES_DDL = "game_id string, " + ", ".join(
    f"{n} {t}" for n, t in messages.top_level_fields(TOPIC_DDL["game"]) if n in GAME_VERSION_FIELDS)


def newest_game_changes(changes: DataFrame) -> DataFrame:
    """The greatest version per game among change rows (the same order as the streaming max)."""
    return first_per_key(changes, ["game_id"], [F.col(c).desc_nulls_last() for c in GAME_VERSION_FIELDS])


def read_latest_games(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest version of every game: the greatest version among the appended changes."""
    return _games_table_row(newest_game_changes(read_changes(spark, table_root, GAME_CHANGES_DDL)))


# --- running ingest counts ----------------------------------------------------------------

KEY_COUNTS_DDL = "topic string, dt date, msg_key string, messages bigint, corrupt bigint"


def per_key_counts(records: DataFrame) -> DataFrame:
    """Streaming aggregation per (topic, arrival day, key) over records counted once each."""
    unique = records.dropDuplicates(list(IDENTITY))
    corrupt = ~messages.is_json_object(F.col("msg_value"))
    return (unique.select("topic", F.to_date("record_ts").alias("dt"), "msg_key", corrupt.alias("_corrupt"))
            .groupBy("topic", "dt", "msg_key")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if("_corrupt").cast("long").alias("corrupt")))


def ingest_counts(records: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None,
                  compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start maintaining per-key running counts as an appended change log under ``table_root``."""
    sink = _append_changes(table_root, KEY_COUNTS_DDL, latest_key_counts, compact_every)
    w = (per_key_counts(records).writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint))
    return _trigger(w, trigger).start()


def latest_key_counts(changes: DataFrame) -> DataFrame:
    """Each key's running counts from its latest batch."""
    return first_per_key(changes, ["topic", "dt", "msg_key"], [F.col("_batch").desc()])


def read_ingest_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Counts per topic and arrival day: each key's latest running count, rolled up."""
    current = latest_key_counts(read_changes(spark, table_root, KEY_COUNTS_DDL))
    return current.groupBy("topic", "dt").agg(F.sum("messages").cast("long").alias("messages"),
                                              F.sum("corrupt").cast("long").alias("corrupt"),
                                              F.count(F.lit(1)).alias("keys"))


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for queries started with an availableNow trigger to drain the stream."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


# --- DuckDB statements of what the drained streams hold ---------------------------------------

_DISTINCT_RECORDS = "(SELECT DISTINCT * FROM topic_records)"
_OBJ = messages.json_object_sql("msg_value")

RAW_LANDING_SQL = f"""
SELECT topic, topic_partition, record_offset, CAST(timezone('UTC', record_ts) AS DATE) AS dt, msg_value AS value
FROM {_DISTINCT_RECORDS} WHERE {_OBJ}
"""

TOPIC_SUBSCRIBE_SQL = (
    f"WITH o AS (SELECT *, {_OBJ} AS obj FROM {_DISTINCT_RECORDS})\n"
    "SELECT topic, topic_partition, record_offset, "
    f"CASE WHEN obj THEN {messages.json_field_sql('msg_value', 'schema', 'string')} END AS schema, "
    f"CASE WHEN obj THEN {messages.json_field_sql('msg_value', 'scraped_at', 'timestamp')} END AS scraped_at, "
    f"CASE WHEN obj THEN {messages.json_field_sql('msg_value', 'gender', 'string')} END AS gender, "
    f"CASE WHEN obj AND topic <> 'player_profile' THEN {messages.json_field_sql('msg_value', 'season', 'string')} "
    "END AS season, NOT obj AS corrupt FROM o"
)

_GAME_FIELDS = dict(messages.top_level_fields(TOPIC_DDL["game"]))

STREAMING_LATEST_GAMES_SQL = (
    f"WITH o AS (SELECT * FROM {_DISTINCT_RECORDS} WHERE topic = 'game' AND {_OBJ}), d AS (SELECT "
    + ", ".join(f"{messages.json_field_sql('msg_value', n, t)} AS {n}" for n, t in _GAME_FIELDS.items())
    + " FROM o), v AS (SELECT * FROM d WHERE game_id IS NOT NULL AND scraped_at IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in GAME_VERSION_FIELDS) + ") = 1)\n"
    "SELECT game_id, gender, season, scraped_at, "
    + GAME_DATE_SQL_EXPR.format(x="date_raw")
    + " AS game_date, winner_display, winner_score, loser_display, loser_score, comment FROM v"
)

STREAMING_INGEST_COUNTS_SQL = f"""
SELECT topic, CAST(timezone('UTC', record_ts) AS DATE) AS dt, count(*) AS messages,
  count(*) FILTER (WHERE NOT {_OBJ}) AS corrupt, count(DISTINCT msg_key) AS keys
FROM {_DISTINCT_RECORDS} GROUP BY ALL
"""
