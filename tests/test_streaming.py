"""Streaming jobs survive a stop and restart without repeating or losing records."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from courtline import jobs
from courtline.sources import messages
from courtline.sources.tables import read_table
from courtline.streaming import topics
from tests.compare import spark_rows
from tests.conftest import data_root


def _split_source(spark, folder, parts=3):
    """Write the stored records as ``parts`` files, by offset, with some records repeated across files."""
    src = tempfile.mkdtemp(prefix="records-")
    rec = read_table(spark, folder, "topic_records")
    batches = []
    for i in range(parts):
        part = rec.where(F.pmod(F.col("record_offset"), F.lit(parts)) == i)
        if i > 0:
            part = part.unionByName(rec.where(F.pmod(F.col("record_offset"), F.lit(parts)) == i - 1).limit(5))
        batches.append(part)
    return src, rec, batches


def test_raw_landing_exactly_once_across_restarts(spark):
    folder = os.path.join(data_root(), "sf0.01")
    src, rec, batches = _split_source(spark, folder)
    root = tempfile.mkdtemp(prefix="landing-")
    for i, part in enumerate(batches):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"batch={i}"))
        stream = topics.file_record_stream(spark, os.path.join(src, "*"), max_files_per_trigger=1)
        topics.await_all(topics.land_raw(stream, root + "/raw", root + "/ck"))
    landed = topics.read_landed(spark, root + "/raw")
    want = (rec.where(messages.is_json_object(F.col("msg_value"))).select(
        "topic", "topic_partition", "record_offset", F.to_date("record_ts").alias("dt"),
        F.col("msg_value").alias("value")).distinct())
    assert spark_rows(landed) == spark_rows(want)
    quarantined = topics.read_landed(spark, root + "/raw", "quarantined").count()
    assert quarantined == rec.where(~messages.is_json_object(F.col("msg_value"))).select(
        *topics.IDENTITY).distinct().count()
    files = [os.path.join(d, f) for d, _, fs in os.walk(root + "/raw") for f in fs if f.endswith(".json")]
    assert files and all(0 < sum(1 for _ in open(f)) <= topics.MAX_RECORDS_PER_FILE for f in files)


def test_latest_games_and_counts_match_batch_answers(spark):
    folder = os.path.join(data_root(), "sf0.01")
    src, rec, batches = _split_source(spark, folder, parts=5)
    root = tempfile.mkdtemp(prefix="stream-")
    for i, part in enumerate(batches):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"batch={i}"))
        stream = topics.file_record_stream(spark, os.path.join(src, "*"), max_files_per_trigger=1)
        topics.await_all(topics.latest_games(stream, root + "/games", root + "/ck1", compact_every=2))
        stream = topics.file_record_stream(spark, os.path.join(src, "*"), max_files_per_trigger=1)
        topics.await_all(topics.ingest_counts(stream, root + "/counts", root + "/ck2", compact_every=2))
    assert os.listdir(root + "/games/compacted") and os.listdir(root + "/counts/compacted")
    recs = rec.distinct()
    counts = topics.read_ingest_counts(spark, root + "/counts")
    want = recs.groupBy("topic", F.to_date("record_ts").alias("dt")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~messages.is_json_object(F.col("msg_value"))).cast("long").alias("corrupt"),
        F.count_distinct("msg_key").alias("keys"))
    assert spark_rows(counts) == spark_rows(want)
    games = topics.read_latest_games(spark, root + "/games")
    decoded = recs.where("topic = 'game'").select(*messages.decode_columns(F.col("msg_value"), messages.TOPIC_DDL["game"]))
    newest = decoded.where("game_id IS NOT NULL AND scraped_at IS NOT NULL").groupBy("game_id").agg(
        F.max("scraped_at").alias("scraped_at"))
    assert spark_rows(games.select("game_id", "scraped_at")) == spark_rows(newest)


def test_subscription_lands_typed_rows_per_topic(spark, sf0001):
    root = tempfile.mkdtemp(prefix="subscribe-")
    envelopes = jobs.topic_subscribe(spark, sf0001, root=root)
    for row in envelopes.groupBy("topic").count().collect():
        typed = spark.read.parquet(f"{root}/typed/{row.topic}")
        assert typed.count() == row["count"] and {"scraped_at", "gender", "dt"} <= set(typed.columns)
