"""Keyed merges and newest-version selection on small hand-built tables."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from courtline.operators.latest import latest_per_key
from courtline.operators.merge import DuplicateKeyError, insert_if_absent, keyed_upsert

T = "k string, a string, b int, ts timestamp"


def rows(df, order="k"):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_keyed_upsert_overwrites_supplied_columns_with_nulls(spark):
    target = spark.createDataFrame([("x", "old", 1, datetime.datetime(2020, 1, 1)),
                                    ("y", "keep", 2, datetime.datetime(2020, 1, 2))], T)
    source = spark.createDataFrame([("x", None), ("z", "new")], "k string, a string")
    run_ts = datetime.datetime(2026, 1, 1)
    out = keyed_upsert(target, source, ["k"], insert_defaults={"ts": F.lit(run_ts)})
    assert rows(out) == [("x", None, 1, datetime.datetime(2020, 1, 1)), ("y", "keep", 2, datetime.datetime(2020, 1, 2)),
                         ("z", "new", None, run_ts)]
    again = keyed_upsert(out, source, ["k"], insert_defaults={"ts": F.lit(run_ts)})
    assert rows(again) == rows(out)


def test_keyed_upsert_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([("x", "a", 1, None)], T)
    source = spark.createDataFrame([("x", "b"), ("x", "c")], "k string, a string")
    with pytest.raises(DuplicateKeyError):
        keyed_upsert(target, source, ["k"])


def test_insert_if_absent_keeps_existing(spark):
    target = spark.createDataFrame([("2025-26", 2025, 2026)], "season string, start_year int, end_year int")
    source = spark.createDataFrame([("2025-26", 1, 2), ("2026-27", 2026, 2027)], "season string, start_year int, end_year int")
    once = insert_if_absent(target, source, ["season"])
    assert rows(once, "season") == [("2025-26", 2025, 2026), ("2026-27", 2026, 2027)]
    assert rows(insert_if_absent(once, source, ["season"]), "season") == rows(once, "season")


def test_latest_ignores_arrival_order_and_repeats(spark):
    base = [("g1", "v1", 1, datetime.datetime(2026, 1, 1)), ("g1", "v2", 2, datetime.datetime(2026, 1, 3)),
            ("g1", "v0", 0, datetime.datetime(2025, 12, 1)), ("g2", "only", 5, datetime.datetime(2026, 1, 2)),
            (None, "no key", 9, datetime.datetime(2027, 1, 1)),
            ("g3", "tie-a", 1, datetime.datetime(2026, 1, 5)), ("g3", "tie-b", 1, datetime.datetime(2026, 1, 5))]
    expected = None
    for seed in range(4):
        shuffled = base * 2
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, T).repartition(3)
        got = rows(latest_per_key(df, ["k"], "ts"))
        expected = expected or got
        assert got == expected
    assert [r[1] for r in expected] == ["v2", "only", "tie-b"]


def test_latest_plans_a_map_side_limit(spark):
    df = spark.createDataFrame([("g", "a", 1, datetime.datetime(2026, 1, 1))], T)
    plan = latest_per_key(df, ["k"], "ts")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_superseded_flags_with_salted_hot_group(spark):
    from courtline.plans.monitor import superseded_flags
    d1, d2 = datetime.date(2026, 1, 1), datetime.date(2026, 1, 2)
    rows = [("hot", datetime.datetime(2026, 1, 1, 0, i), d2) for i in range(40)]
    rows += [("hot", datetime.datetime(2026, 1, 1, 0, 30, 30), d1), ("cold", datetime.datetime(2026, 1, 5), d1)]
    df = spark.createDataFrame(rows, "k string, scraped_at timestamp, dt date")
    for buckets in (1, 4):
        got = superseded_flags(df, ("k",), salt_buckets=buckets)
        flagged = sorted(r.scraped_at.minute for r in got.where("superseded").collect())
        assert flagged == list(range(30)) + [30]


def test_late_arrivals_never_gather_the_per_day_table(spark):
    from courtline.plans.monitor import superseded_flags
    df = spark.createDataFrame([("g", datetime.datetime(2026, 1, 1), datetime.date(2026, 1, 1))], "k string, scraped_at timestamp, dt date")
    flags = superseded_flags(df, ("k",))
    assert [r.superseded for r in flags.collect()] == [False]
    assert "Broadcast" not in flags._jdf.queryExecution().executedPlan().toString()


def test_key_cardinality_sketch_accuracy(spark):
    from courtline.plans.monitor import ingest_key_cardinality
    # made-up records: one large group (20,000 keys, each sent 3 times) and one small group (37 keys)
    big = spark.range(60_000).select(F.lit("game").alias("topic"), F.lit(0).alias("topic_partition"),
                                     F.col("id").alias("record_offset"), (F.col("id") % 20_000).cast("string")
                                     .alias("msg_key"), F.lit("2026-02-01 12:00:00").cast("timestamp").alias("record_ts"))
    small = spark.range(100).select(F.lit("team_season").alias("topic"), F.lit(0).alias("topic_partition"),
                                    F.col("id").alias("record_offset"), (F.col("id") % 37).cast("string")
                                    .alias("msg_key"), F.lit("2026-02-01 12:00:00").cast("timestamp").alias("record_ts"))
    got = {r.topic: (r.approx_keys, r.records) for r in ingest_key_cardinality(big.unionByName(small)).collect()}
    assert got["team_season"] == (37.0, 100)
    assert abs(got["game"][0] - 20_000) / 20_000 < 0.05 and got["game"][1] == 60_000
