"""Keyed JSON records: exact round trip through encode and decode, and validation rules."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from courtline.schemas import TOPIC_DDL
from courtline.sources import messages
from courtline.sources.tables import read_table
from tests.compare import spark_rows
from tests.conftest import data_root


def test_round_trip_of_every_topic(spark):
    folder = os.path.join(data_root(), "odd")
    for topic, table in (("team_season", "team_season_msgs"), ("player_profile", "player_profile_msgs"),
                         ("game", "game_msgs")):
        msgs = read_table(spark, folder, table).where(F.col("scraped_at").isNotNull())
        cols = [c for c in msgs.columns if c != "dt"]
        records = messages.envelope(msgs, topic)
        back = records.select(*messages.decode_columns(F.col("value"), TOPIC_DDL[topic]))
        assert spark_rows(back.select(*cols)) == spark_rows(msgs.select(*cols)), topic


def test_message_keys(spark):
    g = spark.createDataFrame([("id1", "d", "w", "l"), (None, None, "w", None)],
                              "game_id string, date_raw string, winner_display string, loser_display string")
    assert [r[0] for r in g.select(messages.message_key("game")).collect()] == ["id1", "None:w:None"]


def test_validation_rules_in_order(spark):
    # made-up records for the test
    vals = [
        ("game", '{"schema": "game", "schema_version": 1, "scraped_at": "2026-02-01T06:00:00+00:00", '
                 '"gender": "MBB", "season": "2025-26", "game_id": "1", "winner_score": 3}', None),
        ("game", "", "not_json"),
        ("game", '{"schema": "game", "schema_ver', "not_json"),
        ("game", "[1, 2]", "not_json"),
        ("game", '{"schema": "team_season", "schema_version": 1}', "schema_mismatch"),
        ("game", '{"schema": "game", "schema_version": 2}', "bad_version"),
        ("game", '{"schema": "game", "schema_version": 1, "scraped_at": "2026-02-01 06:00:00"}', "no_scraped_at"),
        ("game", '{"schema": "game", "schema_version": 1, "scraped_at": "2026-02-01T06:00:00Z", "gender": "mbb"}',
         "bad_gender"),
        ("game", '{"schema": "game", "schema_version": 1, "scraped_at": "2026-02-01T06:00:00Z", "gender": "WBB", '
                 '"season": "2025"}', "bad_season"),
        ("team_season", '{"schema": "team_season", "schema_version": 1, "scraped_at": "2026-02-01T06:00:00Z", '
                        '"gender": "WBB", "season": "2025-26"}', "no_key"),
        ("game", '{"schema": "game", "schema_version": 1, "scraped_at": "2026-02-01T06:00:00Z", "gender": "WBB", '
                 '"season": "2025-26", "winner_score": "58"}', "bad_type"),
        ("player_profile", '{"schema": "player_profile", "schema_version": 1, "scraped_at": '
                           '"2026-02-01T06:00:00-05:00", "gender": "WBB", "person_key": "p", "extra": 1}', None),
    ]
    df = spark.createDataFrame([(t, 0, i, "k", v) for i, (t, v, _) in enumerate(vals)],
                               "topic string, topic_partition int, record_offset bigint, msg_key string, msg_value string")
    got = {r.record_offset: r.reason for r in messages.validate(df).collect()}
    assert [got[i] for i in range(len(vals))] == [x[2] for x in vals]


def test_only_a_single_json_object_is_accepted(spark):
    whole = ['{"a":1}', ' {"a":1} ', '{"a":1,"a":2}', "{}"]
    broken = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1},{"b":2}', '{"a":1},"end of value"', '{"a":1},"end of value"]', "[1]", "", None, '{"a":', "7"]
    from courtline.session import ensure_utc
    ensure_utc(spark)
    rows = spark.createDataFrame([(v,) for v in whole + broken], "v string").select(messages.is_json_object(F.col("v"))).collect()
    assert [r[0] for r in rows] == [True] * len(whole) + [False] * len(broken)


def test_wrong_types_inside_nested_fields_are_found(spark):
    ddl = "record struct<wins int, pct double>, roster array<struct<name string, height int>>"
    values = ['{"record":{"wins":5,"pct":1},"roster":[{"name":"a","height":null}]}', '{"record":{"wins":"5"}}', '{"roster":[{"height":"tall"}]}', '{"record":null,"roster":[]}', '{"roster":{}}',
              '{"record":{"other":"x","wins":"5"}}', '{"record":{"other":"x","wins":5}}', '{"roster":[null,{"name":"a"}]}', '{"roster":[{"name":"a"},{"name":1}]}']
    parsed = messages.with_parsed(spark.createDataFrame([(v,) for v in values], "v string"), "v")
    rows = parsed.select(messages.wrong_type_fields(F.col(messages.PARSED), ddl)).collect()
    assert [r[0] for r in rows] == [[], ["record"], ["roster"], [], ["roster"], ["record"], [], [], ["roster"]]
