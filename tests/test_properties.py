"""Properties against brute force on random small tables: keyed upsert and newest version per key."""

from __future__ import annotations

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from courtline.operators.latest import latest_per_key
from courtline.operators.merge import insert_if_absent, keyed_upsert

KEYS = st.sampled_from(["a", "b", "c", "d", "e"])
VALS = st.one_of(st.none(), st.integers(-3, 3))
TS = st.one_of(st.none(), st.integers(0, 4).map(lambda d: datetime.datetime(2026, 1, 1) + datetime.timedelta(days=d)))


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(KEYS, st.tuples(VALS, VALS), max_size=5), st.dictionaries(KEYS, VALS, max_size=5))
def test_keyed_upsert_matches_brute_force(spark, target, source):
    t = spark.createDataFrame([(k, x, y) for k, (x, y) in target.items()], "k string, x int, y int")
    s = spark.createDataFrame(list(source.items()), "k string, x int")
    got = {r.k: (r.x, r.y) for r in keyed_upsert(t, s, ["k"], insert_defaults={"y": 99}).collect()}
    want = dict(target)
    for k, x in source.items():
        want[k] = (x, target[k][1] if k in target else 99)
    assert got == want
    again = {r.k: (r.x, r.y) for r in keyed_upsert(
        keyed_upsert(t, s, ["k"], insert_defaults={"y": 99}), s, ["k"], insert_defaults={"y": 99}).collect()}
    assert again == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(KEYS, TS, VALS), max_size=12))
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, ts timestamp, v int")
    got = {r.k: (r.ts, r.v) for r in latest_per_key(df, ["k"], "ts").collect()}

    def order(row):
        _, ts, v = row
        return (ts is not None, ts or datetime.datetime.min, v is not None, v if v is not None else 0)

    want = {}
    for row in rows:
        if row[0] not in want or order(row) > order((row[0], *want[row[0]])):
            want[row[0]] = (row[1], row[2])
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.dictionaries(KEYS, VALS, max_size=5), st.dictionaries(KEYS, VALS, max_size=5))
def test_insert_if_absent_matches_brute_force(spark, target, source):
    t = spark.createDataFrame(list(target.items()), "k string, v int")
    s = spark.createDataFrame(list(source.items()), "k string, v int")
    got = sorted(tuple(r) for r in insert_if_absent(t, s, ["k"]).collect())
    want = sorted({**source, **target}.items())
    assert got == want
