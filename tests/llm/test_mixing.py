"""Source targets against repeated resharing, and the mix against its targets. All rows are made up."""

import random

import pytest

from courtline.llm.mixing import mix_sources, mixed_documents, settle, source_targets

DOCS = "doc_id long, text string, source string, copies int, row_id string"


def reshared(sizes: dict, weights=(1, 2, 3), most=3.0) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, target = set(), {}
    while True:
        free = [s for s in names if s not in capped]
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        target = {s: most * sizes[s] if s in capped else rest * weight[s] / sum(weight[f] for f in free) for s in names}
        over = {s for s in free if target[s] > most * sizes[s] + 1e-9}
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, None: 3}, {"a": 5, "b": 5, "c": 5, "d": 500}, {"x": 0, "y": 7}, {"only": 9}])
def test_targets_match_repeated_resharing(spark, sizes):
    rows = source_targets(spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in rows} == reshared(sizes)


def test_settling_keeps_the_words_and_leaves_one_open():
    chance = random.Random(3)
    sizes = [chance.randint(1, 500) for _ in range(400)]
    shares = settle(sizes, [0.37] * 400, chance)
    assert sum(0 < s < 1 for s in shares) <= 1
    assert sum(a * b for a, b in zip(sizes, shares)) == pytest.approx(0.37 * sum(sizes))


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    chance = random.Random(1)
    rows = [(i, "w " * chance.randint(0, 40), "big" if i % 3 else f"s{i % 7}", 1, "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mix_sources(docs)
    got = sorted(map(tuple, mix.collect()))
    assert got == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()))
    assert [r[0] for r in got] == list(range(3000)) and all(r[4] <= 3 * r[1] for r in got)
    by_source = {}
    for r in got:
        by_source.setdefault(r[6], [r[3], 0])[1] += r[4]
    assert all(abs(target - taken) <= 40 for target, taken in by_source.values())
    taken = mixed_documents(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r[5] for r in got)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, 1, "x"), (None, "a b", None, 1, "x"), (1, "a b", "s", 1, "x"), (1, "a b", "s", 1, "x"), (2, "", "s", 1, "x")], DOCS)
    assert mix_sources(docs).count() == 5 and mixed_documents(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0
