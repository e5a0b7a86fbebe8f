"""Vector codes against plain Lloyd rounds over all distances."""

import hashlib
import math
import random

import pytest
from courtline.llm.quantise import quantise

ROWS = "vec_id long, embedding array<float>, label int, error string"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """The same codes by comparing every part with every entry."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    wide = len(kept[0][1]) // parts
    whole = [[math.floor(x * 4096) for x in r[1]] for r in kept]
    cut = [[v[p * wide:(p + 1) * wide] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut:
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(x) // len(x) for x in zip(*members[i])] if i in members else e for i, e in enumerate(book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors, by_label = [sum(d for d, _ in f) for f in found], {}
    for r, e in zip(kept, errors):
        by_label[r[2]] = by_label.get(r[2], 0) + e
    name = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((r[0], "".join(f"{i:02x}" for _, i in f), e, by_label[r[2]], name) for r, f, e in zip(kept, found, errors))


def made_up_vectors(count, length, seed):
    """Clustered vectors with ties, copies and vectors that can't be coded."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(length)] for _ in range(9)]
    rows = [(i, [round(c + draw.gauss(0, 0.2), 2) for c in draw.choice(centres)], draw.choice([None, 1, 2])) for i in range(count)]
    rows += [(count + i, rows[0][1], 1) for i in range(count // 3)]
    odd = [None, [math.nan] * length, [math.inf] * length, [None] * length, [0.0] * length]
    return [(*r, "x") for r in rows + [(-i, v, None) for i, v in enumerate(odd, 1)]]


@pytest.mark.parametrize(("count", "length"), [(1, 8), (11, 16), (700, 16), (5000, 32)])
def test_codes_match_plain_rounds(spark, count, length):
    rows = made_up_vectors(count, length, seed=count)
    exact = [(i, None if v is None else [x if x is None else float(x) for x in v], label, e) for i, v, label, e in rows]
    table = spark.createDataFrame(exact, ROWS.replace("float", "double")).repartition(3)
    assert sorted(map(tuple, quantise(table).collect())) == plain_codes(rows)


def test_no_rows_and_vectors_that_do_not_fit(spark):
    table = spark.createDataFrame([(1, [5000.0] * 8, 1, "x"), (2, [1.0] * 8, 1, "x")], ROWS)
    assert quantise(table.limit(0)).collect() == []
    assert quantise(spark.createDataFrame([(1, None, 1, "x")], ROWS)).collect() == []
    with pytest.raises(Exception, match="component of 4096 or more"):
        quantise(table)
    with pytest.raises(ValueError, match="equal parts"):
        quantise(spark.createDataFrame([(1, [1.0] * 9, 1, "x")], ROWS))
