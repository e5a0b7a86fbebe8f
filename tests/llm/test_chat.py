"""Role repair against all repairs of short conversations. All turns are made up."""

import random
from math import inf

from courtline.llm.chat import LEGAL, START, STEPS, cheapest, in_blocks, repair_conversations, training_texts

TURNS = "conv_id long, turn long, role string, text string, block string"


def least_cost(roles, before=START):
    if not roles:
        return 0
    return min((cost + least_cost(roles[1:], after) for cost, after, _ in STEPS[before, roles[0]]), default=inf)


def test_cost_is_the_least_of_all_repairs():
    chance = random.Random(7)
    for _ in range(150):
        roles = [chance.choice(["system", "user", "assistant", None]) for _ in range(chance.randint(1, 5))]
        assert min(cheapest(roles, START)[0].values()) == least_cost(roles)


def messages(text):
    return [m.split("\n", 1)[0] for m in text.split("<|im_start|>")[1:]]


def test_every_conversation_becomes_legal_and_keeps_its_texts(spark):
    chance = random.Random(8)
    rows = [(c, t, chance.choice(["system", "user", "assistant", "tool", None]), f"text {c} {t}", "x") for c in range(60) for t in range(chance.randint(1, 9))]
    rows += [(99, t, "user" if t % 2 == 0 else "assistant", f"text 99 {t}", "x") for t in range(5000)]  # several blocks
    repaired = repair_conversations(spark.createDataFrame(rows, TURNS))
    assert repaired.count() == len(rows)
    texts = {r.conv_id: r.text for r in training_texts(repaired).collect()}
    for conv, text in texts.items():
        before = START
        for role in messages(text):
            assert role in LEGAL[before]
            before = role
        assert text.count("<|im_start|>") == text.count("<|im_end|>")
    at = [texts[99].index(f"text 99 {t}<") for t in range(5000)]
    assert at == sorted(at) and all(r[3] in texts[r[0]] for r in rows[:300])


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, None, "user", "a<|im_end|>", "x"), (None, 0, "user", "b", "x"), (2, 0, "assistant", "c", "x"), (2, 0, "assistant", "c", "x")]
    repaired = repair_conversations(spark.createDataFrame(rows, TURNS))
    assert repaired.count() == 5 and repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
    assert all(r.text.count("<|im_end|>") == r.text.count("<|im_start|>") for r in training_texts(repaired).collect())


def test_blocks_are_cut_by_position_and_keep_the_least_cost(spark):
    chance = random.Random(9)
    roles = ["system", "user", "assistant", "tool", None]
    rows = [(c, chance.choice([0, 0, 0, t, None]), chance.choice(roles), f"{c} {t % 20}", "x") for c in (1, 2, None) for t in range(300)]
    turns = spark.createDataFrame(rows, TURNS)
    blocks = in_blocks(turns.drop("block"), 7).collect()
    for conv in (1, 2, None):
        places = sorted((r.block, r.place) for r in blocks if r.conv_id == conv)
        assert places == [(n // 7, n % 7) for n in range(300)]
    by_cost = {(before, given, action, after): cost for (before, given), ways in STEPS.items() for cost, after, action in ways}
    for conv in (1, 2, None):
        repaired = sorted((r for r in repair_conversations(turns, 7).collect() if r.conv_id == conv), key=lambda r: (r.block, r.place))
        given = [r.given_role if r.given_role in ("system", "user", "assistant") else None for r in repaired]
        before, cost = START, 0
        for role, r in zip(given, repaired):
            cost, before = cost + by_cost[before, role, r.action, r.role], r.role
        assert cost == min(cheapest(given, START)[0].values())
        numbers = [r.turn for r in repaired]
        assert numbers == sorted(numbers, key=lambda t: (t is None, t or 0))
