"""Fingerprints, pairs and groups against brute force. All texts and graphs are made up."""

import random

from xxhash import xxh64_intdigest

from courtline.llm.components import connected_components
from courtline.llm.simhash import keep_one_per_group, near_duplicates, near_fingerprints


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_groups_match_brute_force(spark):
    chance = random.Random(13)
    texts = ["", None, "one", "One two", " É x\x0by", "a b c d"] + [" ".join(chance.choice("abcdefgh") for _ in range(chance.randint(3, 9))) for _ in range(250)]
    texts += texts[100:150] + ["A  b\tC d"]
    docs = [(i, t, "x") for i, t in enumerate(texts)]
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = smallest_reachable(range(len(texts)), links)
    frame = spark.createDataFrame(docs, "doc_id long, text string, print string")
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(frame).collect()} == {(i, f"{prints[i]:016x}", want[i]) for i in want}
    kept = keep_one_per_group(frame.union(frame))
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert near_duplicates(frame.limit(0)).count() == 0 and keep_one_per_group(frame.limit(0)).count() == 0


def test_near_fingerprints_match_brute_force(spark):
    chance = random.Random(14)
    values = {chance.getrandbits(64) for _ in range(60)}
    values |= {v ^ sum(1 << b for b in chance.sample(range(64), chance.randint(1, 5))) for v in values for _ in range(3)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert set(map(tuple, near_fingerprints(spark.createDataFrame([(v,) for v in signed], "print long")).collect())) == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5, 5), (None, 7), (2000, 2001)]
    got = {}
    for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect():
        got.setdefault(r.component, set()).add(r.node)
    assert sorted(map(sorted, got.values())) == [list(range(301)), list(range(1000, 1200)), [2000, 2001]]
