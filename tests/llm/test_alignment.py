"""Token alignment against a plain walk over the bytes."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from courtline.llm.alignment import align_tokens, common_ends, default_files, merge_borders

# Made up for the test, with characters that the tokenizers treat differently.
TEXTS = ["The quick brown fox can't jump; 12345 naïve façades!", "", None, " ", "\n\n  tabs\tand  spaces   ", "mark ▁ inside", "<s> <|endoftext|> </s>",
         "漢字とカナ 😀 emoji", "a" * 5000, "x" + " " * 150_000 + "y", "null\0byte", "é́ combined", "The quick brown fox can't jump; 12345 naïve façades!"]


def plain_alignment(texts):
    """The same columns, one token after the other."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    bytes_file, pieces_file = default_files()
    a, b = Tokenizer.from_file(bytes_file), SentencePieceProcessor(model_file=pieces_file)
    a.encode_special_tokens = True
    rows, seen = [], Counter()
    for text in texts:
        if not text:
            rows.append(None)
            continue
        encoded = a.encode(" " + text, add_special_tokens=False)
        pieces = [b.id_to_piece(i) for i in b.encode(text)]
        spelt = b"".join(bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces)
        if spelt != (" " + text).encode() or decoders.ByteLevel().decode(encoded.tokens) != " " + text:
            rows.append(None)
            continue
        ends = [{}, {}]
        for side, sizes in enumerate(([len(t) for t in encoded.tokens],  # a character for each byte
                                      [1 if p.startswith("<0x") else len(p.replace("▁", " ").encode()) for p in pieces])):
            at = 0
            for i, size in enumerate(sizes):
                at += size
                ends[side][at] = i
        ids, groups, links, last = (encoded.ids, b.encode(text)), [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            here = ends[0][end] + 1, ends[1][end] + 1
            groups.append("|".join(",".join(map(str, ids[s][last[s]:here[s]])) for s in (0, 1)))
            links.append((ids[0][here[0] - 1], ids[1][here[1] - 1]))
            last = here
        seen.update(links)
        rows.append((len(ids[0]), len(ids[1]), groups, links))
    highest = {}
    for (_, two), n in seen.items():
        highest[two] = max(n, highest.get(two, 0))
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (r[0], r[1], len(r[2]), len(r[3]), sum(seen[p] == highest[p[1]] for p in r[3]), sum(seen[p] for p in r[3]),
             hashlib.sha256(";".join(r[2]).encode()).hexdigest()) for r in rows]


def test_alignment_matches_plain_walk(spark):
    draw = random.Random(5)
    pool = [*"abc ABC  019.,'\n", "the ", "ing ", "é", "中", "▁", "　", "😀", "<s>", "'s", "\t"]
    texts = TEXTS + ["".join(draw.choices(pool, k=draw.randrange(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, pairs string, n_links long")
    got = sorted(tuple(r) for r in align_tokens(docs.repartition(4), default_files()).collect())
    assert got == [(i, *r) for i, r in enumerate(plain_alignment(texts))]


def test_no_documents(spark):
    docs = spark.createDataFrame([(None, None)], "doc_id long, text string")
    assert align_tokens(docs.limit(0), default_files()).collect() == []
    assert [tuple(r) for r in align_tokens(docs, default_files()).collect()] == [(None, 0, 0, 0, 0, 0, 0, "")]


def test_pieces_have_equal_work_and_lose_nothing():
    draw = np.random.default_rng(1)
    for size in (0, 1, 7, 500):
        for share in (0.1, 0.5, 1.0):
            a, b = (np.flatnonzero(draw.random(size) < p) for p in (share, 0.4))
            for work in (1, 3, 64, 10_000):
                one, two = merge_borders(a, b, work)
                steps = np.diff(one) + np.diff(two)
                assert steps.sum() == len(a) + len(b) and (steps <= work + 1).all()
                at_a, at_b = common_ends(a, b, work)
                assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
