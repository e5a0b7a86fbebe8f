"""Packed rows decode to the documents; row choice against a plain search."""

import random

import numpy as np

from courtline.llm.packing import best_fit, default_vocabulary, encode, id_type, load_encoding, pack_documents, position_ids


def plain_best_fit(lengths, width):
    rows, room = [], []
    for piece in sorted(range(len(lengths)), key=lambda p: (-lengths[p], p)):
        fits = [r for r in range(len(rows)) if room[r] >= lengths[piece]]
        if not fits:
            rows.append([])
            room.append(width)
            fits = [len(rows) - 1]
        best = min(fits, key=lambda r: room[r])
        rows[best].append(piece)
        room[best] -= lengths[piece]
    return rows, room


def test_best_fit_fills_rows_as_a_plain_search_does():
    chance = random.Random(9)
    for _ in range(60):
        width = chance.randint(3, 60)
        lengths = [chance.randint(1, width) for _ in range(chance.randint(0, 80))]
        rows = best_fit(lengths, width)
        assert sorted(p for r in rows for p in r) == list(range(len(lengths)))
        assert sorted(width - sum(lengths[p] for p in r) for r in rows) == sorted(plain_best_fit(lengths, width)[1])


def test_round_trip(spark):
    docs = {1: "a few words", 2: "ünïcödé \n\n text  ", 3: "long text " * 3000, 4: "x" * 120_000, 5: None, 6: "", None: "no id"}
    packed = pack_documents(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), default_vocabulary(), 256).collect()
    parts, kind = {}, id_type(default_vocabulary())
    for row in packed:
        ids = np.frombuffer(row.input_ids, kind)
        assert len(ids) == 256 and row.cu_seqlens[-1] == row.n_tokens and row.position_resets == row.cu_seqlens[:-1]
        assert np.flatnonzero(position_ids(row.cu_seqlens) == 0).tolist() == row.position_resets
        for i, (doc, offset) in enumerate(zip(row.doc_ids, row.doc_offsets)):
            parts.setdefault(doc, {})[offset] = ids[row.cu_seqlens[i]:row.cu_seqlens[i + 1]].tolist()
    decode = load_encoding(default_vocabulary()).decode
    assert {d: decode([i for o in sorted(p) for i in p[o]]) for d, p in parts.items()} == {d: t for d, t in docs.items() if t}
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_vocabulary()).count() == 0


def test_long_texts_encode_as_a_whole():
    chance = random.Random(12)
    bits = ["basketball", " conference", " 2024", "31-17", "  ", "\n\n", "'s", "...", " été", "字", "。", "½", "\x1c", "\t"]
    for weights in ([1] * 14, [0, 20] + [0] * 12, [0] * 9 + [20, 1, 0, 0, 0]):
        text = "".join(chance.choices(bits, weights, k=120_000))
        assert encode(text, default_vocabulary()).tolist() == load_encoding(default_vocabulary()).encode_ordinary(text)
