"""Leaks planted in made-up texts, and the edit distance against a plain table."""

import random

import numpy as np

from courtline.llm.decontaminate import best_passage, find_leaks, without_leaks, words_of

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "so") for b in ("la", "ne", "ri", "po", "du", "ga", "ve")]


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_passage_distance_matches_a_plain_table():
    chance = random.Random(4)
    for _ in range(200):
        item = [chance.randint(1, 4) for _ in range(chance.randint(1, 9))]
        text = [chance.randint(1, 4) for _ in range(chance.randint(0, 14))]
        edits, start = best_passage(np.array(item), np.array(text, dtype=int))
        assert edits == plain_distance(item, text) and 0 <= start <= len(text)


def test_exact_and_edited_items_are_found_and_clean_texts_are_not(spark):
    chance = random.Random(5)
    words = lambda n: [chance.choice(WORDS) + chance.choice(WORDS) for _ in range(n)]
    items = {i: words(15 + i) for i in range(20)}
    docs, planted = [], set()
    for d in range(120):
        text = words(150)
        if d % 3:
            item = list(items[d % 20])
            for _ in range(0 if d % 3 == 1 else 2):
                item[chance.randrange(len(item))] = "other"
            at = chance.randrange(150)
            text[at:at] = item
            planted.add((d, d % 20))
        docs.append((d, " ".join(text).upper() if d % 2 else ", ".join(text)))
    docs += [(None, None), (500, ""), (501, "word " * 5000)]
    leaks = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, ""), (92, "too short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == planted


def test_long_items_are_found_exact_and_edited(spark):
    chance = random.Random(8)
    words = lambda n: [chance.choice(WORDS) + chance.choice(WORDS) for _ in range(n)]
    items = {i: words(n) for i, n in enumerate([60, 100, 200, 200, 400, 400, 700, 1000])}
    docs, planted = [], {}
    for i, item in items.items():
        for share in (0, 0.1, 0.2):
            text, edits = list(item), int(len(item) * share)
            for at in chance.sample(range(1, len(item)), edits):  # the first word marks the start
                text[at] = "other"
            planted[len(docs), i] = (90, edits)
            docs.append((len(docs), " ".join(words(90) + text + words(50))))
    leaks = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id): (r.start_word, r.edits) for r in leaks.collect()} == planted


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f g h i")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, items).count() == 0 and find_leaks(docs.limit(0), items).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    chinese = "今天的天气非常好我们一起去公园散步吧"
    items = [(1, "Yes"), (2, "two words"), (3, "one two three four five six seven"), (4, chinese), (5, "好吧"), (6, "two words"), (7, "!?")]
    docs = [(1, "oh yes, yes"), (2, "Two, words two words"), (3, "a one two three four five six seven"), (4, "one two three four five six eight"),
            (5, "他说" + chinese.replace("公", "花") + "然后"), (6, "真的好吧"), (7, "yesterday two wordsmiths"), (8, None), (2, "Two, words two words"), (9, "")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    expected = sorted([(1, 1, 1, 0), (2, 2, 0, 0), (2, 6, 0, 0), (2, 2, 0, 0), (2, 6, 0, 0), (3, 3, 1, 0), (5, 4, 2, 1), (6, 5, 2, 0)])
    for lot_chars in (10, 1000):  # many lots, one lot
        leaks = find_leaks(docs, items, lot_chars=lot_chars)
        assert sorted((r.doc_id, r.item_id, r.start_word, r.edits) for r in leaks.collect()) == expected
        assert sorted(r.doc_id for r in without_leaks(docs, items, lot_chars=lot_chars).collect()) == [4, 7, 8, 9]


def test_short_items_match_a_plain_search(spark):
    chance = random.Random(2)
    some = lambda n: " ".join(chance.choice("abc") for _ in range(n))
    items, docs = [(i, some(chance.randint(1, 7))) for i in range(40)], [(d, some(chance.randint(0, 30))) for d in range(60)]
    leaks = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    plain = {(d, i, f" {text} ".index(f" {item} ") // 2) for d, text in docs for i, item in items if f" {item} " in f" {text} "}
    assert {(r.doc_id, r.item_id, r.start_word) for r in leaks.collect()} == plain and leaks.count() == len(plain)
    assert words_of("Ab-c 漢字x") == ["ab", "c", "漢", "字", "x"]
