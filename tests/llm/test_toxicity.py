"""Toxicity learned from made-up insults; held-out documents measure it."""

import random

from pyspark.sql import functions as F

from courtline.llm.toxicity import folded, learn_lexicon, score_toxicity, weight_in


def plain_weight(text, lexicon):
    """The same sum by trying every entry at every place."""
    hits = [(at, at + len(entry), weight) for entry, weight in lexicon for at in range(len(text)) if text.startswith(entry, at)]
    toxic = [h for h in hits if h[2] and not any(g[0] == h[0] and g[1] > h[1] and g[2] for g in hits)]
    return sum(w for a, b, w in toxic if not any(not g[2] and g[0] <= a and g[1] >= b for g in hits))


def test_matching_equals_a_plain_search():
    chance = random.Random(3)
    word = lambda: "".join(chance.choice("ab") for _ in range(chance.randint(1, 4)))
    for _ in range(300):
        entries = {" " + word() + chance.choice(["", " "]): float(chance.randint(1, 4)) for _ in range(4)}
        entries |= {" " + " ".join(word() for _ in range(chance.randint(1, 3))) + " ": 0.0 for _ in range(3)}
        lexicon, text = tuple(sorted(entries.items())), " " + " ".join(word() for _ in range(12)) + " "
        assert weight_in(text, lexicon) == plain_weight(text, lexicon)


def test_exceptions_cover_the_entries_inside_them_and_numbers_spell_nothing(spark):
    lexicon = ((" dressed to kill ", 0.0), (" kill", 3.0))
    assert weight_in(" dressed to kill ", lexicon) == 0 and weight_in(" dressed to kill a killer ", lexicon) == 3
    texts = spark.createDataFrame([("455 people paid $5 or 3.50",), ("a55 and P30PLE",), (None,)], "text string")
    assert [r[0].split() for r in texts.select(folded(F.col("text"))).collect()] == [["people", "paid", "or"], ["ass", "and", "people"], []]


def test_harmless_pairs_are_learned(spark):
    rows = [(f" you grumble {i} ", 1) for i in range(40)] + [(f" thunder grumble {i} ", 0) for i in range(6)] + [(f" fair weather {i} ", 0) for i in range(400)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "words string, toxic int"))
    assert weight_in(" you grumble ", lexicon) > 2 and weight_in(" thunder grumble ", lexicon) == 0


def test_held_out_documents_and_odd_rows(spark):
    chance = random.Random(6)
    docs, labels = [], []
    for i in range(1500):
        toxic = int(i % 5 == 0)
        words = ["".join(chance.choice("abdeglnprtu") for _ in range(6)) for _ in range(40)]
        if toxic:  # made-up insults, some written with digits or Cyrillic letters
            words[chance.randrange(40)] = chance.choice(["Grumbelwit", "grumb3lwit", "GRUМBELWIT".replace("М", "M"), "snorkface", "sn0rkface"])
        docs.append((i, " ".join(words), 0))
        labels.append((i, toxic))
    docs += [(2000, None, 0), (2001, "", 0), (None, "grumbelwit", 0), (2002, "grumbelwit " * 20000, 0)]
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string, score int"), spark.createDataFrame(labels + [(None, 1), (2000, None)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert len(rows) == 1504 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows.values())
    held = [r for i, r in rows.items() if r.held_out and i is not None and i < 1500]
    assert len(held) > 400 and sum(r.predicted == int(r.doc_id % 5 == 0) for r in held) >= 0.99 * len(held)
    assert rows[2000].predicted == rows[2001].predicted == 0 and rows[2002].predicted == 1
    assert {r.score for r in score_toxicity(docs.limit(3), labels.limit(0)).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), labels).count() == 0
