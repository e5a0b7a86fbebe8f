"""Longest phrases against a plain search, and held-out accuracy on the stored documents."""

import random


from pyspark.sql import functions as F

from courtline.llm.language import BLOCK, identify_languages, phrases, plain
from courtline.sources.tables import read_table


def plain_phrases(text: bytes, sample: bytes) -> int:
    total = 0
    for lo in range(0, len(text), BLOCK):
        block, at = text[lo:lo + BLOCK], 0
        while at < len(block):
            end = at + 1
            while end < len(block) and block[at:end + 1] in sample:
                end += 1
            at, total = end, total + 1
    return total


def test_phrases_match_a_plain_search():
    chance = random.Random(12)
    samples = tuple((lang, "".join(chance.choice(letters) for _ in range(400))) for lang, letters in (("a", "abcd é"), ("b", "cdef ")))
    texts = ["".join(chance.choice("abcdefgé ") for _ in range(chance.choice([0, 1, 30, 1500]))) for _ in range(60)]
    got = phrases([plain(t) for t in texts], samples)
    assert got.tolist() == [[plain_phrases(plain(t), plain(s)) for _, s in samples] for t in texts]


def test_held_out_accuracy(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = identify_languages(docs).join(docs.select("doc_id", "lang", F.length("text").alias("n")), "doc_id").where("held_out and n > 40").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "en", 1), (2, "", "en", 1), (3, "123 !?", None, 1), (4, "the cat and the dog", "en", 1), (None, "the dog", None, 1),
                                  (5, "der Hund und die Katze", "de", 1), (6, "the cat " * 30000, None, 1)], "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in identify_languages(docs, folds=10**9).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5, 6)] == ["und", "und", "und", "en", "de", "en"] and got[1].score == 0
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 7
    assert {r.lang_pred for r in identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
    assert identify_languages(docs.limit(0)).count() == 0
