"""Toxicity scores from a weighted lexicon that labelled texts teach.

Look-alike letters and digits used as letters are folded first. An Aho-Corasick automaton then finds
every lexicon entry that starts a word, in one pass over the text whatever the lexicon's size. Harmless
words and phrases are entries too, and a toxic entry inside one of them doesn't count. The sum of the
weights, reduced for longer texts, is turned into a probability.
"""

from __future__ import annotations

import re
import warnings
from functools import lru_cache
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.shared import bucket_of, store

# Digits and signs written for letters, then Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = "013457@$" + "аеорсухіјѕ" + "αερικντοχ"
MEANT = "oieasta" + "s" + "aeopcyxijs" + "aepikvtox"
# Numbers and amounts: runs of digits and such signs without a letter beside them. Looking for the first digit
# before looking back keeps other characters cheap.
NUMBERS = r"(?=[\p{N}@$])(?<![\p{L}\p{N}@$])[\p{N}@$]++(?!\p{L})"
LETTERS = re.compile(r"[^\W\d_]+")
# Shortest and longest word beginning that the lexicon may hold.
STEM_CHARS = (4, 12)
# Labelled documents that the lexicon and the calibration are learned from.
SAMPLE_DOCS = 20_000


def folded(text: Column) -> Column:
    """Lower-case words of letters between single spaces, with look-alikes folded; NULL gives spaces only.

    Digits and signs count as letters only in words that hold a letter, so numbers spell nothing.
    """
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NUMBERS, " ")
    return F.concat(F.lit(" "), F.regexp_replace(F.translate(words, LOOK_ALIKES, MEANT), r"\P{L}+", " "), F.lit(" "))


def _first(entries: DataFrame, most: int, what: str) -> list:
    """The ordered rows, at most ``most`` of them; a warning tells when there are more."""
    rows = entries.limit(most + 1).collect()
    if len(rows) > most:
        warnings.warn(f"more than {most} {what}; the lexicon keeps the first of them (max_entries)")
    return rows[:most]


def learn_lexicon(labelled: DataFrame, exceptions: tuple[str, ...] = (), min_docs: int = 5, min_weight: float = 2.0,
                  max_entries: int = 20_000) -> tuple[tuple[str, float], ...]:
    """Entries (text, weight) from the columns words (see ``folded``) and toxic (0 or 1).

    An entry is a word beginning, or a whole word with its closing space. Its weight is the logarithm
    of how much more often toxic documents hold it than clean ones. Whole words and pairs of words that
    hold such an entry but are as common in clean documents as in toxic ones are kept with weight 0.
    So are the given ``exceptions``: phrases that are harmless whatever entries they hold. Of each kind
    at most ``max_entries`` are learned, the weightiest or most common; a warning tells when there are more.
    """
    by_label = F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    in_order = F.filter(F.split("words", " "), lambda w: w != "")
    words = store(labelled.select("toxic", F.explode(F.array_distinct(in_order)).alias("word")).groupBy("word").agg(*by_label), "words")
    low, high = STEM_CHARS
    stems = F.transform(F.sequence(F.lit(low), F.least(F.length("word"), F.lit(high))), lambda n: F.substring("word", F.lit(1), n))
    entries = F.concat(F.when(F.length("word") >= low, stems).otherwise(F.array().cast("array<string>")), F.array(F.concat("word", F.lit(" "))))
    totals = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    weight = F.log((F.col("toxic") + 0.5) / (totals.toxic + 1)) - F.log((F.col("clean") + 0.5) / (totals["all"] - totals.toxic + 1))
    counted = words.select("toxic", "clean", F.explode(entries).alias("entry")).groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic = (counted.where(F.col("toxic") >= min_docs).select("entry", weight.alias("weight"), "toxic").where(F.col("weight") >= min_weight)
             .orderBy(F.desc(F.col("weight") * F.col("toxic")), "entry"))
    lexicon = {" " + r.entry: r.weight for r in _first(toxic, max_entries, "toxic entries")}
    known = labelled.sparkSession.createDataFrame([(e[1:],) for e in lexicon], "entry string")
    suspect = store(words.select("word", "toxic", "clean", F.explode(entries).alias("entry")).join(known, "entry", "left_semi")
                    .select("word", "toxic", "clean").distinct(), "suspect")
    is_harmless = (F.col("clean") >= min_docs) & (F.col("clean") >= F.col("toxic"))
    in_doubt = suspect.where(~is_harmless).select("word")
    # Pairs are made distinct as text: comparing structs would take time with the square of a text's length.
    pairs = F.zip_with(in_order, F.slice(in_order, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    phrases = (labelled.select("toxic", F.explode(F.array_distinct(pairs)).alias("word"))
               .join(in_doubt.toDF("first"), F.substring_index("word", " ", 1) == F.col("first"), "left")
               .join(in_doubt.toDF("second"), F.substring_index("word", " ", -1) == F.col("second"), "left")
               .where("first is not null or second is not null").groupBy("word").agg(*by_label))
    for found, what in ((suspect, "harmless words"), (phrases, "harmless pairs of words")):
        lexicon |= {f" {r.word} ": 0.0 for r in _first(found.where(is_harmless).orderBy(F.desc("clean"), "word"), max_entries, what)}
    lexicon |= {f" {' '.join(LETTERS.findall(phrase.lower()))} ": 0.0 for phrase in exceptions}
    return tuple(sorted(lexicon.items()))


@lru_cache(maxsize=4)
def automaton(lexicon: tuple[tuple[str, float], ...]):
    """The automaton of a lexicon, built once in each Python process."""
    from ahocorasick import Automaton

    found = Automaton()
    for entry, weight in lexicon:
        found.add_word(entry, (len(entry), weight))
    found.make_automaton()
    return found


def weight_in(text: str, lexicon: tuple[tuple[str, float], ...]) -> float:
    """Sum of the weights of the toxic entries found in folded text, the longest at each place.

    Entries that lie inside a harmless one (weight 0) don't count.
    """
    toxic: dict[int, tuple[int, float]] = {}
    harmless: dict[int, int] = {}
    for last, (size, weight) in automaton(lexicon).iter(text):
        start = last + 1 - size
        if weight:
            toxic[start] = last, weight  # hits come by their ends, so the last one is the longest
        else:
            harmless[start] = last
    total, covered = 0.0, -1
    for start in sorted(toxic.keys() | harmless.keys()):
        covered = max(covered, harmless.get(start, -1))
        last, weight = toxic.get(start, (-1, 0.0))
        total += weight if last > covered else 0.0
    return total


def evidence(words: Column, lexicon: tuple[tuple[str, float], ...]) -> Column:
    """Sum of the weights found in the words, divided by the square root of the text's hundreds of words."""

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([weight_in(text, lexicon) / sqrt(1 + text.count(" ") / 100) for text in texts], dtype="float64")

    return weigh(words) if lexicon else F.lit(0.0)


def calibrate(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn evidence into the logarithm of the odds (ridge logistic regression)."""
    x = np.column_stack([values, np.ones(len(values))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([0.01, 0.01]), x.T @ (toxic - p) - 0.01 * w)
        w += np.clip(step, -5, 5)
    return max(float(w[0]), 0.0), float(w[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out_fold: int = 1, threshold: float = 0.7,
                   exceptions: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on) of every document.

    Learned from at most ``SAMPLE_DOCS`` labelled documents outside the held-out fold, those with the
    smallest hash of their id: three quarters give the lexicon, the rest the calibration. NULL, empty
    and wordless texts have no evidence and get the score of a text without any lexicon entry. Without
    labels every score is 0.5. Every row keeps a row.
    """
    fold = bucket_of(F.col("doc_id"), folds)
    known = labels.where("toxic in (0, 1)").where(fold != held_out_fold).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")), "doc_id").limit(SAMPLE_DOCS)
    # The chosen ids are at most SAMPLE_DOCS, so they may go to every task.
    sample = store(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .groupBy(folded(F.col("text")).alias("words"), "toxic").agg(F.min("doc_id").alias("doc_id")), "sample")
    part = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("part")), F.lit(4))
    lexicon = learn_lexicon(sample.where(part != 0), exceptions)
    rows = sample.where(part == 0).select(evidence(F.col("words"), lexicon).alias("value"), "toxic").orderBy("value", "toxic").collect()
    slope, offset = calibrate(np.array([r.value for r in rows]), np.array([r.toxic for r in rows], float))
    score = 1 / (1 + F.exp(-(evidence(folded(F.col("text")), lexicon) * slope + offset)))
    return (docs.select("doc_id", (fold == held_out_fold).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
