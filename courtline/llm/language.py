"""Language identification by cross-parsing.

A text is cut, from left to right, into the longest phrases that occur somewhere in a sample of a
language. The language that explains the text in the fewest phrases per byte wins. A suffix
automaton of the sample answers "does this phrase, one byte longer, still occur?" in one step. Its
transitions are laid out as a table, so many texts advance by one byte in a single array operation.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtline.llm.shared import bucket_of

UNKNOWN = "und"
# Texts are parsed in blocks of this many bytes; a phrase ends where its block ends.
BLOCK = 1024
LANES = 16384
PHRASE_END = np.int32(1 << 30)


def plain(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of the sample."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in sample:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = new
            at = link[at]
        if at >= 0:
            target = steps[at][byte]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and steps[at].get(byte) == target:
                    steps[at][byte] = copy
                    at = link[at]
        last = new
    return steps


def transition_table(sample: bytes, classes: np.ndarray, width: int) -> np.ndarray:
    """Flat table of next states by state and byte class.

    Where a phrase can't grow, the entry starts the next phrase with the byte and is marked.
    """
    steps = suffix_automaton(sample)
    first = np.full(width, PHRASE_END, np.int32)
    for byte, state in steps[0].items():
        first[classes[byte]] = PHRASE_END | state * width
    table = np.tile(first, (len(steps), 1))
    for state, nexts in enumerate(steps):
        for byte, target in nexts.items():
            table[state, classes[byte]] = target * width
    table[0] = first  # before the first byte, and after one that the sample lacks, a phrase starts
    return table.ravel()


@lru_cache(maxsize=4)
def automata(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, int, list[np.ndarray]]:
    """Byte classes and one transition table per language; built once in each Python process."""
    texts = [plain(sample) for _, sample in samples]
    seen = sorted(set(b"".join(texts)))
    classes = np.zeros(256, np.uint8)  # class 0: bytes that no sample holds
    classes[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    return classes, width, [transition_table(t, classes, width) for t in texts]


def phrases(texts: list[bytes], samples: tuple[tuple[str, str], ...]) -> np.ndarray:
    """Number of phrases of each text (rows) under each language (columns)."""
    classes, _, tables = automata(samples)
    sizes = np.array([len(t) for t in texts], np.int64)
    codes = classes[np.frombuffer(b"".join(texts), np.uint8)]
    blocks = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(texts)), blocks)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = np.repeat(np.cumsum(sizes) - sizes, blocks) + nth * BLOCK
    length = np.minimum(BLOCK, np.repeat(sizes, blocks) - nth * BLOCK)
    found = np.zeros((len(texts), len(tables)), np.int64)
    order = np.argsort(-length, kind="stable")
    for lot in np.split(order, range(LANES, len(order), LANES)):
        if not len(lot):
            continue
        long, begin = length[lot], start[lot]
        # active[i]: how many of the lanes, longest first, have a byte i.
        active = np.searchsorted(-long, -np.arange(long[0]), side="left")
        for k, table in enumerate(tables):
            state = np.zeros(len(lot), np.int32)
            ended = np.zeros(len(lot), np.int64)
            for i, n in enumerate(active):
                step = table[state[:n] + codes[begin[:n] + i]]
                ended[:n] += step >> 30
                state[:n] = step & (PHRASE_END - 1)
            np.add.at(found[:, k], owner[lot], ended)
    return found


def learn_languages(docs: DataFrame, passages: int = 32, passage_chars: int = 800) -> tuple[tuple[str, str], ...]:
    """A text sample per language, from ``passages`` documents with a language and a text each.

    The documents are those with the smallest hash of their id, so reruns agree. At most
    ``passages * passage_chars`` characters per language reach the driver.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", F.length("text").alias("chars"))
    chance = F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample"))
    first = Window.partitionBy("lang").orderBy(F.col("chars") < passage_chars, chance, "doc_id")
    chosen = known.withColumn("n", F.row_number().over(first)).where(F.col("n") <= passages).select("doc_id", "lang").distinct()
    middle = F.greatest(F.lit(1), (F.length("text") / 2 - passage_chars / 2).cast("int"))
    # The chosen ids are at most ``passages`` per language, so they may go to every task.
    rows = (docs.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").where("text is not null")
            .select("lang", "doc_id", F.substring("text", middle, F.lit(passage_chars)).alias("passage"))
            .distinct().orderBy("lang", "doc_id", "passage").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).append(row.passage)
    return tuple((lang, "\n".join(parts[:passages])) for lang, parts in sorted(samples.items()))


def language_of(text: Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """Struct of the predicted language, a score and phrase_bytes.

    The score is the share of the runner-up's phrases in those of the best two: 0.5 is a toss-up,
    and near 1 the winner needs far fewer phrases. A tie goes to the language that sorts first.
    Texts that are NULL or have no letter get ``und`` with score 0; so does every text when no
    language was learned. phrase_bytes is the average length of a phrase in the predicted language:
    in a language that was not learned, all phrases are short.
    """

    @F.pandas_udf("lang_pred string, score double, phrase_bytes double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        plainly = [plain(t or "") for t in texts]
        counts = phrases(plainly, samples)
        best = counts.argmin(axis=1)
        two = np.sort(np.concatenate([counts, np.full((len(counts), 1), counts.max(initial=1) * 4)], axis=1), axis=1)
        score = two[:, 1] / np.maximum(two[:, 0] + two[:, 1], 1)
        length = np.array([len(t) for t in plainly]) / np.maximum(two[:, 0], 1)
        return pd.DataFrame({"lang_pred": [samples[i][0] for i in best], "score": score, "phrase_bytes": length})

    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("phrase_bytes"))
    if not samples:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), identify(text)).otherwise(nothing)


def identify_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document.

    Languages are learned from the texts and languages of the documents outside fold 0 of
    ``folds``; those in fold 0 are held out, for measuring accuracy. Every row keeps a row.
    """
    fold = bucket_of(F.col("doc_id"), folds)
    samples = learn_languages(docs.where(fold != 0))
    guess = docs.select("doc_id", (fold == 0).alias("held_out"), language_of(F.col("text"), samples).alias("guess"))
    return guess.select("doc_id", "held_out", "guess.lang_pred", "guess.score")
