"""From raw documents to packed training rows, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the session, the documents the stage before it kept, and
the folder of the stored tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import decontaminate, language, mixing, packing, simhash
from courtline.llm.shared import store
from courtline.sources.tables import read_table


# Bytes that the phrases of a text have on average, at least, if it is in a language the samples teach. Clean documents have
# 5, other languages 1 to 2. Short texts may be mostly numbers, so only texts far from every language count there.
LONG_CHARS, LEAST_IN_LONG, LEAST_IN_SHORT = 200, 2.1, 1.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach, and those without a letter."""
    samples = language.learn_languages(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    guess = language.language_of(F.col("text"), samples)
    least = F.when(F.length("text") >= LONG_CHARS, LEAST_IN_LONG).otherwise(LEAST_IN_SHORT)
    return docs.where((guess["lang_pred"] != language.UNKNOWN) & (guess["phrase_bytes"] >= least))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes near its target number of words."""
    return mixing.mixed_documents(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the mix into packed rows of token ids."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
