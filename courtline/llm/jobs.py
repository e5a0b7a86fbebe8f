"""The corpus operators applied to the stored tables of a folder.

Every function takes ``(spark, folder)`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import (alignment, chat, decontaminate, identifiers, language, mixing, near_vectors, neighbours, packing, quantise,
                           simhash, token_counts, toxicity)
from courtline.sources.tables import read_table


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of all sources at their target weights takes each document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), token_counts.default_model())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from four fifths of the documents."""
    return language.identify_languages(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, exactly or with a few words changed."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 4096 token ids."""
    return packing.pack_documents(read_table(spark, folder, "documents"), packing.default_vocabulary())


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers in each document."""
    return identifiers.find_identifiers(read_table(spark, folder, "documents"))


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with a legal order of roles, rendered turn by turn."""
    return chat.repair_conversations(read_table(spark, folder, "conversations"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of eight bytes, with the error this makes."""
    return quantise.quantise(read_table(spark, folder, "embeddings"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the embeddings whose cosine is at least 0.95."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    return alignment.align_tokens(read_table(spark, folder, "documents"), alignment.default_files())
