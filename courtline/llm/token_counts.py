"""Token counts, truncation points and token budgets without re-encoding.

``pieces.Pieces`` finds the exact token count of every prefix of a text by dynamic programming
over its characters. The last count is the text's own; the others say where to cut it for any
budget.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.pieces import load_pieces


def default_model() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of the whole text under the model (NULL counts as empty)."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        pieces = load_pieces(model_file)
        return pd.Series([pieces.count(t) for t in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def prefix_token_counts(text: Column, model_file: str) -> Column:
    """Array whose element n is the token count of the first n characters (NULL counts as empty)."""

    @F.pandas_udf("array<int>")
    def counts(texts: pd.Series) -> pd.Series:
        pieces = load_pieces(model_file)
        return pd.Series([pieces.prefix_counts(t).astype("int32") for t in texts], dtype=object)

    return counts(F.coalesce(text, F.lit("")))


def truncate(text: Column, budget: int, model_file: str) -> Column:
    """The longest prefix of the text that encodes to at most ``budget`` tokens (NULL stays NULL)."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series) -> pd.Series:
        pieces = load_pieces(model_file)
        return pd.Series([None if t is None else t[:pieces.longest_prefix(t, budget)] for t in texts], dtype=object)

    return cut(text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``; one row per document.

    NULL and empty texts have no bytes and no tokens. Repeated rows each keep a row, and columns
    other than doc_id and text are ignored.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), model_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
