"""Helpers that several corpus operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.session import scratch_path

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage, and a lost executor costs a reread instead of a recomputation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucket_of(doc_id: Column, buckets: int) -> Column:
    """Stable bucket of a document: CRC-32 of its id as text, modulo ``buckets`` (NULL: bucket 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % buckets, F.lit(0))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``doc``, beside row_id and row_hash: never NULL, equal for rows that agree in id, text and source."""
    source = [c for c in ("source",) if c in docs.columns]
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("row_id"),
                       F.xxhash64("text", *source).alias("row_hash"))


def join_evenly(rows: DataFrame, table: DataFrame, keys: list[str], copies: str) -> DataFrame:
    """Join each row with its key's row in ``table`` without gathering a common key in one task.

    ``table`` has one row per key, and ``copies`` says how many rows have that key. At most a
    thousand keys can have over a thousandth of all rows each, so their part of the table is small
    enough to send to every task; the other keys are shuffled. NULL keys match each other.
    """
    key = [F.struct(*keys).alias("key")]
    left = rows.select(*key, F.struct("*").alias("row"))
    right = store(table.select(*key, F.struct(*[c for c in table.columns if c not in (*keys, copies)]).alias("found"), F.col(copies).alias("copies")), "keys")
    most = (right.agg(F.sum("copies")).head()[0] or 0) // 1000
    common = right.where(F.col("copies") > most).select("key", F.lit(True).alias("is_common"), F.col("found").alias("common"))
    marked = left.join(F.broadcast(common), "key", "left")
    done = marked.where("is_common").select("row.*", "common.*")
    rest = marked.where("is_common is null").join(right.where(F.col("copies") <= most), "key")
    return done.unionByName(rest.select("row.*", "found.*"))
