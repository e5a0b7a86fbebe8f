"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found with multi-index hashing. A fingerprint is cut into
segments. Two fingerprints within the allowed distance agree on at least one segment up to its
share of the differing bits, so every segment value in that small Hamming ball is looked up in a
table of all segment values, and the complete distance decides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtline.llm.components import connected_components
from courtline.llm.shared import store, with_row_key

BITS = 64


def fingerprint_of(text: str | None, shingle: int) -> int:
    """Majority vote, bit by bit, of the XXH64 hashes (seed 42) of the word shingles, as a signed long."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII case and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    votes = np.zeros(BITS, np.int64)
    for lo in range(0, n, 65536):
        hashes = [xxh64_intdigest(joined[s:e], 42)
                  for s, e in zip(starts[lo:min(n, lo + 65536)].tolist(), last[lo:lo + 65536].tolist())]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash fingerprint of the whole text as a long; 0 for texts without a word."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def near_fingerprints(prints: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Every pair (a, b) of the distinct longs in column ``print`` that differ in 1 to ``max_bits`` bits."""
    width = BITS // segments
    flips = [sum(1 << i for i in bits) for n in range(max_bits // segments + 1) for bits in combinations(range(width), n)]
    parts = F.array(*[F.shiftrightunsigned("print", width * k).bitwiseAND((1 << width) - 1) for k in range(segments)])
    table = prints.select("print", F.posexplode(parts).alias("segment", "value"))
    ball = table.select(F.col("print").alias("a"), "segment",
                        F.explode(F.transform(F.array(*map(F.lit, flips)), lambda f: f.bitwiseXOR(F.col("value")))).alias("value"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = ball.join(table.withColumnRenamed("print", "b"), ["segment", "value"]).where((F.col("a") < F.col("b")) & (distance <= max_bits))
    return found.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (hex) and component_id of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and component_id
    is the smallest doc_id that links reach. Copies share a fingerprint, which is searched once, so
    large groups of copies add no pairs. NULL, empty and blank texts have fingerprint 0. Repeated
    rows each keep a row; a component that has only NULL ids has a NULL component_id.
    """
    marked = store(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "fingerprints")
    classes = store(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "classes")
    groups = connected_components(near_fingerprints(classes.select("print"), max_bits))
    grouped = store(classes.join(groups, classes["print"] == groups["node"], "left").select("print", "first_id", "component"), "groups")
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("first_id").alias("smallest"))
    reached = grouped.join(smallest, "component", "left").select("print", F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("smallest")).alias("component_id"))
    return marked.join(reached, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id stays.

    NULL ids come last. Of repeated rows that agree in id and text, one stays.
    """
    keyed = with_row_key(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "row_id", "row_hash")
    groups = near_duplicates(keyed.select(order.alias("doc_id"), "doc.text"), shingle, max_bits)
    kept = groups.select("component_id.row_id", "component_id.row_hash").distinct()
    nth = F.row_number().over(Window.partitionBy("row_id", "row_hash").orderBy("row_id"))
    return keyed.join(kept, ["row_id", "row_hash"]).withColumn("nth", nth).where("nth = 1").select("doc.*")
