"""Two tokenizers' tokens aligned over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, everything before
belongs together: the text falls into groups of tokens that stand for the same bytes, and the two
tokens that end there are linked. Counted over the corpus, the links say which tokens correspond.

The ends of a whole lot of documents are two sorted lists. Merging them is cut into pieces of equal
work by binary searches along the diagonals of the merge path, so a very long document makes no piece
longer. Each piece finds its own common ends, and the groups that cross a border are stitched together.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtline.llm.packing import PART_CHARS, SPLIT
from courtline.llm.shared import store

LONG_GAP = re.compile(r"\s{50000}")
PIECE_ENDS = 1 << 16
LOT_CHARS = 1 << 18
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>"


class ByteTokens:
    """A byte-level BPE tokenizer from a JSON file; strings of special tokens are ordinary text."""

    def __init__(self, json_file: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(json_file)
        self.tokenizer.encode_special_tokens = True
        with open(json_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        # Printable Latin-1 characters stand for their own byte; the other bytes follow from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
        self.texts = [b""] * self.tokenizer.get_vocab_size()
        for text, i in ranks.items():
            self.texts[i] = text
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        # Where the ids follow the order of merges, the ids alone give the same tokens, much faster.
        self.quick = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if merged == sorted(merged) else None

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; the quick encoder can't take endless white space."""
        return [self.quick.encode_ordinary(t) if self.quick and not (len(t) > PART_CHARS and LONG_GAP.search(t))
                else self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


class PieceTokens:
    """A sentencepiece tokenizer; it puts a space before each text."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        self.texts = [bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i)
                      else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(self.model.vocab_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def merge_borders(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two ascending lists so that merging takes about ``work`` steps in each piece.

    On the diagonal that is d steps into the merge, a binary search finds how many of the d come
    from ``a``. An element of ``a`` goes before its equal in ``b``; such a pair is never cut apart.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        more = np.zeros(len(diagonal), bool)
        more[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & more, middle + 1, low), np.where(open_ & ~more, middle, high)
    from_b = diagonal - low
    inside = np.flatnonzero((low > 0) & (from_b < len(b)))
    from_b[inside[a[low[inside] - 1] == b[from_b[inside]]]] += 1
    return low, from_b


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the values that both ascending lists hold, piece by piece."""
    (cut_a, cut_b), found = merge_borders(a, b, work), []
    for a0, a1, b0, b1 in zip(cut_a, cut_a[1:], cut_b, cut_b[1:]):
        _, in_a, in_b = np.intersect1d(a[a0:a1], b[b0:b1], assume_unique=True, return_indices=True)
        found.append((in_a + a0, in_b + b0))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


class Aligner:
    """Aligns the tokens of two tokenizers, given by their files."""

    def __init__(self, bytes_file: str, pieces_file: str):
        self.a, self.b = ByteTokens(bytes_file), PieceTokens(pieces_file)
        self.length = [np.array([len(t) for t in side.texts]) for side in (self.a, self.b)]
        names = [[str(i) for i in range(len(side.texts))] for side in (self.a, self.b)]
        # How a token is written: inside its side of the group, and at the end of it.
        self.written = [n + end for side, last in zip(names, "|;") for end in (",", last) for n in side]

    def align(self, texts: list[str | None]) -> list[tuple]:
        """For each text, the values of ``ALIGNED``."""
        rows: list[tuple] = [(0, 0, 0, 0, "", [])] * len(texts)
        asked = [i for i, t in enumerate(texts) if t]
        ids_a, ids_b = self.a.encode([" " + texts[i] for i in asked]), self.b.encode([texts[i] for i in asked])
        kept = [n for n, i in enumerate(asked) if (spelt := (" " + texts[i]).encode("utf-8", "replace"))
                == b"".join(map(self.a.texts.__getitem__, ids_a[n])) == b"".join(map(self.b.texts.__getitem__, ids_b[n])) and spelt]
        if not kept:
            return rows
        sides = [[ids[n] for n in kept] for ids in (ids_a, ids_b)]
        count = [np.array([len(x) for x in side]) for side in sides]
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, total.sum()) for side, total in zip(sides, count))
        at_a, at_b = common_ends(np.cumsum(self.length[0][a]), np.cumsum(self.length[1][b]))
        # Groups run from one common end to the next, across pieces; every text ends with one.
        in_a, in_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[at_a], last_b[at_b] = True, True
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(at_b + 1 - in_b, in_a)] = a + last_a * len(self.length[0])
        order[np.arange(len(b)) + np.repeat(at_a + 1, in_b)] = b + last_b * len(self.length[1]) + 2 * len(self.length[0])
        pairs = a[at_a] * len(self.length[1]) + b[at_b]
        tokens = np.cumsum(count[0] + count[1])
        groups = np.searchsorted(at_a, np.cumsum(count[0]))
        start = first = 0
        for n, na, nb, end, until in zip(kept, count[0].tolist(), count[1].tolist(), tokens.tolist(), groups.tolist()):
            text = "".join(map(self.written.__getitem__, order[start:end].tolist()))[:-1]
            links = until - first
            rows[asked[n]] = (na, nb, links, links, sha256(text.encode("ascii")).hexdigest(), pairs[first:until])
            start, first = end, until
        return rows


@cache
def load_aligner(bytes_file: str, pieces_file: str) -> Aligner:
    """The tokenizers, loaded once in each Python process."""
    return Aligner(bytes_file, pieces_file)


def default_files() -> tuple[str, str]:
    """A byte-level and a sentencepiece vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def lots(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about ``LOT_CHARS`` characters together, or one longer text."""
    start = held = 0
    for i, chars in enumerate(pc.utf8_length(batch["text"]).to_pylist()):
        held += chars or 0
        if held >= LOT_CHARS:
            yield batch.slice(start, i + 1 - start)
            start, held = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def _align_batches(files: tuple[str, str], schema: pa.Schema):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot in lots(batch):
                columns = [lot["doc_id"], *zip(*load_aligner(*files).align(lot["text"].to_pylist()))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return align


def _rate_batches(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray, schema: pa.Schema):
    """Adds up the counts of each document's links, and how many of them are their B token's most frequent."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(pairs, batch["pairs"].flatten().to_numpy())
            border = np.concatenate([[0], np.cumsum(batch["n_links"].to_numpy())])
            for name, value in (("n_best", best), ("count_sum", counts)):
                total = np.concatenate([[0], np.cumsum(value[at], dtype=np.int64)])
                batch = batch.append_column(name, pa.array(total[border[1:]] - total[border[:-1]]))
            yield batch.select(schema.names)

    return rate


def align_tokens(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of every document.

    ``files`` names a byte-level vocabulary (A) and a sentencepiece model (B). n_groups counts the
    groups of tokens that stand for the same bytes, n_links the tokens of A and B that end together.
    count_sum adds up how often the corpus holds each of these links' pairs of ids, and n_best counts
    the links whose pair is the most frequent one of its B id, ties included. groups_sha256 is the
    hash of the groups, written like ``a1,a2|b1;a3|b2,b3``.

    Texts that are NULL or empty, or that either tokenizer changes, have no tokens: zeros and ''. Very
    long texts are encoded whole. Repeated rows each keep a row, and all of them count.
    """
    rows = docs.select("doc_id", "text")
    shape = StructType([docs.schema["doc_id"], *StructType.fromDDL(ALIGNED)])
    aligned = store(rows.mapInArrow(_align_batches(files, to_arrow_schema(shape)), shape), "aligned")
    # One of two linked tokens ends with the other, so a vocabulary has at most as many pairs as
    # its tokens have bytes (about 500,000), however large the corpus is.
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count().toPandas().sort_values("pair")
    pairs, count = counts["pair"].to_numpy(np.int64), counts["count"].to_numpy(np.int64)
    b = pairs % len(load_aligner(*files).b.texts)
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, count)
    result = StructType([f for f in shape if f.name not in ("pairs", "groups_sha256")]).add("n_best", "long").add("count_sum", "long").add("groups_sha256", "string")
    return aligned.mapInArrow(_rate_batches(pairs, count, count == highest[b], to_arrow_schema(result)), result)
