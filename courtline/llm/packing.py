"""Documents as token ids, packed into rows of one length.

Each lot of documents is packed by itself, by best-fit decreasing: the longest piece goes first, to
the row with the least room that still holds it. A segment tree over the amounts of room finds that
row. Documents longer than a row are split and lose nothing. Since a lot needs no other lot, packing
moves no data between machines.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# How the vocabulary's text is cut before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are encoded in parts, which bounds the encoder's stack and memory.
PART_CHARS = 100_000
PACKED = ("input_ids binary, cu_seqlens array<int>, position_resets array<int>, doc_ids array<bigint>, "
          "doc_offsets array<bigint>, n_tokens int")


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@cache
def load_encoding(rank_file: str):
    """The byte-level BPE encoding of a rank file, built once in each Python process."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def id_type(rank_file: str) -> np.dtype:
    """Little-endian type of the stored ids: two bytes where the vocabulary fits, else four."""
    return np.dtype("<u2" if load_encoding(rank_file).n_vocab <= 65536 else "<u4")


def parts_of(text: str) -> Iterator[str]:
    """Parts of at most ``PART_CHARS``, cut where ``SPLIT`` cuts too, so that they encode as the whole text does.

    Only a run of one kind of character that fills a part by itself is cut inside.
    """
    start = 0
    while len(text) - start > PART_CHARS:
        end = start + PART_CHARS
        while end > start + 1:
            last, following = text[end - 1], text[end]
            if (last.isalpha() and not following.isalpha() or last.isdecimal() and not following.isnumeric()
                    or not last.isspace() and following in " \t\r\n"):
                break
            end -= 1
        else:
            end = start + PART_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


def encode(text: str, rank_file: str) -> np.ndarray:
    """Ids of the whole text; decoding them gives the text back."""
    encoding = load_encoding(rank_file)
    parts = [encoding.encode_ordinary(part) for part in parts_of(text)]
    return np.array(parts[0] if len(parts) == 1 else [i for p in parts for i in p], id_type(rank_file))


class Room:
    """Open rows by the room they have left, in a segment tree of counts over 0 to ``most``."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, row) of the row with the least room of at least ``need``."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: go on from the parent's right neighbour
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.count[node]:
                node += 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit(lengths: list[int], width: int) -> list[list[int]]:
    """Rows of piece numbers whose lengths add up to at most ``width`` each, by best-fit decreasing."""
    rows: list[list[int]] = []
    space = Room(width)
    for piece in sorted(range(len(lengths)), key=lambda p: (-lengths[p], p)):
        room, row = space.take(lengths[piece]) or (width, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        space.add(room - lengths[piece], row)
    return rows


def pack(texts: list[str | None], doc_ids: list[int | None], width: int, pad_id: int, rank_file: str) -> pa.RecordBatch:
    """The packed rows of one lot of documents."""
    pieces = []
    for doc_id, text in zip(doc_ids, texts):
        ids = encode(text or "", rank_file) if text else ()
        pieces += [(doc_id, at, ids[at:at + width]) for at in range(0, len(ids), width)]
    columns: list[list] = [[] for _ in range(6)]
    for row in best_fit([len(ids) for _, _, ids in pieces], width):
        matrix = np.full(width, pad_id, id_type(rank_file))
        ends = np.cumsum([0] + [len(pieces[p][2]) for p in row])
        matrix[:ends[-1]] = np.concatenate([pieces[p][2] for p in row])
        for column, value in zip(columns, (matrix.tobytes(), ends, ends[:-1], [pieces[p][0] for p in row], [pieces[p][1] for p in row], ends[-1])):
            column.append(value)
    types = (pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32())
    names = ("input_ids", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets", "n_tokens")
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def pack_documents(docs: DataFrame, rank_file: str, width: int = 4096, pad_id: int = 0) -> DataFrame:
    """Packed rows of ``width`` token ids, ready to be written as Parquet.

    input_ids holds the ids (see ``id_type``), filled up with ``pad_id`` after n_tokens. cu_seqlens
    holds the segment borders from 0 to n_tokens, and position_resets the places where positions
    start at 0 again. Segment i belongs to document doc_ids[i], from its token doc_offsets[i] on.
    NULL and empty texts have no tokens and appear in no row; repeated documents are packed as often
    as they occur.
    """

    def lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pack(batch["text"].to_pylist(), batch["doc_id"].to_pylist(), width, pad_id, rank_file)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(lots, PACKED)


def position_ids(cu_seqlens: list[int]) -> np.ndarray:
    """Position of each token within its segment."""
    borders = np.asarray(cu_seqlens)
    return np.arange(borders[-1]) - np.repeat(borders[:-1], np.diff(borders))
