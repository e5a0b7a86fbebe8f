"""Word-wise use of a sentencepiece BPE model.

A piece of such a model is word-start marks, then letters and digits or else other signs, never a
mixture, so no merge crosses from one to the other. A text can be cut there, and the counts of a
chunk can be remembered for the next text that holds it. The vocabulary is checked for this.
"""

from __future__ import annotations

import re
from functools import cache
from math import inf

import numpy as np

SPACE = "▁"
CHUNK = re.compile(rf"{SPACE}*(?:[^\W_²]+|(?:[^\w{SPACE}]|[_²])+)|{SPACE}+")
# Remembered chunks and pairs are forgotten beyond this number, which bounds a worker's memory.
MEMORY = 400_000


def chunks(text: str) -> list[str]:
    """The text as the model sees it (a leading space is added), cut where no merge can cross."""
    return CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else []


class Apart(dict):
    """Remembers which two adjacent pieces stay apart; a key is ``left << 24 | right``, 0 for no piece."""

    def __init__(self, names: dict[int, str], rank: dict[str, float]):
        super().__init__()
        self.names, self.rank = names, rank

    def __missing__(self, key: int) -> bool:
        if len(self) > MEMORY:
            self.clear()
        left, right = key >> 24, key & 0xFFFFFF
        self[key] = apart = not left or self.merged(self.names[left] + self.names[right]) == [self.names[left], self.names[right]]
        return apart

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-ranked adjacent pair merges until none can."""
        symbols, rank = list(text), self.rank
        ranks = [rank.get(a + b, inf) for a, b in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < inf:
            at = ranks.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            for i in (at - 1, at):
                if 0 <= i < len(ranks):
                    ranks[i] = rank.get(symbols[i] + symbols[i + 1], inf)
        return symbols


class Pieces:
    """Exact token counts of every prefix of a text under one sentencepiece BPE model."""

    def __init__(self, model_file: str):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ordinary = [i for i in range(model.vocab_size())
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.names = {i: model.id_to_piece(i) for i in ordinary}
        # The pair that makes the piece with the smallest rank merges first.
        self.rank = {self.names[i]: -model.get_score(i) for i in ordinary}
        if not all(map(CHUNK.fullmatch, self.rank)):
            raise ValueError("this model has pieces that cross the cuts between chunks")
        self.pieces = Automaton()
        for i, piece in self.names.items():
            self.pieces.add_word(piece, (len(piece), i))
        self.pieces.make_automaton()
        self.known: dict[str, bytes | list[int]] = {}
        self.pairs = Apart(self.names, self.rank)

    def chunk_counts(self, chunk: str) -> list[int]:
        """Token count of every non-empty prefix of a chunk.

        The encoding of a prefix ends in one piece, and what comes before that piece is the
        encoding of a shorter prefix. So the count follows from the shorter prefix whose last piece
        stays apart from the new one; adjacent pieces that stay apart make the whole sequence valid.
        A character outside the vocabulary becomes one token per UTF-8 byte.
        """
        apart, last, count = self.pairs, [0], [0]
        settled = 0
        for at, (length, piece) in self.pieces.iter(chunk):  # at each end, the longest piece first
            if at < settled:
                continue
            if at > settled:
                self._unknown(chunk, at, last, count)
            start = at + 1 - length
            if apart[last[start] | piece]:
                last.append(piece << 24)
                count.append(count[start] + 1)
                settled = at + 1
        self._unknown(chunk, len(chunk), last, count)
        return count[1:]

    @staticmethod
    def _unknown(chunk: str, end: int, last: list[int], count: list[int]) -> None:
        while len(count) <= end:
            count.append(count[-1] + len(chunk[len(count) - 1].encode("utf-8", "surrogatepass")))
            last.append(0)

    def chunk_prefixes(self, text: str) -> list[bytes | list[int]]:
        """Prefix counts of each chunk of the text; counts of short chunks are remembered."""
        known = self.known
        if len(known) > MEMORY:
            known.clear()
        parts = chunks(text)
        for c in parts:
            if c not in known:
                # A chunk under 60 characters has under 256 tokens, so each count fits a byte.
                known[c] = bytes(self.chunk_counts(c)) if len(c) < 60 else self.chunk_counts(c)
        out = [known[c] for c in parts]
        for c in parts:
            if len(c) >= 60:
                known.pop(c, None)
        return out

    def count(self, text: str) -> int:
        """Tokens of the whole text: the count at its last prefix."""
        return sum([c[-1] for c in self.chunk_prefixes(text)])

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of ``text[:n]`` for every n from 0 to its length."""
        if not text:
            return np.zeros(1, np.int64)
        parts = self.chunk_prefixes(text)
        before = np.cumsum([0] + [c[-1] for c in parts[:-1]])
        counts = np.fromiter((n for c in parts for n in c), np.int64) + np.repeat(before, [len(c) for c in parts])
        counts[0] = 0  # the added leading space alone stands for the empty text
        return counts

    def longest_prefix(self, text: str, budget: int) -> int:
        """Characters of the longest prefix that has at most ``budget`` tokens."""
        return int(np.flatnonzero(self.prefix_counts(text) <= budget)[-1])


@cache
def load_pieces(model_file: str) -> Pieces:
    """The model, loaded once in each Python process."""
    return Pieces(model_file)
