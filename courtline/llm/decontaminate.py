"""Benchmark passages inside documents, found by edit distance over words.

A random walk over a word sequence repeats words so that two sequences within a small edit distance
agree on most steps (the CGK embedding of edit distance into Hamming distance). A few sampled steps
of the walk then serve as a hash: windows as long as a benchmark item are hashed with several walks,
and those that meet an item in any of them are compared with it word by word. Before that, windows
that hold too few of the benchmark's word triples are skipped; every edit destroys at most three
triples, so no window within the allowed distance is lost.

The longer a window, the less often its hash survives edits and a shifted start. Long items are
therefore cut into pieces, and windows as long as a piece are searched. In a passage within the
allowed distance at least one piece has no more than its share of the edits. Around each place that
may hold a piece, the whole item is compared.

A few words are too short for a hash and, with an edit, occur by chance. Short items are therefore
looked up word by word in a tree of their beginnings and have to occur exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.shared import store

# Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORDS = re.compile(rf"[{UNSPACED}]|[^\W_{UNSPACED}]+")
LEAKS = "array<struct<item_id: bigint, start_word: int, edits: int, similarity: double>>"
# Walks per window, and steps of each walk that make up its hash.
WALKS, SAMPLED = 16, 2
# Longer items are cut into equal pieces of at most this many words.
PIECE_WORDS = 40
TRIPLE_BITS = 22
# Documents searched in one go.
LOT_DOCS = 2000
# Benchmark text that one search holds in memory; a larger benchmark is searched in several lots.
LOT_CHARS = 16_000_000


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits; in scripts without spaces each character is a word."""
    return WORDS.findall((text or "").lower())


def edits_by_end(item: np.ndarray, text: np.ndarray, free_start: bool) -> np.ndarray:
    """Fewest word edits between ``item`` and the passages of ``text`` that end after 0, 1, 2... words.

    The passages start at the beginning of ``text``, or anywhere with ``free_start``.
    """
    steps = np.arange(len(text) + 1)
    row = np.zeros_like(steps) if free_start else steps
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps  # extra words of the text carry on to the right
    return row


def best_passage(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Edits and start of the passage of ``text`` closest to ``item``; the first such passage."""
    by_end = edits_by_end(item, text, True)
    end = int(by_end.argmin())
    back = edits_by_end(item[::-1], text[:end][::-1], False)
    return int(by_end[end]), end - int(back.argmin())


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with overlapping ones made one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


class ShortItems:
    """Items of few words, as a tree of their beginnings that all places of a text walk down together."""

    def __init__(self, items: list[tuple[int, list[int]]]):
        self.width = 1 + max((w for _, words in items for w in words), default=0)
        steps: dict[int, int] = {}  # node before and word, as one number, to the node after
        self.ending: dict[int, list[int]] = {}
        for item_id, words in items:
            node = 0
            for word in words:
                node = steps.setdefault(node * self.width + word, len(steps) + 1)
            self.ending.setdefault(node, []).append(item_id)
        self.steps = np.array(sorted(steps), np.int64)
        self.nodes = np.array([steps[s] for s in self.steps.tolist()], np.int64)

    def places(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """(start, item id) of every occurrence. Word 0 is in no item; the text has to end with it."""
        starts, nodes, depth = np.arange(len(text)), np.zeros(len(text), np.int64), 0
        while len(starts) and len(self.steps):
            words = text[starts + depth]
            wanted = nodes * self.width + words
            at = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            goes_on = (self.steps[at] == wanted) & (words < self.width)
            starts, nodes, depth = starts[goes_on], self.nodes[at[goes_on]], depth + 1
            for k in np.flatnonzero(np.isin(nodes, list(self.ending))):
                for item_id in self.ending[int(nodes[k])]:
                    yield int(starts[k]), item_id


class Benchmark:
    """The items of a benchmark, prepared for the search of many documents."""

    def __init__(self, items: tuple[tuple[int, str], ...], similarity: float, exact_below: int):
        sequences = [(i, words_of(t)) for i, t in items]
        self.vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for _, s in sequences for w in s), 1)}
        numbered = [(i, [self.vocabulary[w] for w in s]) for i, s in sequences if s]
        self.short = ShortItems([(i, s) for i, s in numbered if len(s) < exact_below])
        self.items = [(i, np.array(s)) for i, s in numbered if len(s) >= exact_below]
        self.most_edits = [int(len(s) * (1 - similarity) + 1e-9) for _, s in self.items]
        # Per piece its item, its first word there, and its words.
        self.pieces = []
        for k, (_, s) in enumerate(self.items):
            at = 0
            for piece in np.array_split(s, -(-len(s) // PIECE_WORDS)):
                self.pieces.append((k, at, piece))
                at += len(piece)
        self.allowed = {n: int(n * (1 - similarity) + 1e-9) for n in {len(piece) for _, _, piece in self.pieces}}
        self.pad = max(self.allowed.values(), default=0) + 1
        # How often a triple occurs in an item at most: 0, 1, or 2 for more.
        self.triples = np.zeros(1 << TRIPLE_BITS, np.int8)
        for _, s in self.items:
            keys, times = np.unique(self.triple_keys(s), return_counts=True)
            self.triples[keys] = np.maximum(self.triples[keys], np.minimum(times, 2))
        rng = np.random.default_rng(7)
        longest = max(self.allowed, default=0)
        self.moves = rng.integers(0, 2, (2 * longest, WALKS, 1024), dtype=np.int8)
        self.sampled = rng.random((WALKS, SAMPLED))
        self.factors = rng.integers(1, 1 << 40, (WALKS, SAMPLED)) * 2 + 1
        self.tables = {}
        for n in self.allowed:
            members = np.array([k for k, (_, _, piece) in enumerate(self.pieces) if len(piece) == n])
            flat = np.concatenate([self.pieces[k][2] for k in members])
            self.tables[n] = members, self.hashes(flat, np.arange(len(members)) * n, n)

    @staticmethod
    def triple_keys(words: np.ndarray) -> np.ndarray:
        w = words.astype(np.uint64)
        key = (w[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ w[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) + w[2:] * np.uint64(0x165667B19E3779F9)
        return (key * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(64 - TRIPLE_BITS)).astype(np.int64)

    def hashes(self, words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
        """One hash per walk (rows) of each window of ``n`` words (columns)."""
        # After 2n steps a walk has passed its n words on average, so the steps are sampled from those.
        sampled = (self.sampled * 2 * n).astype(int)
        walk = np.arange(WALKS)[:, None]
        at = np.zeros((WALKS, len(starts)), np.int64)
        out = np.zeros_like(at)
        for step in range(sampled.max() + 1):
            word = np.where(at < n, words[np.minimum(starts + at, len(words) - 1)], 0)
            factor = (self.factors * (sampled == step)).sum(axis=1)
            if factor.any():
                out += word * factor[:, None]
            at += self.moves[step][walk, word & 1023]
        return out

    def leaks(self, texts: list[str | None]) -> list[list[tuple[int, int, int, float]]]:
        """Per text the items it holds, each at its best place."""
        found: list[dict[int, tuple[int, int, int, float]]] = [{} for _ in texts]
        exact: list[dict[int, tuple[int, int, int, float]]] = [{} for _ in texts]
        lookup = self.vocabulary.get
        flat, sizes, gap = [], [], [0] * self.pad
        for text in texts:
            words = words_of(text)
            flat += [lookup(w, 0) for w in words]
            flat += gap
            sizes.append(len(words))
        flat, sizes = np.array(flat, np.int64), np.array(sizes)
        begins = np.cumsum(sizes + self.pad) - sizes - self.pad
        for start, item_id in self.short.places(flat):
            doc = int(np.searchsorted(begins, start, side="right")) - 1
            place = start - int(begins[doc])
            if item_id not in exact[doc] or place < exact[doc][item_id][1]:
                exact[doc][item_id] = (item_id, place, 0, 1.0)
        if self.items and len(flat) >= 3:
            self._search_long(flat, sizes, begins, found)
        return [[leak for _, leak in sorted(f.items())] + [leak for _, leak in sorted(e.items())] for f, e in zip(found, exact)]

    def _search_long(self, flat: np.ndarray, sizes: np.ndarray, begins: np.ndarray, found: list[dict[int, tuple[int, int, int, float]]]) -> None:
        """Add the items that are compared by edits to each text's ``found``."""
        keys = self.triple_keys(flat)
        times = self.triples[keys]
        shared = (times > 0) & (flat[:-2] > 0) & (flat[1:-1] > 0) & (flat[2:] > 0)
        # In a run of one word the same triple follows itself. Where no item has it twice, it counts once;
        # a window that starts within the run misses that one, so one triple less is asked for below.
        shared[1:] &= (keys[1:] != keys[:-1]) | (times[1:] > 1)
        before = np.concatenate([[0], np.cumsum(shared)])
        in_doc = np.arange(len(flat)) - np.repeat(begins, sizes + self.pad)
        # Most of a text shares too little with the benchmark for a window of any length.
        least = min(max(1, n - 3 - 3 * allowed) for n, allowed in self.allowed.items())
        reach = np.minimum(np.arange(len(shared)) + max(self.allowed) + self.pad, len(shared))
        hopeful = np.flatnonzero(before[reach] - before[:-1] >= least)
        places: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for n, allowed in self.allowed.items():
            # Windows start every few words: the walks and the comparison bear a shifted start.
            stride = max(1, allowed // 2)
            starts = hopeful[in_doc[hopeful] % stride == 0]
            ends = np.minimum(starts + n - 2 + stride - 1, len(shared))
            starts = starts[before[ends] - before[starts] >= max(1, n - 3 - 3 * allowed)]
            if not len(starts):
                continue
            members, table = self.tables[n]
            windows = self.hashes(flat, starts, n)
            pairs = {(int(s), int(m)) for walk in range(WALKS) for s, m in self._meet(starts, windows[walk], members, table[walk])}
            for start, member in sorted(pairs):
                doc = int(np.searchsorted(begins, start, side="right")) - 1
                begin, end = int(begins[doc]), int(begins[doc] + sizes[doc])
                k, at, piece = self.pieces[member]
                if len(set(piece.tolist()).difference(flat[max(begin, start - allowed):min(start + stride + n + allowed, end)].tolist())) > allowed:
                    continue  # each word that the passage lacks costs an edit
                # Edits before the piece shift the item's start, edits anywhere its end.
                first = start - allowed - at - (self.most_edits[k] if at else 0)
                last = start + stride + len(self.items[k][1]) - at + self.most_edits[k]
                places.setdefault((doc, k), []).append((max(begin, first), min(last, end)))
        for (doc, k), spans in places.items():
            item_id, item = self.items[k]
            for first, last in joined(spans):
                if len(set(item.tolist()).difference(flat[first:last].tolist())) > self.most_edits[k]:
                    continue
                edits, place = best_passage(item, flat[first:last])
                if edits <= self.most_edits[k] and (k not in found[doc] or edits < found[doc][k][2]):
                    found[doc][k] = (item_id, first + place - int(begins[doc]), edits, 1 - edits / len(item))
                if not edits:
                    break  # nothing is closer than an exact passage

    @staticmethod
    def _meet(starts: np.ndarray, hashes: np.ndarray, members: np.ndarray, table: np.ndarray):
        order = np.argsort(table, kind="stable")
        lo, hi = np.searchsorted(table[order], hashes, "left"), np.searchsorted(table[order], hashes, "right")
        for k in np.flatnonzero(hi > lo):
            for m in order[lo[k]:hi[k]]:
                yield starts[k], members[m]


@lru_cache(maxsize=1)
def load_benchmark(items: tuple[tuple[int, str], ...], similarity: float, exact_below: int) -> Benchmark:
    """The prepared items of one lot, built once in each Python process."""
    return Benchmark(items, similarity, exact_below)


def _search(text: Column, items: tuple[tuple[int, str], ...], similarity: float, exact_below: int) -> Column:
    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        benchmark, out = load_benchmark(items, similarity, exact_below), []
        for lo in range(0, len(texts), LOT_DOCS):
            out += benchmark.leaks(texts.iloc[lo:lo + LOT_DOCS].tolist())
        return pd.Series([[dict(zip(("item_id", "start_word", "edits", "similarity"), leak)) for leak in found] for found in out], dtype=object)

    return leaks(text)


def benchmark_lots(benchmark: DataFrame, lot_chars: int = LOT_CHARS) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items (item_id, text) in lots of about ``lot_chars`` characters, each collected when it is asked for."""
    known = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    lots = 1 + (known.agg(F.sum(F.length("text"))).first()[0] or 0) // lot_chars
    for n in range(lots):
        lot = known.where(F.pmod(F.xxhash64("text"), F.lit(lots)) == n)
        yield tuple(sorted(((r.item_id, r.text) for r in lot.collect()), key=repr))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, exact_below: int = 8, lot_chars: int = LOT_CHARS) -> DataFrame:
    """One row per document and benchmark item it holds: doc_id, item_id, start_word, edits, similarity.

    A text holds an item when some passage of it turns into the item with at most
    ``1 - similarity`` edits per word of the item. Items of fewer than ``exact_below`` words have to
    occur word for word. Case and punctuation don't count. NULL and empty texts hold nothing, and
    NULL, empty and wordless items are in no text. Whole texts are searched, however long; a text has
    to fit in one task. start_word counts the document's words from 0. Repeated documents each give
    their rows. The benchmark is searched lot by lot, so its size is not limited by memory.
    """
    found = [store(docs.select("doc_id", F.explode(_search(F.col("text"), items, similarity, exact_below)).alias("leak")).select("doc_id", "leak.*"), "leaks")
             for items in benchmark_lots(benchmark, lot_chars)]
    return reduce(DataFrame.unionByName, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, exact_below: int = 8, lot_chars: int = LOT_CHARS) -> DataFrame:
    """The documents that hold no benchmark item (see ``find_leaks``), with all their columns."""
    kept = docs
    for n, items in enumerate(benchmark_lots(benchmark, lot_chars)):
        kept = store(kept, "kept") if n else kept
        kept = kept.where(F.size(_search(F.col("text"), items, similarity, exact_below)) == 0)
    return kept
