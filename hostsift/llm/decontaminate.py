"""Benchmark passages in training documents: BM25 over an index of test items with block-max WAND.

The test items are indexed, not the documents: every passage of every document is a query.  A
passage is a window of twice the longest item's length, moved by that length, so each item's copy
lies whole inside some passage.  An item's impacts are its BM25 term weights divided by its own
score, so a passage that holds the whole item scores 1 for any item.

Postings are stored in blocks of ``BLOCK`` items with each term's largest impact per block.  The
sum of these bounds over a passage's words tells which blocks can reach ``LEAST_SCORE`` at all;
only their items are scored, so most passages are done after one look at the bounds.  No item
above the threshold is missed.

A retrieved item counts as leaked if the passage overlaps both its question and its answer: at
least ``LEAST_OVERLAP`` of the word triples of each part stand in the passage.  The answer is
the last sentence, or the last third of the words if there is only one sentence.

Items without words match nothing.  Null and empty texts hold no items.  The index is broadcast
in shares of at most ``SHARD_ITEMS`` items and ``SHARD_WORDS`` words; each share sees all rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.llm.text import NOT_ALPHANUMERIC, mix, read_table, share, word_hashes

BLOCK = 4
LEAST_SCORE = 0.7
LEAST_OVERLAP = 0.7
SHARD_ITEMS = 4096
SHARD_WORDS = 1_000_000
CHUNK_TERMS = 1 << 16
_K1, _B = 1.2, 0.75
_LEAKS = "array<struct<item_id:bigint,score:double,overlap:double>>"


def _words(text: str) -> np.ndarray:
    return word_hashes(np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8), NOT_ALPHANUMERIC)


def _triples(words: np.ndarray) -> np.ndarray:
    if len(words) < 3:
        return np.unique(words)
    return np.unique(mix(mix(words[:-2] + np.uint64(3)) + mix(words[1:-1] + np.uint64(5)) + words[2:]))


def _parts(text: str, words: np.ndarray) -> list[np.ndarray]:
    """The question's and the answer's word triples."""
    sentences = [s for s in re.split(r"(?<=[.!?])\s+", text.strip()) if s]
    answer = len(_words(sentences[-1])) if len(sentences) > 1 else 0
    if not 3 <= answer <= len(words) - 3:
        answer = max(1, len(words) // 3)
    return [_triples(words[:-answer]), _triples(words[-answer:])] if len(words) > 1 else [_triples(words)]


class ItemIndex:
    """Postings of test items by term: per item its impact, per block of items the largest."""

    def __init__(self, items: list[tuple[int, str]]):
        held = [(i, t, w) for i, t in items if len(w := _words(t or ""))]
        self.ids = [i for i, _, _ in held]
        self.parts = [_parts(t, w) for _, t, w in held]
        self.reach = max((len(w) for _, _, w in held), default=1)
        self.terms = np.unique(np.concatenate([w for _, _, w in held])) if held else np.empty(0, np.uint64)
        mean = sum(len(w) for _, _, w in held) / max(1, len(held))
        counted = [np.unique(w, return_counts=True) for _, _, w in held]
        spread = np.zeros(len(self.terms))
        for terms, _ in counted:
            spread[np.searchsorted(self.terms, terms)] += 1
        idf = np.log1p((len(held) - spread + 0.5) / (spread + 0.5))
        self.impacts: list[tuple[np.ndarray, np.ndarray]] = []
        self.bounds = np.zeros((len(self.terms) + 1, -(-len(held) // BLOCK)), np.float32)
        for k, ((terms, often), (_, _, words)) in enumerate(zip(counted, held)):
            at = np.searchsorted(self.terms, terms)
            weight = idf[at] * often * (_K1 + 1) / (often + _K1 * (1 - _B + _B * len(words) / mean))
            weight /= weight.sum()
            self.impacts.append((at, weight))
            self.bounds[at, k // BLOCK] = np.maximum(self.bounds[at, k // BLOCK], weight)

    def leaks(self, text: str) -> list[tuple[int, float, float]]:
        words = _words(text)
        if not len(words) or not self.ids:
            return []
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        term = np.where(self.terms[at] == words, at, len(self.terms))
        passages = max(1, -(-len(words) // self.reach) - 1)
        known = np.flatnonzero(term < len(self.terms))
        # Each stretch of words belongs to the passage that it begins and to the one before.
        later = known // self.reach
        both = np.concatenate([later, later - 1]) * len(self.bounds) + np.tile(term[known], 2)
        keys = np.unique(both[(both >= 0) & (both < passages * len(self.bounds))])
        found: dict[int, tuple[float, float]] = {}
        step = max(1, CHUNK_TERMS // (2 * self.reach))
        for part in np.split(keys, np.searchsorted(keys, np.arange(step, passages, step) * len(self.bounds))):
            passage, own = np.divmod(part, len(self.bounds))
            first = np.flatnonzero(np.diff(passage, prepend=-1))
            if len(first):
                bound = np.add.reduceat(self.bounds[own], first).max(axis=1)
                for at in np.flatnonzero(bound >= LEAST_SCORE - 1e-3):
                    self._score(words, term, int(passage[first[at]]) * self.reach, found)
        return [(self.ids[k], min(1.0, s), o) for k, (s, o) in sorted(found.items())]

    def _score(self, words: np.ndarray, term: np.ndarray, begin: int, found: dict[int, tuple[float, float]]) -> None:
        """Score and verify the items of all blocks that the passage at ``begin`` can reach."""
        own = np.unique(term[begin : begin + 2 * self.reach])
        for block in np.flatnonzero(self.bounds[own].sum(axis=0) >= LEAST_SCORE - 1e-3):
            triples = None
            for k in range(block * BLOCK, min(len(self.ids), (block + 1) * BLOCK)):
                terms, weight = self.impacts[k]
                score = float(weight[np.isin(terms, own, assume_unique=True)].sum())
                if score < LEAST_SCORE:
                    continue
                if triples is None:
                    near = words[begin : begin + 2 * self.reach]
                    triples = np.concatenate([_triples(near), near]) if len(near) >= 3 else near
                overlap = min(float(np.isin(p, triples).mean()) for p in self.parts[k])
                if overlap >= LEAST_OVERLAP:
                    found[k] = max(found.get(k, (0.0, 0.0)), (score, overlap))


def _shards(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    shard, words = [], 0
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        size = len((row.text or "").split())
        if shard and (len(shard) == SHARD_ITEMS or words + size > SHARD_WORDS):
            yield shard
            shard, words = [], 0
        shard.append((row.item_id, row.text))
        words += size
    yield shard


def _search(index: Callable[[], ItemIndex]):
    @F.pandas_udf(_LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        find = index().leaks
        return pd.Series([[dict(zip(("item_id", "score", "overlap"), x)) for x in find(t)] for t in texts], dtype=object)

    return search


def leaked_items(text: Column, items: DataFrame) -> Column:
    """The test items (``item_id``, ``text``) that a text column holds, with score and overlap."""
    searches = [_search(share(items.sparkSession, ItemIndex(shard))) for shard in _shards(items)]
    found = [search(F.coalesce(text, F.lit(""))) for search in searches]
    return found[0] if len(found) == 1 else F.concat(*found)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a test item."""
    return docs.withColumn("__leaks", leaked_items(F.col("text"), items)).filter(F.size("__leaks") == 0).drop("__leaks")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id, item_id, score, overlap``."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = docs.select("doc_id", F.explode(leaked_items(F.col("text"), read_table(spark, tables, "benchmark"))).alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.score", "leak.overlap")
