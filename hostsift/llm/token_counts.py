"""Token counts of documents under a byte-level BPE vocabulary, without building the tokens.

Each text is cut into pre-tokens by the vocabulary's split pattern.  Pre-tokens not seen before
are held together as one ragged array of symbols; every round looks up the merge rank of all
neighbouring pairs, applies each sequence's lowest-ranked pair at all its places at once, and
drops the sequences that have no pair left.  The count is the number of surviving symbols.

A null text counts as empty.  Special tokens written out inside a text count as one token each,
as the vocabulary's library does by default; none are added.  Counts of pre-tokens are remembered
per Python worker up to ``MEMORY_ENTRIES`` and then forgotten, which changes no result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hostsift.llm.text import read_table, share

# The split pattern of byte-level BPE vocabularies.  Unicode white space leaves out the four
# ASCII information separators (0x1C to 0x1F), which Python's regex classes count in.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?(?:[^\s\p{L}\p{N}]|[\x1c-\x1f])+"
    r"|[\p{White_Space}]+(?![^\p{White_Space}])|[\p{White_Space}]+"
)
MEMORY_ENTRIES = 1_000_000
SLICE_CHARS = 4_000_000
_NONE = np.iinfo(np.int32).max


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeTable:
    """A vocabulary's merges as sorted arrays: pair key, rank and resulting symbol."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        self.special = sorted((t["content"] for t in spec.get("added_tokens", ())), key=len, reverse=True)
        letters = _byte_letters()
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocabulary[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        key = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        key, first = np.unique(key, return_index=True)
        self.key, self.rank, self.made = key, first.astype(np.int32), made[first]

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of symbols that survive merging, for each non-empty byte string."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        counts = lengths.copy()
        while len(symbols) > 1:
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.key, pair), len(self.key) - 1)
            known = (self.key[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.rank[at], _NONE), _NONE)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            least = np.minimum.reduceat(rank, starts)
            hit = np.flatnonzero((rank == np.repeat(least, sizes)) & (rank != _NONE))
            if not len(hit):
                break
            # In a run of one repeated symbol the places overlap: take every other, from the left.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
            symbols[hit] = self.made[at[hit]]
            counts -= np.bincount(owner[hit], minlength=len(words))
            keep = np.repeat(least != _NONE, sizes)
            keep[hit + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts


def _counter(merges: Callable[[], MergeTable]):
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = merges()
        split = regex.compile(SPLIT)
        special = regex.compile("|".join(map(regex.escape, table.special))) if table.special else None
        memory: dict[str, int] = {}

        def sums(texts: list[str]) -> list[int]:
            found, extra = [], []
            for text in texts:
                parts = special.split(text) if special else [text]
                extra.append(len(parts) - 1)
                found.append([w for part in parts for w in split.findall(part)])
            new = list({w for words in found for w in words if w not in memory})
            if new:
                if len(memory) + len(new) > MEMORY_ENTRIES:
                    memory.clear()
                    new = list({w for words in found for w in words})
                memory.update(zip(new, table.count([w.encode("utf-8", "replace") for w in new]).tolist()))
            return [e + sum(map(memory.__getitem__, words)) for e, words in zip(extra, found)]

        for batch in batches:
            counts, held, chars = [], [], 0
            for text in batch:
                held.append(text or "")
                chars += len(held[-1])
                if chars >= SLICE_CHARS:
                    counts += sums(held)
                    held, chars = [], 0
            yield pd.Series(counts + sums(held), dtype="int64")

    return count


def token_count(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """The number of tokens of a text column under a byte-level BPE ``.json`` vocabulary file."""
    return F.pandas_udf(_counter(share(spark, MergeTable(vocabulary_path))), LongType())(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 1024) -> DataFrame:
    """Per row: ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens)."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_count(docs.sparkSession, F.col("text"), vocabulary_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents under the vocabulary ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables, "documents"), path)
