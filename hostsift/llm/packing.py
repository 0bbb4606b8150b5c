"""Packing tokenised documents into fixed windows, cutting few of them and padding almost nothing.

A document is its token ids and one end id.  Whole windows of long documents stand alone; what is
left of each document, its tail, is packed by length:

1. All combinations of up to three tail lengths that fill a window exactly are enumerated.
2. Non-negative least squares finds how often to repeat each one to match the tail lengths present.
3. The repeat counts are rounded, within what is there, and the tails placed whole.
4. The tails left over are laid end to end and cut at window borders.  The last window of a block is
   cut into powers of two, which need no padding.

Blocks of ``BLOCK_TOKENS`` tokens are packed on their own inside each task, so no data is shuffled,
memory is bounded and a repeated task gives the same rows.

Odd rows: a null or empty text is just its end id; equal rows are packed each for itself; a null id
is kept; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.llm.text import read_table, share
from hostsift.llm.token_counts import _byte_letters

WINDOW = 2048
END_ID = 1
BLOCK_TOKENS = 1 << 23
SLICE_BYTES = 1 << 22
MEMORY_ENTRIES = 1_000_000
SOLVER_STEPS = 60

# The split pattern of byte-level BPE vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Bytes that are, or may begin, a white-space character.  A text may be cut before a space unless
# one of these follows: byte-level BPE never joins what lies on the two sides of such a cut.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each run, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class Encoder:
    """Token ids of many texts at once: each distinct stretch between spaces is tokenised once.

    Stretches are remembered up to ``MEMORY_ENTRIES`` and then forgotten, which changes no result.
    """

    def __init__(self, vocabulary: dict, end_id: int = END_ID):
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in vocabulary.get("added_tokens", ())}
        plain = {token: i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in plain.items()}
        self.tokenizer = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = list(special)
        self.bytes_of = np.zeros(max(*ranks.values(), *special.values(), end_id) + 1, np.int64)
        self.bytes_of[list(ranks.values())] = list(map(len, ranks))
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.array([self.end_id], np.int32)
        self.starts, self.sizes = np.zeros(1, np.int64), np.ones(1, np.int64)

    def _learn(self, stretches: list[str], found: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(stretches, range(len(self.sizes), len(self.sizes) + len(stretches))))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, found)

    def _entries(self, stretches: list[str]) -> np.ndarray:
        if len(self.known) + len(stretches) > MEMORY_ENTRIES:
            self._forget()
        new = [s for s in stretches if s not in self.known]
        # Stretches that open with one space can be tokenised in one go, as a text of their own.
        joined = [s for s in new if s[0] == " " and s[1:] and not s[1].isspace() and not any(word in s for word in self.special)]
        if joined:
            found = np.array(self.tokenizer.encode_ordinary("".join(joined)), np.int32)
            ends = np.cumsum(np.fromiter((len(s.encode()) for s in joined), np.int64, len(joined)))
            at = np.searchsorted(np.cumsum(self.bytes_of[found]), ends) + 1
            self._learn(joined, found, np.diff(at, prepend=0))
            new = [s for s in new if s not in self.known]
        if new:
            alone = [self.tokenizer.encode(s, allowed_special="all") for s in new]
            self._learn(new, np.array([i for ids in alone for i in ids], np.int32), np.fromiter(map(len, alone), np.int64, len(alone)))
        return np.fromiter(map(self.known.__getitem__, stretches), np.int64, len(stretches))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each closed by the end id, and the number of ids of each text."""
        texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
        _, offsets, data = texts.buffers()
        borders = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data or b"", np.uint8)[: borders[-1]]
        cut = np.zeros(len(raw) + 1, bool)
        cut[: len(raw) - 1] = (raw[:-1] == 0x20) & ~_MAYBE_SPACE[raw[1:]] if len(raw) else False
        cut[borders[1:] - 1] = False
        # White space beside a special token belongs to the stretch before it: keep such texts whole.
        for word in self.special:
            hit = pc.match_substring(texts, word).to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(hit):
                cut[borders[i] : borders[i + 1]] = False
        cut[borders] = True
        marks = np.flatnonzero(cut[: borders[-1] + 1])
        marks = marks[marks >= borders[0]]
        parts = pa.LargeStringArray.from_buffers(len(marks) - 1, pa.py_buffer(marks.astype(np.int64)), data) if len(marks) > 1 else None
        entries = np.empty(0, np.int64)
        if parts is not None:
            coded = parts.dictionary_encode()
            entries = self._entries(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        ends = np.searchsorted(marks, borders[1:])
        entries = np.insert(entries, ends, 0)
        sizes = self.sizes[entries]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[_ragged(self.starts[entries], sizes)], np.diff(total[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])])


def fillings(window: int) -> np.ndarray:
    """All ways to fill a window with two or three lengths, in rising order; 0 stands for no length."""
    least, middle = np.triu_indices(window)
    most = window - least - middle
    keep = (most >= middle) & (most < window)
    return np.stack([least[keep], middle[keep], most[keep]]).astype(np.int32)


def repeat_counts(histogram: np.ndarray, ways: np.ndarray, steps: int = SOLVER_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Which fillings to use and how often, so that they take no more of any length than there is.

    ``histogram[n]`` says how many tails have length n.  The least-squares fit of repeated fillings
    to it is found by multiplicative steps, which never leave the non-negative numbers.
    """
    there = histogram.copy()
    there[0] = 1
    ways = ways[:, (there[ways] > 0).all(axis=0)]
    if not ways.shape[1]:
        return ways, np.empty(0, np.int64)
    wanted = histogram.astype(float)
    wanted[0] = 0
    goal = wanted[ways].sum(axis=0)
    times = np.ones(ways.shape[1])
    for _ in range(steps):
        made = sum(np.bincount(row, times, len(wanted)) for row in ways)
        made[0] = 0
        times *= goal / made[ways].sum(axis=0)
    left = histogram.tolist()
    left[0] = int(histogram.sum())
    counts = np.zeros(len(times), np.int64)
    order = np.argsort(-times, kind="stable")
    for i, (a, b, c), most in zip(order.tolist(), ways[:, order].T.tolist(), np.ceil(times[order]).astype(int).tolist()):
        if left[a] and left[b] and left[c]:
            n = min(most, left[a], left[b] // (2 if a == b else 1), left[c] // (1 + (c == b) + (c == a)))
            if n:
                counts[i] = n
                for length in (a, b, c):
                    left[length] -= n if length else 0
    used = counts > 0
    return ways[:, used], counts[used]


def pack_lengths(lengths: np.ndarray, ways: np.ndarray, window: int = WINDOW) -> dict[str, np.ndarray]:
    """Pieces that cover documents of the given lengths: document, start, length, sequence, offset.

    ``ways`` are the window's :func:`fillings`.  Sequences are numbered from 0; every one is full but
    for those made from the last tails, whose lengths are powers of two.
    """
    full, tail = lengths // window, lengths % window
    pieces = []  # rows of document, start, length, sequence, offset
    document = np.repeat(np.arange(len(lengths)), full)
    starts = _ragged(np.zeros(len(full), np.int64), full) * window
    sequences = len(document)
    pieces.append(np.stack([document, starts, np.full(sequences, window), np.arange(sequences), np.zeros(sequences, np.int64)]))

    by_length = np.argsort(tail, kind="stable")
    histogram = np.bincount(tail, minlength=window)
    next_of = np.cumsum(histogram) - histogram
    next_of[0] = 0
    taken = tail == 0
    used, counts = repeat_counts(histogram, ways)
    for combination, n in zip(used.T.tolist(), counts.tolist()):
        offset = 0
        for length in filter(None, combination):
            chosen = by_length[next_of[length] : next_of[length] + n]
            next_of[length] += n
            taken[chosen] = True
            whole = np.full(n, length)
            pieces.append(np.stack([chosen, lengths[chosen] - whole, whole, sequences + np.arange(n), np.full(n, offset)]))
            offset += length
        sequences += n

    rest = np.flatnonzero(~taken)
    if len(rest):
        ends = np.cumsum(tail[rest])
        last = int(ends[-1]) // window * window
        powers = [1 << bit for bit in reversed(range(window.bit_length())) if (int(ends[-1]) - last) >> bit & 1]
        borders = np.concatenate([np.arange(0, last + 1, window), last + np.cumsum(powers, dtype=np.int64)]).astype(np.int64)
        cuts = np.unique(np.concatenate([borders, ends]))
        at, size = cuts[:-1], np.diff(cuts)
        owner = np.searchsorted(ends, at, "right")
        start = lengths[rest][owner] - (ends[owner] - at)
        sequence = np.searchsorted(borders, at, "right") - 1
        pieces.append(np.stack([rest[owner], start, size, sequences + sequence, at - borders[sequence]]))
    return dict(zip(("document", "start", "length", "sequence", "offset"), np.concatenate(pieces, axis=1)))


def _packer(vocabulary: Callable[[], dict], end_id: int, window: int):
    def block(ids: list[np.ndarray], lengths: list[np.ndarray], keys: list[pa.Array], ways, first: int):
        flat, sizes, key = np.concatenate(ids), np.concatenate(lengths), pa.concat_arrays(keys)
        rows = pack_lengths(sizes, ways, window)
        begins = np.cumsum(sizes) - sizes
        order = np.lexsort([rows["start"], rows["document"]])
        rows = {name: values[order] for name, values in rows.items()}
        # Pieces in document order cover the ids without gap, so their borders are byte offsets.
        borders = np.append(begins[rows["document"]] + rows["start"], len(flat)) * 4
        for a in range(0, len(order), 10_000):
            part = {name: values[a : a + 10_000] for name, values in rows.items()}
            at = borders[a : a + len(part["start"]) + 1]
            data = pa.py_buffer(flat[at[0] // 4 : at[-1] // 4].astype("<u4").tobytes())
            held = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((at - at[0]).astype(np.int32)), data])
            columns = [key.take(pa.array(part["document"])), part["start"], part["length"], held, sizes[part["document"]]]
            columns += [part["sequence"] + first, part["offset"]]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=NAMES)
        yield int(rows["sequence"].max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ways = Encoder(vocabulary(), end_id), fillings(window)
        first = TaskContext.get().partitionId() << 40
        ids, lengths, keys, held = [], [], [], 0

        def flush():
            nonlocal first, ids, lengths, keys, held
            for made in block(ids, lengths, keys, ways, first) if keys else ():
                if isinstance(made, int):
                    first += made
                else:
                    yield made
            ids, lengths, keys, held = [], [], [], 0

        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(ends):
                until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES)))
                part = batch.slice(at, until - at)
                flat, sizes = encoder.encode(part.column(1))
                ids.append(flat)
                lengths.append(sizes)
                keys.append(part.column(0))
                held, at = held + len(flat), until
                if held >= BLOCK_TOKENS:
                    yield from flush()
        yield from flush()

    return run


NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int = END_ID, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents, each with its token ids and its place in a sequence.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids`` (little-endian
    32-bit numbers), ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` in that sequence.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = share(docs.sparkSession, json.load(file))
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(_packer(vocabulary, end_id, window), schema)


def document_packing(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens of ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(read_table(spark, tables, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
