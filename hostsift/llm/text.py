"""Word hashing on UTF-8 buffers, shared by the operators that compare or count words.

Texts stay in their Arrow buffers: words are found and hashed with numpy array operations, so
no Python string is made per word.  Memory is proportional to the longest piece (a megabyte of
text, or one longer word), not to the longest document.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 20
JOINT_BYTES = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)

# Bytes that separate words: white space is 0x20 and 0x09-0x0D; for plain words, every ASCII
# byte except digits and letters.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:128] = [not chr(b).isalnum() for b in range(128)]

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the odd hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 14)
            inverse = pow(int(_BASE), -1, 1 << 64)
            for name, base in (("up", int(_BASE)), ("down", inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


def _piece_hashes(piece: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a piece's words, and where they start."""
    gap = np.ones(len(piece) + 2, np.int8)
    gap[1:-1] = separator[piece]
    turns = np.flatnonzero(np.diff(gap))
    starts, ends = turns[0::2], turns[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    up, down = _POWERS.upto(len(piece) + 1)
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum((_LOWER[piece] + np.uint64(1)) * down[: len(piece)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * up[starts] + (ends - starts).astype(np.uint64)), starts


def word_hashes(text: np.ndarray, separator: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order; ASCII letters count as lower case."""
    if len(text) <= PIECE_BYTES:
        return _piece_hashes(text, separator)[0]
    parts, at = [], 0
    while at < len(text):
        end = min(len(text), at + PIECE_BYTES)
        while end < len(text) and not separator[text[end]]:
            ahead = np.flatnonzero(separator[text[end : end + PIECE_BYTES]])
            end = end + int(ahead[0]) if len(ahead) else min(len(text), end + PIECE_BYTES)
        parts.append(_piece_hashes(text[at:end], separator)[0])
        at = end
    return np.concatenate(parts)


def utf8_texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each value of an Arrow string column; a null is an empty text."""
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        yield from (np.empty(0, np.uint8) for _ in range(len(column)))
        return
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)
    known = np.ones(len(column), bool) if not column.null_count else column.is_valid().to_numpy(False)
    for i in range(len(column)):
        yield raw[at[i] : at[i + 1]] if known[i] else raw[:0]


def joint_word_hashes(column: pa.Array, separator: np.ndarray = WHITE_SPACE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of a string column, many short texts at a time, and the number of words of each text."""
    space = np.full(1, 0x20, np.uint8)
    held: list[np.ndarray] = []
    size = 0

    def hashes() -> tuple[np.ndarray, np.ndarray]:
        if len(held) == 1:
            words = word_hashes(held[0], separator)
            return words, np.array([len(words)])
        words, starts = _piece_hashes(np.concatenate([part for text in held for part in (text, space)]), separator)
        ends = np.cumsum([len(text) + 1 for text in held])
        return words, np.diff(np.searchsorted(starts, ends), prepend=0)

    for text in utf8_texts(column):
        if held and size + len(text) >= JOINT_BYTES:
            yield hashes()
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield hashes()


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold: the CRC-32 of its id as text, modulo ``folds``.

    A document without an id counts as one with an empty id.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def share(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast an object of this package by value; the returned function gives it on executors.

    It is unpickled once per task, and executors need no installed copy of its class.
    """
    data = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    held: list[Any] = []

    def get() -> Any:
        if not held:
            held.append(pickle.loads(data.value))
        return held[0]

    return get


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the folder named by ``spark.checkpoint.dir`` for checkpoints if none is set yet."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder)
