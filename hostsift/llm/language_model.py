"""Log probabilities of documents under an interpolated n-gram model (deleted interpolation).

Tokens are a text's words (runs of characters other than ASCII white space, ASCII letters in lower
case) and one end token.  The model is learned from the documents outside the held-out fold.

The probability of a word after another mixes the maximum-likelihood estimates of order 2, 1 and 0
over words.  The mixture weights depend on how often the context was seen and are learned by
expectation-maximisation on all training tokens, each under estimates that leave it out.

Every pair of neighbouring words is counted, so the pair table grows with the corpus.  Pairs of two
of the ``TOP_WORDS`` most frequent words are counted in a small matrix that all tasks get.  All other
occurrences are dealt to buckets by pair, or by first word where that is rare, in packed blocks; each
bucket counts its pairs, and their log probabilities are summed per document.  A rare second word
is first counted in a bucket of its own.  No bucket holds more than a ``TOP_WORDS``-th of all training
tokens for one pair.

Counts of the ``FREQUENT`` most frequent words at most are broadcast; all other words get their
exact counts by a join.  Words are compared by 64-bit hashes.  A null text is an empty one: its only
token is the end.  Repeated rows get equal results.  Without training documents every word is unseen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.llm.text import ensure_checkpoint_dir, in_fold, joint_word_hashes, mix, read_table, share

HELD_OUT = (7, 2)
FREQUENT = 1 << 20
TOP_WORDS = 1000
END = np.uint64(0x656E64)  # stands for the end token among the word hashes
_CHUNK_TOKENS = 1 << 22
_CHUNK_PAIRS = 1 << 20
_BUCKET_PAIRS = 1 << 17
_LEAST_BUCKETS = 1 << 10
_RARE = np.uint64(1 << 63)  # marks the hash of a rare word; frequent words go by their place
_BLOCK = "bucket long, n int, data binary"
_CELLS = 128


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of neighbouring texts, and where each text begins."""
    for words, often in joint_word_hashes(batch.column("text")):
        ends = np.cumsum(often)
        yield np.insert(words, ends, END), ends - often + np.arange(len(often))


def _summed(rows: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct values with their counts, for stretches of a few million values."""
    held, size = [], 0
    for values in rows:
        held.append(values)
        size += len(values)
        if size >= _CHUNK_TOKENS:
            yield np.unique(np.concatenate(held), return_counts=True)
            held, size = [], 0
    if size:
        yield np.unique(np.concatenate(held), return_counts=True)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, often in _summed(tokens for batch in batches for tokens, _ in _tokens(batch)):
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(often.astype(np.int64))], ["word", "n"])


class WordTable:
    """Frequent words sorted by hash, with their counts and the places of the top words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, types: int):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order].astype(np.float64)
        self.total, self.types = total, types
        self.top = np.lexsort((self.words, -self.counts))[:TOP_WORDS]
        self.rank = np.full(len(words) + 1, -1, np.int32)  # the last one is for words that are not here
        self.rank[self.top] = np.arange(len(self.top))
        self.end = int(self.rank[self.find(np.array([END]))[0]])

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Place in the table of each token (-1: not a frequent word).

        Tokens are looked up in sorted order, so that neighbours read the same part of the table.
        """
        found = np.full(len(tokens), -1)
        if len(self.words):
            order = np.argsort(tokens)
            tokens = tokens[order]
            at = np.searchsorted(self.words, tokens)
            np.minimum(at, len(self.words) - 1, out=at)
            at[self.words[at] != tokens] = -1
            found[order] = at
        return found

    def top_pairs(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of neighbours, and which are two top words; a text follows an end."""
        word = self.rank[at].astype(np.int64)
        before = np.append(self.end, word[:-1])
        return before * TOP_WORDS + word, (before >= 0) & (word >= 0)

    def far_pairs(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and second words of all other neighbours, and the places of the second ones."""
        tokens = np.append(END, tokens)
        at = self.find(tokens)
        far = np.flatnonzero(~self.top_pairs(at[1:])[1])
        names = np.where(at >= 0, at.astype(np.uint64), tokens | _RARE)
        return names[far], names[far + 1], far

    def estimates(self, pair: np.ndarray, first: np.ndarray, second: np.ndarray, without: int = 0) -> np.ndarray:
        """Maximum-likelihood estimates of order 2, 1 and 0 from counts, less the occurrence itself if asked."""
        return np.stack([
            (pair - without) / np.maximum(first - without, 1),
            (second - without) / max(self.total - without, 1),
            np.full(len(pair), 1 / (self.types + 1)),
        ])


def _top_counts(table: Callable[[], WordTable]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = table()

        def codes() -> Iterator[np.ndarray]:
            for batch in batches:
                for tokens, _ in _tokens(batch):
                    code, near = words.top_pairs(words.find(tokens))
                    yield code[near]

        for code, often in _summed(codes()):
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(often.astype(np.int64))], ["code", "n"])

    return count


def _packed(rows: np.ndarray) -> bytes:
    """Four rows of 64-bit values, compressed byte by byte of equal rank."""
    planes = np.ascontiguousarray(rows).view(np.uint8).reshape(4, -1, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(n: int, data: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=32 * n, codec="zstd"), np.uint8).reshape(4, 8, n)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64).reshape(4, n)


def _blocks(bucket: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """One packed block per bucket."""
    order = np.argsort(bucket, kind="stable")
    bucket, rows = bucket[order], rows[:, order]
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.empty(0, np.int64)
    ends = np.append(starts[1:], len(bucket))[: len(starts)]
    data = [_packed(rows[:, a:b]) for a, b in zip(starts, ends)]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[starts].astype(np.int64)), pa.array((ends - starts).astype(np.int32)), pa.array(data, pa.binary())], ["bucket", "n", "data"]
    )


def _pair_keys(pairs: np.ndarray) -> np.ndarray:
    return mix(mix(pairs[0]) + pairs[1])


def _pair_buckets(pairs: np.ndarray, buckets: int) -> np.ndarray:
    return np.where(pairs[0] >= _RARE, mix(pairs[0]), _pair_keys(pairs)) % np.uint64(buckets)


def _deal(table: Callable[[], WordTable], rare: bool, buckets: int):
    """Blocks of pairs (first, second, twice the row number plus whether it trains, count of a rare second word).

    Takes the pairs whose second word is rare, by that word, or all others.  The keys of the rows
    follow in blocks with negative bucket numbers.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = table()
        row = (2 * TaskContext.get().partitionId() + rare) << 32
        pairs, keys, size = [], [], 0

        def blocks() -> Iterator[pa.RecordBatch]:
            rows = np.concatenate(pairs, axis=1)
            yield _blocks(mix(rows[1]) % np.uint64(buckets) if rare else _pair_buckets(rows, buckets), rows)
            nodes = np.concatenate(keys)
            known = np.zeros((4, len(nodes)), np.uint64)
            known[0], known[1] = np.arange(row - len(nodes), row), nodes.view(np.uint64)
            yield _blocks(np.full(len(nodes), -row - 1), known)

        for batch in batches:
            node, train = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("node", "train"))
            for tokens, starts in _tokens(batch):
                first, second, at = words.far_pairs(tokens)
                own = (second >= _RARE) == rare
                text = np.searchsorted(starts, at[own], "right") - 1
                found = np.zeros((4, len(text)), np.uint64)
                found[0], found[1], found[2] = first[own], second[own], 2 * (row + text) + train[text]
                pairs.append(found)
                keys.append(node[: len(starts)])
                node, train = node[len(starts) :], train[len(starts) :]
                row += len(starts)
                size += len(second)
                if size >= _CHUNK_PAIRS:
                    yield from blocks()
                    pairs, keys, size = [], [], 0
        if keys:
            yield from blocks()

    return deal


def _totals(values: np.ndarray, train: np.ndarray) -> np.ndarray:
    """For each place, how often its value stands in training text."""
    _, at = np.unique(values, return_inverse=True)
    return np.bincount(at, train)[at] if len(values) else np.empty(0)


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    now, held = None, []
    for batch in batches:
        for bucket, n, data in zip(*(batch.column(c).to_pylist() for c in ("bucket", "n", "data"))):
            if held and bucket != now:
                yield now, np.concatenate(held, axis=1)
                held = []
            now = bucket
            held.append(_unpacked(n, data))
    if held:
        yield now, np.concatenate(held, axis=1)


def _count_rare(buckets: int):
    """Adds the counts of rare second words and deals the pairs anew."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for bucket, rows in _whole_buckets(batches):
            if bucket < 0:
                yield _blocks(np.full(rows.shape[1], bucket), rows)
                continue
            rows[3] = _totals(rows[1], rows[2] & np.uint64(1))
            held.append(rows)
            size += rows.shape[1]
            if size >= _CHUNK_PAIRS:
                rows = np.concatenate(held, axis=1)
                yield _blocks(_pair_buckets(rows, buckets), rows)
                held, size = [], 0
        if held:
            rows = np.concatenate(held, axis=1)
            yield _blocks(_pair_buckets(rows, buckets), rows)

    return count


def _pair_counts(words: WordTable, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each pair, its first and its second word."""
    train = (rows[2] & np.uint64(1)).astype(float)
    first, second = np.empty(len(train)), rows[3].astype(float)
    rare = rows[0] >= _RARE
    first[rare] = _totals(rows[0][rare], train[rare])
    first[~rare] = words.counts[rows[0][~rare].astype(np.int64)]
    common = rows[1] < _RARE
    second[common] = words.counts[rows[1][common].astype(np.int64)]
    return _totals(_pair_keys(rows), train), first, second


def _bucket(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts + 1).astype(np.int64)


def _cells(bucket: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
    """Occurrences with nearly equal estimates, summed."""
    code = bucket
    for part in seen[:2]:
        code = code * _CELLS + np.where(part > 0, np.minimum(-2 * np.log2(np.maximum(part, 1e-30)), _CELLS - 2), _CELLS - 1).astype(np.int64)
    code, at = np.unique(code, return_inverse=True)
    sums = [np.bincount(at, x, len(code)).astype(float) for x in (np.ones(len(at)), seen[0], seen[1])]
    return pa.RecordBatch.from_arrays([pa.array(code), *map(pa.array, sums)], ["code", "n", "pair", "single"])


def _training_cells(table: Callable[[], WordTable]):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = table()
        for _, rows in _whole_buckets(batches):
            train = (rows[2] & np.uint64(1)) == 1
            pair, first, second = (x[train] for x in _pair_counts(words, rows))
            yield _cells(_bucket(first - 1), words.estimates(pair, first, second, 1))

    return cells


def mixture_weights(bucket: np.ndarray, seen: np.ndarray, often: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weights of the three orders by context-frequency bucket, by EM on occurrences and their estimates."""
    weights = np.full((64, 3), 1 / 3)
    for _ in range(rounds):
        share_of = weights[bucket].T * seen
        share_of *= often / share_of.sum(axis=0)
        new = np.stack([np.bincount(bucket, s, 64) for s in share_of], axis=1) + 1e-3
        new /= new.sum(axis=1, keepdims=True)
        done = np.abs(new - weights).max() < 1e-6
        weights = new
        if done:
            break
    return weights


def _logs(words: WordTable, weights: np.ndarray, pair: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.log10((weights[_bucket(first)].T * words.estimates(pair, first, second)).sum(axis=0))


def _far_scores(table: Callable[[], WordTable], weights: np.ndarray):
    """Sums of log probabilities by row, in blocks of neighbouring rows."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = table()
        held, size = [], 0

        def sums() -> pa.RecordBatch:
            rows, at = np.unique(np.concatenate([r for r, _ in held]), return_inverse=True)
            found = np.zeros((4, len(rows)), np.uint64)
            found[0], found[1] = rows, np.bincount(at, np.concatenate([s for _, s in held])).view(np.uint64)
            return _blocks(rows >> np.uint64(10), found)

        for _, rows in _whole_buckets(batches):
            held.append((rows[2] >> np.uint64(1), _logs(words, weights, *_pair_counts(words, rows))))
            size += rows.shape[1]
            if size >= _CHUNK_TOKENS:
                yield sums()
                held, size = [], 0
        if held:
            yield sums()

    return score


def _row_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, found in _whole_buckets(batches):
        rows, at = np.unique(found[0], return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(rows.view(np.int64)), pa.array(np.bincount(at, found[1].view(np.float64)))], ["row", "far"])


def _row_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, found in _whole_buckets(batches):
        yield pa.RecordBatch.from_arrays([pa.array(found[0].view(np.int64)), pa.array(found[1].view(np.int64))], ["row", "node"])


def _gathered(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("bucket").sortWithinPartitions("bucket")


def _scores(table: Callable[[], WordTable], top_logs: Callable[[], np.ndarray], base_total: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, logs = table(), top_logs()
        base = np.append(np.log10((words.counts + 1) / base_total), 0.0)  # the last one is for words that are not here
        for batch in batches:
            sums, rare, often, sizes = [], [], [], []
            for tokens, starts in _tokens(batch):
                at = words.find(tokens)
                code, near = words.top_pairs(at)
                each = (np.ones(len(at)), at >= 0, base[at], np.where(near, logs[code], 0.0))
                sums.append(np.stack([np.add.reduceat(x.astype(float), starts) for x in each]))
                left = np.flatnonzero(at < 0)
                text, left = np.searchsorted(starts, left, "right") - 1, tokens[left]
                order = np.lexsort((left, text))
                text, left = text[order], left[order]
                new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (left[1:] != left[:-1]))[: len(text)])
                rare.append(left[new].view(np.int64))
                often.append(np.diff(new, append=len(left)))
                sizes.append(np.bincount(text[new], minlength=len(starts)))
            n_tokens, n_known, base_sum, own_sum = np.concatenate(sums, axis=1) if sums else np.empty((4, 0))
            ends = np.append(0, np.cumsum(np.concatenate(sizes or [np.empty(0, np.int64)])))
            flat = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(rare or [np.empty(0, np.int64)])), pa.array(np.concatenate(often or [np.empty(0)]).astype(np.int32))], ["word", "n"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("node"), pa.array(n_tokens.astype(np.int64)), pa.array(n_known.astype(np.int64)),
                    pa.array(base_sum.astype(float)), pa.array(own_sum.astype(float)), pa.ListArray.from_arrays(ends.astype(np.int32), flat),
                ],
                ["doc_id", "node", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    return score


def _collected(rows: DataFrame) -> dict[str, np.ndarray]:
    """The columns of a table without nulls; no Python object is made per row."""
    table = rows.toArrow()
    return {name: table.column(name).to_numpy() for name in table.column_names}


def _frequent(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Words split into the most frequent, at most ``FREQUENT`` of them, and the others."""
    band = F.floor(F.log2("n") * 16)
    sizes = sorted(counts.groupBy(band.alias("band")).count().collect(), reverse=True)
    least, total = float("inf"), 0
    for row in sizes:
        total += row["count"]
        if total > FREQUENT:
            break
        least = row.band
    return counts.filter(band >= F.lit(float(least))), counts.filter(band < F.lit(float(least)))


def _learned(words: WordTable, top: dict[str, np.ndarray], cells: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Mixture weights, and log10 probabilities of all pairs of top words."""
    size = len(words.top)
    counts = np.zeros(TOP_WORDS**2)
    counts[top["code"]] = top["n"]
    often = words.counts[words.top]
    pair = counts.reshape(TOP_WORDS, TOP_WORDS)[:size, :size].ravel()
    first, second = np.repeat(often, size), np.tile(often, size)
    seen = pair > 0
    code, n = cells["code"], cells["n"]
    far = np.stack([cells["pair"] / n, cells["single"] / n, np.full(len(n), 1 / (words.types + 1))])
    weights = mixture_weights(
        np.append(code // _CELLS**2, _bucket(first[seen] - 1)),
        np.concatenate([far, words.estimates(pair[seen], first[seen], second[seen], 1)], axis=1), np.append(n, pair[seen]),
    )
    logs = np.zeros((TOP_WORDS, TOP_WORDS))
    logs[:size, :size] = _logs(words, weights, pair, first, second).reshape(size, size)
    return weights, logs.ravel()


def score_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its log10 probabilities.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``; the base score
    is that of single words with one added to every count.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    held_out = in_fold(F.col("doc_id"), *HELD_OUT)
    train = docs.filter(~held_out)
    counts = train.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    whole = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("n").alias("types")).first()
    frequent, others = _frequent(counts)
    rows = _collected(frequent)
    words = WordTable(rows["word"].view(np.uint64), rows["n"], whole.n, whole.types)
    base_total = float(whole.n + whole.types + 1)
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("node"), "text", (~held_out).cast("int").alias("train"))

    table, buckets = share(spark, words), whole.n // _BUCKET_PAIRS + _LEAST_BUCKETS
    top = _collected(train.select("text").mapInArrow(_top_counts(table), "code long, n long").groupBy("code").agg(F.sum("n").alias("n")))
    rare = _gathered(keyed.mapInArrow(_deal(table, True, buckets), _BLOCK)).mapInArrow(_count_rare(buckets), _BLOCK)
    dealt = _gathered(keyed.mapInArrow(_deal(table, False, buckets), _BLOCK).union(rare)).checkpoint()
    pairs = dealt.filter("bucket >= 0")
    cells = pairs.mapInArrow(_training_cells(table), "code long, n double, pair double, single double")
    cells = _collected(cells.groupBy("code").agg(*(F.sum(c).alias(c) for c in ("n", "pair", "single"))))
    weights, logs = _learned(words, top, cells)
    far = _gathered(pairs.mapInArrow(_far_scores(table, weights), _BLOCK)).mapInArrow(_row_sums, "row long, far double")
    keys = dealt.filter("bucket < 0").mapInArrow(_row_keys, "row long, node long")
    far = far.join(keys, "row").groupBy("node").agg(F.sum("far").alias("far"))

    scored = keyed.mapInArrow(
        _scores(table, share(spark, logs), base_total),
        "doc_id long, node long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word:long,n:int>>",
    )
    # One row per rare word; the first row of a document also carries what is summed already.
    sums = ("n_tokens", "n_known", "base_score", "score")
    split = scored.select("doc_id", "node", *sums, F.posexplode_outer("rare").alias("at", "r"))
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    split = split.select(
        "doc_id", "node", F.coalesce("r.word", "node").alias("word"), F.coalesce("r.n", F.lit(0)).alias("often"),
        first.cast("int").alias("rows"), *(F.when(first, F.col(c)).otherwise(0).alias(c) for c in sums),
    )
    joined = split.join(others.withColumnRenamed("n", "c"), "word", "left").withColumn("c", F.coalesce("c", F.lit(0)))
    summed = joined.groupBy("doc_id", "node").agg(
        F.sum("rows").alias("rows"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("c") > 0, F.col("often")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base_score") + F.col("often") * F.log10((F.col("c") + 1) / base_total)).alias("base_score"),
        F.sum("score").alias("near"),
    ).join(far, "node", "left").withColumn("score", F.col("near") + F.coalesce("far", F.lit(0.0)))
    each = summed.withColumn("__row", F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))))
    return each.select(
        "doc_id", held_out.alias("held_out"), *((F.col(c) / F.col("rows")).cast("long").alias(c) for c in ("n_tokens", "n_known")),
        F.lit(whole.n).cast("long").alias("train_tokens"), *((F.col(c) / F.col("rows")).alias(c) for c in ("base_score", "score")),
    )


def document_log_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log probabilities of all documents."""
    return score_documents(read_table(spark, tables, "documents").select("doc_id", "text"))
