"""The best documents for each of a set of query texts, by exact integer lexical scores.

Documents are indexed in segments.  A posting list holds the impacts of one term, that is, what the term
adds to each document's score, under a sparse table that answers range-maximum queries in constant time.
For an interval of documents, the sum of its terms' range maxima bounds every score inside.  The search
takes the intervals with the highest bounds first, scores the document where the largest of those
impacts lies, and goes on with the two intervals beside it.  It ends when no bound reaches the lowest
score among the best found, which later segments of the task start from.

Each task searches its own segments for all queries, and only the best of each task are merged.  Queries
are taken in blocks of bounded size, so none of this depends on how many there are.

Odd rows: a null or empty text has no terms and is never found; a document without an id counts in the
statistics but is not returned; equal rows rank one after the other; other columns are ignored.
Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostsift.llm.text import NOT_ALPHANUMERIC, ensure_checkpoint_dir, read_table, share, utf8_texts, word_hashes

BEST = 50
SEGMENT_BITS = 10  # documents per segment: two to this power
FRONT = 16  # intervals of a query that are split at once
BLOCK_TERMS = 1 << 18  # query terms that are searched for in one go
GROUP_CELLS = 1 << 13  # queries times terms that advance together
MERGE_GROUPS = 256


class Best:
    """The ``limit`` highest-scoring documents of each query so far; equal scores prefer smaller ids."""

    def __init__(self, queries: int, limit: int):
        self.limit = limit
        self.query, self.document, self.score = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.zeros(queries, np.int64)  # what a document must reach to get in

    def add(self, query: np.ndarray, document: np.ndarray, score: np.ndarray) -> None:
        good = score >= np.maximum(self.least[query], 1)
        if not good.any():
            return
        query, document, score = (
            np.append(old, new[good]) for old, new in ((self.query, query), (self.document, document), (self.score, score))
        )
        order = np.lexsort([document, -score, query])
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = order[rank < self.limit]
        self.least[query[rank == self.limit - 1]] = score[order][rank == self.limit - 1]
        self.query, self.document, self.score = query[rank < self.limit], document[top], score[top]


class Segment:
    """Posting lists of up to ``2 ** SEGMENT_BITS`` documents, each under a range-maximum sparse table.

    ``key`` holds term and document of every posting, in rising order; ``impact`` what it adds to a score.
    """

    def __init__(self, key: np.ndarray, impact: np.ndarray, terms: int):
        self.key = np.append(key, np.iinfo(np.int64).max)
        self.impact = np.append(impact, 0)
        self.begin = np.searchsorted(key, np.arange(terms + 1, dtype=np.int64) << SEGMENT_BITS)
        # An entry is the largest impact of its range with the document that has it (the first of equals).
        last = (1 << SEGMENT_BITS) - 1
        rows = [np.append(impact << SEGMENT_BITS | last - (key & last), 0)]
        longest = int(np.diff(self.begin).max(initial=0))
        while 1 << len(rows) <= longest:
            half = 1 << len(rows) - 1
            row = rows[-1].copy()
            np.maximum(row[:-half], rows[-1][half:], out=row[:-half])
            rows.append(row)
        self.width = len(key) + 1
        self.table = np.concatenate(rows)
        self.level = np.zeros(longest + 1, np.int64)
        self.level[1:] = np.log2(np.arange(1, longest + 1)).astype(np.int64)

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rows of posting ranges: the sum of their maxima, and the document with the largest one."""
        size = high - low
        level = self.level[size]
        row = level * self.width
        most = np.maximum(self.table[row + low], self.table[row + high - (1 << level)])
        most[size == 0] = 0
        last = (1 << SEGMENT_BITS) - 1
        return (most >> SEGMENT_BITS).sum(axis=1), last - (most.max(axis=1) & last)

    def search(self, terms: np.ndarray, number: np.ndarray, ids: np.ndarray, best: Best) -> None:
        """Offer documents to ``best`` until no interval's bound can reach it.

        ``terms`` has a row per query, padded with -1; ``number`` says which queries of ``best`` they are.
        """
        low = np.where(terms >= 0, self.begin[terms], 0).astype(np.int32)
        high = np.where(terms >= 0, self.begin[terms + 1], 0).astype(np.int32)
        query = np.arange(len(terms))
        bound, document = self.bounds(low, high)
        while True:
            keep = bound >= np.maximum(best.least[number[query]], 1)
            query, low, high, bound, document = query[keep], low[keep], high[keep], bound[keep], document[keep]
            if not len(query):
                return
            order = np.lexsort([-bound, query])
            rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            now = np.zeros(len(query), bool)
            now[order[rank < FRONT]] = True
            q, lo, hi, at = query[now], low[now], high[now], document[now]
            wanted = (terms[q] << SEGMENT_BITS) + at[:, None]
            split = np.clip(np.searchsorted(self.key, wanted).astype(np.int32), lo, hi)
            here = (split < hi) & (self.key[split] == wanted)
            best.add(number[q], ids[at], np.where(here, self.impact[split], 0).sum(axis=1))
            low = np.concatenate([low[~now], lo, split + here])
            high = np.concatenate([high[~now], split, hi])
            query = np.concatenate([query[~now], q, q])
            more, where = self.bounds(low[-2 * len(q) :], high[-2 * len(q) :])
            bound, document = np.concatenate([bound[~now], more]), np.concatenate([document[~now], where])


def term_weights(documents: int, holding: list[int]) -> np.ndarray:
    """The weight of terms held by so many of ``documents`` documents."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding], np.int64)


def impacts(weight: np.ndarray, times: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to the score of a document of ``length`` terms that holds it ``times`` times."""
    norm = 100 - 50 + (50 * length * documents) // max(total, 1)
    return weight * ((1_000_000_000 * times) // (1000 * times + 20 * norm))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [np.unique(word_hashes(text, NOT_ALPHANUMERIC)).view(np.int64) for text in utf8_texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], names=["item_id", "terms"])


SEGMENT = "ids array<long>, lengths array<long>, keys array<long>, times array<int>"


def _segments(vocabulary: Callable[[], np.ndarray]):
    """Index documents: their ids and lengths, and every posting of a known term, by term and document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary()
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << SEGMENT_BITS):
                part = batch.slice(at, 1 << SEGMENT_BITS)
                lengths, keys = [], []
                for i, text in enumerate(utf8_texts(part.column(1))):
                    words = word_hashes(text, NOT_ALPHANUMERIC)
                    lengths.append(len(words))
                    place = np.searchsorted(known, words)
                    place = place[known[np.minimum(place, len(known) - 1)] == words]
                    keys.append((place << SEGMENT_BITS) + i)
                keys, times = np.unique(np.concatenate(keys), return_counts=True)
                columns = [part.column(0), pa.array(lengths, pa.int64()), pa.array(keys), pa.array(times.astype(np.int32))]
                one_row = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
                yield pa.RecordBatch.from_arrays(one_row, names=["ids", "lengths", "keys", "times"])

    return run


def _counts(terms: int):
    """Per task: documents holding each term; under -1 the documents with any term, under -2 all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(terms, np.int64), 0, 0
        for batch in batches:
            lengths = batch.column(0).flatten().to_numpy()
            documents, total = documents + int((lengths > 0).sum()), total + int(lengths.sum())
            holding += np.bincount(batch.column(1).flatten().to_numpy() >> SEGMENT_BITS, minlength=terms)
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.append(held, [-1, -2]), "n": np.append(holding[held], [documents, total])})

    return run


def _searcher(plan: Callable[[], tuple], limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, weight, documents, total, queries = plan()
        best = Best(queries, limit)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths, keys, times = (batch.column(c).slice(row, 1).flatten() for c in range(4))
                lengths, keys, times = lengths.to_numpy(), keys.to_numpy(), times.to_numpy().astype(np.int64)
                document = keys & (1 << SEGMENT_BITS) - 1
                impact = impacts(weight[keys >> SEGMENT_BITS], times, lengths[document], documents, total)
                impact[~ids.is_valid().to_numpy(zero_copy_only=False)[document]] = 0
                segment = Segment(keys, impact, len(weight))
                for number, terms in groups:
                    segment.search(terms, number, ids.fill_null(0).to_numpy(), best)
        yield pa.RecordBatch.from_pydict({"query": best.query, "doc_id": best.document, "score": best.score})

    return run


def _groups(places: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Queries of similar size in groups of ``GROUP_CELLS``: their numbers, and their terms padded with -1."""
    groups, order = [], sorted((i for i in range(len(places)) if len(places[i])), key=lambda i: -len(places[i]))
    while order:
        width = len(places[order[0]])
        chosen, order = order[: max(1, GROUP_CELLS // width)], order[max(1, GROUP_CELLS // width) :]
        terms = np.full((len(chosen), width), -1, np.int64)
        for row, i in enumerate(chosen):
            terms[row, : len(places[i])] = places[i]
        groups.append((np.array(chosen), terms))
    return groups


def rank_documents(docs: DataFrame, items: DataFrame, limit: int = BEST) -> DataFrame:
    """The ``limit`` best documents for each row of ``items``: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``items`` has ``item_id`` and ``text``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    kind = items.schema["item_id"].dataType.simpleString()
    asked = items.select("item_id", "text").mapInArrow(_query_terms, f"item_id {kind}, terms array<long>").checkpoint()
    blocks = int(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS + 1
    parts = []
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block).collect()
        terms = [np.array(row.terms, np.int64).view(np.uint64) for row in rows]
        known = np.unique(np.concatenate([*terms, np.zeros(1, np.uint64)]))
        segments = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_segments(share(spark, known)), SEGMENT).checkpoint()
        counted = segments.select("lengths", "keys").mapInArrow(_counts(len(known)), "term long, n long")
        held = {row.term: row.n for row in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        documents, total = held.get(-1, 0), held.get(-2, 0)
        weight = term_weights(documents, [held.get(i, 0) for i in range(len(known))])
        groups = _groups([np.searchsorted(known, t) for t in terms])
        plan = share(spark, (groups, weight, documents, total, len(rows)))
        found = segments.mapInArrow(_searcher(plan, limit), "query long, doc_id long, score long")
        for near in (["query", "part"], ["query"]):
            found = found.withColumn("part", F.spark_partition_id() % MERGE_GROUPS) if "part" in near else found
            order = Window.partitionBy(*near).orderBy(F.desc("score"), "doc_id")
            found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"query long, item_id {kind}")
        parts.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents of ``documents`` that score highest for each row of ``benchmark``."""
    return rank_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
