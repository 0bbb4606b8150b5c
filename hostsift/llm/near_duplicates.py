"""Near-duplicate documents by tensored MinHash banding, confirmed on their full shingle sets.

A document's set holds its distinct runs of five words (ASCII letters in lower case); a document
with fewer words has its whole word sequence as its only element, and one without words has an
empty set and is linked with nothing.  Documents are linked when their sets' Jaccard similarity
reaches the threshold, and groups are the connected components of the links.

Tensored banding keeps two collections of ``BANDS`` half keys, each made of ``ROWS`` minimum
hashes, and uses every pair of one half key from each as the key of one table: 32 minimum hashes
serve 64 tables of four hashes each, where separate tables would need 256.  At similarity 0.8 a
pair shares no table with probability 6e-4, at 0.85 7e-5, at 0.9 3e-6.

Within a table entry one member, later a few, are first compared with all others, so copies collapse
into one group after a few comparisons each instead of meeting in pairs.  The first such centre is the
member that shares most entries with others: the text that near copies were made from shares more with
each of them than they do with each other.  What then still spans two groups is compared in blocks, by a 2,048-bit parity sketch of each set: the bits in which two sketches differ
never outnumber the elements in which the sets differ, so pairs ruled out by them are no links.
The others, each reported by one entry only, are confirmed.  No comparison that could add a link
between two groups is sampled or capped.

Equal texts are one text here and compared once.  Rows with a null id take part; a group's id is
its smallest non-null id.  Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.llm.text import ensure_checkpoint_dir, mix, read_table, utf8_texts, word_hashes
from hostsift.operators.joins import broadcast_if_small

WIDTH = 5
BANDS = 8
ROWS = 2
CENTRES = 4  # members of an entry that a round after the first compares with all others
ROUNDS = 2
BLOCK = 2048  # members of an entry that one comparison block holds of either side
SKETCH_BITS = 2048
_CHUNK = 1 << 15


def text_key() -> Column:
    """A 64-bit key of the text; rows with equal texts share it."""
    return F.xxhash64(F.lit("text"), F.coalesce(F.col("text"), F.lit("")))


def shingles(text: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``width`` words."""
    words = word_hashes(text)
    if not len(words):
        return words
    span = min(width, len(words))
    out = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        out = mix(out + words[k : len(words) - span + 1 + k])
    return np.unique(out)


def half_keys(elements: np.ndarray) -> np.ndarray:
    """``2 * BANDS`` half keys, each from ``ROWS`` minimum hashes of the set."""
    n = 2 * BANDS * ROWS
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    shifts = mix(np.arange(n + 1, 2 * n + 1, dtype=np.uint64))
    least = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(elements), _CHUNK):
        hashed = factors[:, None] * elements[None, at : at + _CHUNK] + shifts[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    keys = np.zeros(2 * BANDS, np.uint64)
    for row in least.reshape(2 * BANDS, ROWS).T:
        keys = mix(keys + row)
    return keys


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` bins, whether an odd number of elements falls into it, as bytes."""
    bins = (elements % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits((np.bincount(bins, minlength=SKETCH_BITS) & 1).astype(np.uint8))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, marks = [], [], []
        for text in utf8_texts(batch.column("text")):
            elements = shingles(text)
            sizes.append(len(elements))
            halves = half_keys(elements)
            keys.append(halves.view(np.int64))
            marks.append(halves.astype(np.uint32).tobytes() + parity_sketch(elements).tobytes())
        flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
        lists = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * 2 * BANDS, pa.array(flat))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("node"), pa.array(sizes, pa.int64()), lists, pa.array(marks, pa.binary())],
            ["doc_id", "node", "n_shingles", "halves", "marks"],
        )


def _similar(percent: int):
    """Confirms pairs of texts: 100 * common >= percent * union over their full shingle sets."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[int | None, np.ndarray] = (None, np.empty(0, np.uint64))
        for batch in batches:
            centres = batch.column("b").to_pylist()
            good = []
            texts = zip(utf8_texts(batch.column("text")), utf8_texts(batch.column("centre_text")), centres)
            for member, centre, key in texts:
                if key != seen[0]:
                    seen = (key, shingles(centre))
                own = shingles(member)
                common = len(np.intersect1d(own, seen[1], assume_unique=True))
                good.append(100 * common >= percent * (len(own) + len(seen[1]) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    return confirm


def _may_link(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches allow a link; ``sizes`` holds the sum of both set sizes.  Never rules out a real one."""
    differ = np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64)
    return (100 + percent) * differ <= (100 - percent) * sizes


def _sketches(marks: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(marks), np.uint8).reshape(len(marks), 8 * BANDS + SKETCH_BITS // 8)
    return np.ascontiguousarray(rows[:, 8 * BANDS :]).view(np.uint64)


def _possible(percent: int):
    """Keeps the pairs that the sketches don't rule out."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (_sketches(batch.column(c).to_pylist()) for c in ("marks", "centre_marks"))
            good = _may_link(one, other, batch.column("sizes").to_numpy(), percent)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(good))

    return check


def _candidates(percent: int):
    """Pairs of one block that the sketches don't rule out, from rows sorted by block.

    ``marks`` holds a text's half keys, cut to 32 bits, and its sketch.  A pair that shares several
    entries is reported by the one of its first equal half key on each side.
    """

    def compare(rows: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
        node, label, size, slot, side, even = (
            rows.column(c).to_numpy() for c in ("node", "label", "n_shingles", "slot", "side", "even")
        )
        held = rows.column("marks").to_pylist()
        halves = np.frombuffer(b"".join(m[: 8 * BANDS] for m in held), np.uint32).reshape(len(node), -1)
        sketch = _sketches(held)
        left, right = [], []
        at = np.arange(len(node))
        for step in count(1):
            at = at[at + step < ends[at]]
            if not len(at):
                break
            to = at + step
            good = _may_link(sketch[at], sketch[to], size[at] + size[to], percent)
            good &= (label[at] != label[to]) & (even[at] | (side[at] != side[to]))
            a, b = at[good], to[good]
            if len(a):
                same = halves[a] == halves[b]
                home = same[:, :BANDS].argmax(axis=1) * BANDS + same[:, BANDS:].argmax(axis=1)
                left.append(node[a[home == slot[a]]])
                right.append(node[b[home == slot[a]]])
        a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (left, right))
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            block = rows.column("block").to_numpy()
            starts = np.flatnonzero(np.diff(block)) + 1
            last = int(starts[-1]) if len(starts) else 0
            if last:
                ends = np.repeat(starts, np.diff(starts, prepend=0))
                yield compare(rows.slice(0, last), ends)
            held = rows.slice(last)
        if held is not None and len(held):
            yield compare(held, np.full(len(held), len(held)))

    return run


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)``: ``node, label`` for every linked node.

    Labels are the smallest node of a component.  Each round takes the smallest label around a
    node and then that label's own label, so a chain of n links needs about log n rounds.  Labels
    that fit are broadcast, which leaves one shuffle per round.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.select(F.explode(ways).alias("w")).select("w.a", "w.b").checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = labels.withColumn("label", F.least("node", "label")).checkpoint()
    while True:
        known = broadcast_if_small(labels)
        near = both.join(known, both.b == known.node).groupBy("a").agg(F.min("label").alias("near"))
        own = known.select("node", F.col("label").alias("old"))
        step = near.join(own, near.a == own.node).select("node", "old", F.least("old", "near").alias("label"))
        top = known.select(F.col("node").alias("label"), F.col("label").alias("top"))
        step = step.join(top, "label", "left").select("node", "old", F.least("label", "top").alias("label")).checkpoint()
        labels = step.select("node", "label")
        if step.filter("old != label").isEmpty():
            return labels


def _texts_of(docs: DataFrame, texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The text of each node in ``pairs``, read from the row with the node's smallest id."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    needed = texts.join(nodes, "node", "left_semi").select(F.col("doc_id").alias("id"), F.col("node").alias("n"))
    needed = broadcast_if_small(needed)  # then only the needed texts are shuffled
    own = docs.select("doc_id", text_key().alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    return own.join(needed, own.doc_id.eqNullSafe(F.col("id")) & (own.node == F.col("n")), "left_semi").drop("doc_id")


def _centre_pairs(members: DataFrame, texts: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of each entry's centres with its members of other groups, if sketches allow a link."""
    # The same priorities in all entries, so that a group meets the same few centres everywhere.
    ranks = [F.xxhash64("node", F.lit(turn), F.lit(k)) for k in range(CENTRES)] if turn else [-F.col("met")]
    least = [F.min(F.struct(r.alias("r"), "node", "label")) for r in ranks]
    groups = members.groupBy("entry").agg(F.min("label").alias("lo"), F.max("label").alias("hi"), F.array(*least).alias("centres"))
    met = members.join(groups.filter("lo != hi"), "entry").select("node", "label", F.explode("centres").alias("c")).filter("label != c.label")
    pairs = met.select(F.greatest("node", "c.node").alias("a"), F.least("node", "c.node").alias("b")).distinct()
    one = texts.select(F.col("node").alias("a"), F.col("n_shingles").alias("n"), "marks")
    other = texts.select(F.col("node").alias("b"), F.col("n_shingles").alias("m"), F.col("marks").alias("centre_marks"))
    marked = pairs.join(one, "a").join(other, "b").select("a", "b", (F.col("n") + F.col("m")).alias("sizes"), "marks", "centre_marks")
    return marked.mapInArrow(_possible(percent), "a long, b long")


def _block_pairs(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different groups in one entry whose sketches allow a link.

    An entry of more than ``BLOCK`` members is dealt into parts, and each two parts meet in a block
    of their own, so that no task holds a whole entry.
    """
    groups = members.groupBy("entry").agg(F.min("label").alias("lo"), F.max("label").alias("hi"), F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / BLOCK)
    dealt = (
        members.join(groups.filter("lo != hi").select("entry", parts.alias("parts")), "entry")
        .withColumn("side", F.pmod(F.xxhash64("node", F.lit("part")), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(
            F.xxhash64("entry", F.least("side", "other"), F.greatest("side", "other")).alias("block"),
            *("node", "label", "slot", "side"),
            (F.col("side") == F.col("other")).alias("even"),
        )
    )
    marked = dealt.join(texts.select("node", "n_shingles", "marks"), "node")
    return marked.repartition("block").sortWithinPartitions("block").mapInArrow(_candidates(percent), "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its key, set size and group.

    Returns ``doc_id, node, n_shingles, component_id, kept``: ``node`` is :func:`text_key`,
    ``component_id`` the smallest id of the group and ``kept`` whether the row has that id.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("node"), "text")
    marked = source.mapInArrow(_signatures, "doc_id long, node long, n_shingles long, halves array<long>, marks binary").checkpoint()
    texts = (
        marked.filter("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), *(F.min(c).alias(c) for c in ("n_shingles", "halves", "marks")))
    ).checkpoint()

    first = texts.select("node", F.posexplode(F.slice("halves", 1, BANDS)).alias("i", "x"), F.slice("halves", BANDS + 1, BANDS).alias("rest"))
    entries = first.select("node", "i", "x", F.posexplode("rest").alias("j", "y")).select(
        F.xxhash64("i", "x", "j", "y").alias("entry"), (F.col("i") * BANDS + F.col("j")).alias("slot"), "node"
    )
    shared = entries.groupBy("entry").agg(F.min("node").alias("lo"), F.max("node").alias("hi"), F.count("*").alias("n"))
    members = entries.join(shared.filter("lo != hi").select("entry", "n"), "entry").checkpoint()
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    members = members.drop("n").join(met, "node").withColumn("label", F.col("node")).checkpoint()

    labels = None
    for turn in range(ROUNDS + 1):
        pairs = (_centre_pairs(members, texts, turn, percent) if turn < ROUNDS else _block_pairs(members, texts, percent)).checkpoint()
        own = _texts_of(docs, texts, pairs)
        both = pairs.join(own.withColumnRenamed("node", "a"), "a").join(own.select(F.col("node").alias("b"), F.col("text").alias("centre_text")), "b")
        found = both.select("a", "b", "text", "centre_text").mapInArrow(_similar(percent), "a long, b long").checkpoint()
        if not found.isEmpty():
            # Earlier links are all in the labels: each node's link to its label says the same.
            earlier = None if labels is None else labels.filter("node != label").select(F.col("node").alias("a"), F.col("label").alias("b"))
            labels = components(found if earlier is None else found.union(earlier))
            members = members.drop("label").join(labels, "node", "left").select("entry", "slot", "node", "met", F.coalesce("label", "node").alias("label"))

    out = marked.select("doc_id", "node", "n_shingles")
    group = F.col("node")
    if labels is not None:
        texts = texts.join(labels, "node", "left")
        group = F.coalesce("label", "node")
    grouped = texts.select("node", group.alias("g"), "doc_id")
    least = grouped.groupBy("g").agg(F.min("doc_id").alias("component_id"))
    ids = grouped.select("node", "g").join(least, "g").select("node", "component_id")
    joined = out.join(ids, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "node", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, all its columns kept; repeated rows count once."""
    kept = group_near_duplicates(docs, percent).filter("kept").groupBy("doc_id", "node").count().checkpoint()
    keyed = docs.withColumn("__node", text_key())

    def rows(which: DataFrame) -> DataFrame:
        named = which.select(F.col("doc_id").alias("__id"), F.col("node").alias("__n"))
        return keyed.join(named, keyed.doc_id.eqNullSafe(F.col("__id")) & (keyed["__node"] == F.col("__n")), "left_semi")

    single = rows(kept.filter("count = 1"))
    repeated = kept.filter("count > 1")
    if not repeated.isEmpty():
        single = single.union(rows(repeated).dropDuplicates(["doc_id", "__node"]))
    return single.drop("__node")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's near-duplicate group at 85 percent similarity."""
    found = group_near_duplicates(read_table(spark, tables, "documents"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
