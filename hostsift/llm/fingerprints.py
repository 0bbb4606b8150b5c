"""Document fingerprints as invertible Bloom lookup tables of paragraph digests.

A text's paragraphs are its lines, cut after sentence ends and after 160 characters at the latest,
so that an edit changes few of them; empty ones do not count and repeated ones count once.  Each paragraph's 64-bit digest is added to three cells of a
small table; a cell keeps a count and the exclusive-or of its digests and of their check hashes.

Two versions are compared by subtracting their tables cell by cell, which cancels what they share,
and peeling the rest: a cell left with a single digest gives that digest, which is then taken out
of its other cells.  Digests are dealt to blocks, each with a table for about five differences, so
work grows with the number of paragraphs; a block whose peeling stops early is tried again with
tables twice as large, and after the last size its difference is taken directly.

Likeness is the share of common paragraphs among all paragraphs of both versions (1 for two texts
without paragraphs).  Everything runs as built-in column functions.  A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostsift.llm.text import read_table

PARAGRAPH = r"[^\n]{1,160}?(?:[.!?](?= )|(?=\n)|\z)|[^\n]{1,160}"
TABLE_SIZES = (12, 24, 48, 96)
BLOCK_DIGESTS = 5
PEEL_ROUNDS = 8
_HASHES = 3
_FIRST_ID = -(1 << 63)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also inside other lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def paragraph_digests(text: Column) -> Column:
    """Sorted distinct 64-bit digests of a text's paragraphs."""
    parts = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0)), lambda p: F.trim(p))
    return F.array_sort(F.array_distinct(F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.xxhash64(p))))


def _places(size: int) -> Column:
    """Per cell of a table, which digests it takes: those whose bits under ``mask`` equal ``bits``.

    Each third of the cells reads other bits of a digest.  The sizes are three times a power of two.  This
    array is a constant, so nothing of it is worked out again for each digest and cell.
    """
    part = size // _HASHES

    def place(cell: int) -> Column:
        first = 16 + cell // part * 15
        return F.struct(F.lit(part - 1 << first).cast("long").alias("mask"), F.lit(cell % part << first).cast("long").alias("bits"))

    return F.array(*(place(cell) for cell in range(size)))


def _hits(digest: Column, place: Column) -> Column:
    return digest.bitwiseAND(place["mask"]) == place["bits"]


def table(digests: Column, size: int = TABLE_SIZES[0]) -> Column:
    """The lookup table of a set of digests: an array of cells ``(n, digests, checks)``."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("c"))

    def add(cell: Column, d: Column) -> Column:
        return F.struct((cell.n + 1).alias("n"), cell.x.bitwiseXOR(d).alias("x"), cell.c.bitwiseXOR(F.xxhash64(d)).alias("c"))

    return F.transform(_places(size), lambda place: F.aggregate(F.filter(digests, lambda d: _hits(d, place)), empty, add))


def subtract(one: Column, other: Column) -> Column:
    return F.zip_with(
        one, other,
        lambda a, b: F.struct((a.n - b.n).alias("n"), a.x.bitwiseXOR(b.x).alias("x"), a.c.bitwiseXOR(b.c).alias("c")),
    )


def peel(cells: Column, size: int) -> Column:
    """The digests left in a subtracted table, or null if peeling stops before it is empty."""

    def is_empty(cells: Column) -> Column:
        return F.forall(cells, lambda c: (c.n == 0) & (c.x == 0))

    def take_out(cell: Column, d: Column) -> Column:
        return F.struct((cell.n - d.n).alias("n"), cell.x.bitwiseXOR(d.x).alias("x"), cell.c.bitwiseXOR(d.c).alias("c"))

    def step(state: Column, _: Column) -> Column:
        pure = F.array_distinct(F.filter(state.cells, lambda c: (F.abs(c.n) == 1) & (c.c == F.xxhash64(c.x))))

        def take(found: Column) -> Column:
            left = F.zip_with(state.cells, _places(size), lambda c, place: F.aggregate(F.filter(found, lambda d: _hits(d.x, place)), c, take_out))
            more = F.concat(state.found, F.transform(found, lambda d: d.x))
            # Each step copies its state, so the cells are dropped once there is nothing more to take out.
            end = F.struct(F.slice(state.cells, 1, 0).alias("cells"), F.when(is_empty(state.cells), state.found).alias("found"))
            return F.when(F.size(found) == 0, end).otherwise(F.struct(left.alias("cells"), more.alias("found")))

        return F.when(F.size(state.cells) == 0, state).otherwise(_let(pure, take))

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, step, lambda end: F.when(is_empty(end.cells), end.found))


def _block_difference(one: Column, other: Column) -> Column:
    tries = [peel(subtract(table(one, size), table(other, size)), size) for size in TABLE_SIZES]
    found = F.coalesce(*tries, F.concat(F.array_except(one, other), F.array_except(other, one)))
    return F.when(one == other, F.array().cast("array<bigint>")).otherwise(found)  # equal tables cancel out


def differing_digests(one: Column, other: Column) -> Column:
    """The digests that only one of two sets holds, recovered block by block.

    Blocks are dealt in two steps of equal width, so that long texts stay cheap.
    """
    width = F.ceil(F.sqrt((F.size(one) + F.size(other)) / F.lit(float(BLOCK_DIGESTS)))).cast("int")

    def dealt(digests: Column, shift: int, wide: Column, block: Column) -> Column:
        return F.filter(digests, lambda d: F.pmod(F.shiftright(d, shift), wide) == block)

    def blocks(a: Column, b: Column, shift: int, wide: Column, use: Callable[[Column, Column], Column]) -> Column:
        """``use`` on both sides of every block, each dealt once."""
        pairs = F.transform(F.sequence(F.lit(0), wide - 1), lambda k: F.struct(dealt(a, shift, wide, k).alias("a"), dealt(b, shift, wide, k).alias("b")))
        return F.flatten(F.transform(pairs, lambda p: use(p.a, p.b)))

    def outer(wide: Column) -> Column:
        return blocks(one, other, 0, wide, lambda a, b: blocks(a, b, 8, wide, _block_difference))

    return F.when(F.size(one) + F.size(other) == 0, F.array().cast("array<bigint>")).otherwise(_let(width, outer))


def likeness(one: Column, other: Column) -> Column:
    both = F.size(one) + F.size(other)
    return F.when(both == 0, 1.0).otherwise(_let(F.size(differing_digests(one, other)), lambda d: (both - d) / (both + d)))


def fingerprint(digests: Column) -> Column:
    """The MD5 of a text's table of the first size, as lowercase hex."""
    return F.md5(table(digests).cast("string").cast("binary"))


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with ``next_<column>``: that column of the document with the next id; after the last, the first.

    Ids are dealt to ranges at approximate quantiles, a few per shuffle partition.  Each range also
    gets a copy of the next range's first document, so the order is never held in one task.  A
    null id comes first; rows with equal ids follow each other in an order set by their texts.
    """
    spark = docs.sparkSession
    ordered = docs.withColumn("__id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST_ID)))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = ordered.agg(F.percentile_approx("__id", [k / ranges for k in range(ranges)], 100 * ranges).alias("q")).first().q
    heads = sorted(set(found or [_FIRST_ID]))
    starts = F.lit(heads).cast("array<bigint>")
    own = F.size(F.filter(starts, lambda h: h <= F.col("__id")))
    before = F.when(own == 1, F.lit(len(heads))).otherwise(own - 1)

    def place(at: Column, copy: bool) -> Column:
        return F.struct(at.alias("at"), F.lit(copy).alias("copy"))

    places = F.when(F.array_contains(starts, F.col("__id")), F.array(place(own, False), place(before, True))).otherwise(F.array(place(own, False)))
    dealt = ordered.withColumn("__p", F.explode(places))
    order = Window.partitionBy("__p.at").orderBy("__p.copy", "__id", F.xxhash64("text"))
    following = dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return following.filter(~F.col("__p.copy")).drop("__id", "__p")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version that ends like the next document begins.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``; the last two compare the text with its edited version and with the next document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digested = texts.withColumn("own", paragraph_digests(F.col("text")))
    pairs = with_next(digested, "text", "own").withColumn("n_chars", F.length("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars") - half), F.left("next_text", half))
    versions = pairs.withColumn("edited", edited).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "own", paragraph_digests(F.col("edited")).alias("new"), "next_own",
    )
    own, new, following = F.col("own"), F.col("new"), F.col("next_own")
    return versions.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(own).alias("fingerprint"), fingerprint(new).alias("edited_fingerprint"),
        likeness(own, new).alias("near_edited"), likeness(own, following).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return fingerprint_edits(read_table(spark, tables, "documents").select("doc_id", "text"))
