"""How feeds overlap: shared survivors per feed pair, near-duplicate clusters, greedy cover.

Domains listed by the same feeds are counted together.  Most are listed by few feeds, and add their
count to each pair of these.  Shared counts of the popular rest are the Gram matrix of the (domain x
feed) incidence matrix, computed as a block matrix product: feeds are numbered densely and cut into
blocks, the incidence rows are partitioned by domain, and each (domain partition, feed block pair)
group multiplies its two dense blocks with numpy, chunk by chunk of domains.  Only summed per-pair
counts leave a task, so a domain every feed lists costs one matrix row, not a quadratic number of
pair rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostsift.operators import feed_sets
from hostsift.session import checkpoint_dir

DEFAULT_BLOCK = 512
DOMAIN_CHUNK = 8192
POPULAR = 64  # a domain listed by more feeds is popular


def number_feeds(feeds: DataFrame) -> DataFrame:
    """Dense 0-based ``idx`` for each feed, by source_id.  One row per catalog feed."""
    return feeds.select("*", (F.row_number().over(Window.orderBy("source_id")) - 1).cast("int").alias("idx"))


def _block_pairs(incidence: DataFrame, n_feeds: int, block: int, partitions: int) -> DataFrame:
    nb = max(1, math.ceil(n_feeds / block))
    rows = incidence.select(
        "domain",
        "idx",
        "n",
        (F.col("idx") / F.lit(block)).cast("int").alias("blk"),
        F.pmod(F.xxhash64("domain"), F.lit(partitions)).cast("int").alias("p"),
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(nb - 1)))
    return rows.select("*", other.alias("o")).select(
        "p", F.least("blk", "o").alias("bi"), F.greatest("blk", "o").alias("bj"), "domain", "idx", "n"
    )


def _product_fn(block: int):
    def product(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        _, bi, bj = (int(k) for k in key)
        codes, _ = pd.factorize(pdf["domain"])
        idx = pdf["idx"].to_numpy()
        n = pdf["n"].to_numpy()
        in_i = (idx // block) == bi
        in_j = (idx // block) == bj
        g = np.zeros((block, block), dtype=np.float64)
        for start in range(0, int(codes.max()) + 1 if len(codes) else 0, DOMAIN_CHUNK):
            stop = start + DOMAIN_CHUNK
            sel = (codes >= start) & (codes < stop)
            xi = np.zeros((DOMAIN_CHUNK, block), dtype=np.float64)
            xj = np.zeros((DOMAIN_CHUNK, block), dtype=np.float64)
            si, sj = sel & in_i, sel & in_j
            xi[codes[si] - start, idx[si] - bi * block] = n[si]
            xj[codes[sj] - start, idx[sj] - bj * block] = 1.0
            g += xi.T @ xj
        if bi == bj:
            g = np.triu(g, k=1)
        r, c = np.nonzero(g)
        return pd.DataFrame(
            {"a": r + bi * block, "b": c + bj * block, "shared": g[r, c].astype(np.int64)}
        )

    return product


def popular_pairs(incidence: DataFrame, n_feeds: int, block: int = DEFAULT_BLOCK) -> DataFrame:
    """(a, b, shared) for feed indexes a < b sharing at least one domain, by matrix products.

    ``incidence`` holds distinct (domain, idx) rows with idx in [0, n_feeds), and in ``n`` how many domains
    a row's domain stands for.
    """
    block = max(1, min(block, n_feeds))
    parts = math.ceil(incidence.select("domain").distinct().count() / DOMAIN_CHUNK)
    grouped = _block_pairs(incidence, n_feeds, block, max(1, parts)).groupBy("p", "bi", "bj")
    return grouped.applyInPandas(_product_fn(block), "a long, b long, shared long")


def rare_pairs(sets: DataFrame) -> DataFrame:
    """(a, b, shared) from sets (feeds, domains), by writing out each set's pairs."""
    firsts = sets.select(F.col("feeds").cast("array<bigint>").alias("feeds"), "domains").select("*", F.posexplode("feeds").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("feeds", F.col("at") + 2, F.size("feeds"))).alias("b"), "domains")
    return pairs.groupBy("a", "b").agg(F.sum("domains").alias("shared"))


def overlap_pairs(incidence: DataFrame, feeds: DataFrame, least: float = 0.0) -> DataFrame:
    """Per unordered feed pair with shared domains: names (byte order), shared count, Jaccard.

    With ``least``, only pairs of at least that Jaccard similarity.  Two feeds share no more popular domains
    than either lists, so most pairs are ruled out by the other domains, and popular ones are compared
    only among feeds that can still reach ``least``.
    """
    checkpoint_dir(incidence.sparkSession)
    sets = feed_sets.feed_sets(incidence, "idx").withColumn("domain", F.monotonically_increasing_id()).checkpoint()
    popular = F.size("feeds") > POPULAR
    members = sets.select("domain", F.col("domains").alias("n"), popular.alias("popular"), F.explode("feeds").alias("idx"))
    sizes = members.groupBy("idx").agg(F.sum("n").alias("size"), F.sum(F.when(F.col("popular"), F.col("n")).otherwise(0)).alias("often"))
    info = feeds.select("idx", "source_name").join(sizes, "idx").checkpoint()

    def described(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            names = [F.col(c).alias(f"{c}_{side}") for c in ("source_name", "size", "often")]
            pairs = pairs.join(F.broadcast(info.select(F.col("idx").alias(side), *names)), side)
        return pairs

    rare, often = rare_pairs(sets.filter(~popular)), members.filter("popular")
    if least > 0:
        enough = (F.col("size_a") + F.col("size_b")) * (least / (1 + least) * (1 - 1e-9))
        rare = described(rare).filter(F.col("shared") + F.least("often_a", "often_b") >= enough).select("a", "b", "shared").checkpoint()
        open_feeds = rare.select(F.col("a").alias("idx")).union(rare.select("b")).union(info.filter(F.col("often") >= F.col("size") * (least * (1 - 1e-9))).select("idx")).distinct()
        place = (F.row_number().over(Window.orderBy("idx")) - 1).cast("int")
        places = open_feeds.select("idx", place.alias("place")).checkpoint()
        often = often.join(F.broadcast(places), "idx").select("domain", "n", F.col("place").alias("idx"))
        found = popular_pairs(often, places.count())
        for side in ("a", "b"):
            found = found.join(F.broadcast(places.select(F.col("place").cast("bigint").alias(side), F.col("idx").cast("bigint").alias(f"_{side}"))), side)
        found = found.select(F.col("_a").alias("a"), F.col("_b").alias("b"), "shared")
    else:
        found = popular_pairs(often, feeds.count())
    pairs = described(rare.unionByName(found).groupBy("a", "b").agg(F.sum("shared").alias("shared")))
    return pairs.select(
        F.least("source_name_a", "source_name_b").alias("source_a"),
        F.greatest("source_name_a", "source_name_b").alias("source_b"),
        F.col("shared").cast("bigint").alias("shared"),
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).cast("double").alias("jaccard"),
    ).filter(F.col("jaccard") >= least)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, label): label is the byte-smallest vertex of its component.

    Min-label propagation: each round every vertex takes the smallest label among itself and
    its neighbours, until no label changes.  Each round's labels are checkpointed to the shared
    folder so lineage stays short however many rounds it takes.
    """
    checkpoint_dir(vertices.sparkSession)
    both = edges.select(F.col("u").alias("src"), F.col("v").alias("dst")).unionByName(
        edges.select(F.col("v").alias("src"), F.col("u").alias("dst"))
    ).cache()
    labels = vertices.select(F.col("vertex"), F.col("vertex").alias("label")).checkpoint(eager=True)
    while True:
        offered = both.join(labels, both["src"] == labels["vertex"]).select(F.col("dst").alias("vertex"), "label")
        new = labels.unionByName(offered).groupBy("vertex").agg(F.min("label").alias("label")).checkpoint(eager=True)
        changed = new.join(labels.withColumnRenamed("label", "old"), "vertex").filter(F.col("label") != F.col("old"))
        done = changed.limit(1).count() == 0
        labels = new
        if done:
            break
    both.unpersist()
    return labels


def greedy_cover(incidence: DataFrame, candidates: DataFrame, steps: int = 10) -> DataFrame:
    """Greedy maximum coverage: at each step the candidate adding most uncovered domains.

    ``incidence`` is (domain, source_id); ``candidates`` is (source_id, source_name).  Ties go to
    the smaller source_id.  Each step is an aggregate (gains) and an anti-join (remove newly
    covered domains); the shrinking incidence is checkpointed to the shared folder each step.
    Only the chosen feed of each step reaches the driver.
    """
    spark = incidence.sparkSession
    checkpoint_dir(spark)
    remaining = incidence.select("domain", "source_id").checkpoint(eager=True)
    left = candidates.select("source_id", "source_name").cache()
    chosen: list[tuple] = []
    covered = 0
    for step in range(1, steps + 1):
        gains = remaining.groupBy("source_id").agg(F.count(F.lit(1)).alias("gain"))
        pick = (
            left.join(gains, "source_id", "left")
            .select("source_id", "source_name", F.coalesce("gain", F.lit(0)).alias("gain"))
            .orderBy(F.desc("gain"), F.asc("source_id"))
            .limit(1)
            .collect()
        )
        if not pick:
            break
        best = pick[0]
        covered += best.gain
        chosen.append((step, best.source_name, int(best.gain), int(covered)))
        newly = remaining.filter(F.col("source_id") == best.source_id).select("domain")
        remaining = remaining.join(newly, "domain", "left_anti").checkpoint(eager=True)
        left = left.filter(F.col("source_id") != best.source_id).cache()
    return spark.createDataFrame(chosen, "step int, source_name string, gain bigint, covered bigint")


# --- MinHash signatures ---------------------------------------------------------------------------

MINHASH_SIZE = 64


def minhash_signatures(incidence: DataFrame, k: int = MINHASH_SIZE) -> DataFrame:
    """Per feed: k minimum hash values, one per seeded hash of its domains (a compact signature).

    The k hashes of a row are generated and folded by partial aggregation inside the task, so
    only (feed, position) minima are shuffled.
    """
    exploded = incidence.select("idx", "domain", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("i"))
    mins = exploded.groupBy("idx", "i").agg(F.min(F.xxhash64("i", "domain")).alias("h"))
    return mins.groupBy("idx").agg(F.array_sort(F.collect_list(F.struct("i", "h"))).alias("sig")).select(
        "idx", F.col("sig.h").alias("sig")
    )


def _similarity_fn(block: int, k: int):
    def compare(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = (int(x) for x in key)
        blk = pdf["idx"].to_numpy() // block
        left = pdf[blk == bi]
        right = pdf[blk == bj]
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": [], "estimate": []})
        sl = np.stack(left["sig"].to_numpy())
        sr = np.stack(right["sig"].to_numpy())
        est = (sl[:, None, :] == sr[None, :, :]).mean(axis=2)
        ia = left["idx"].to_numpy()[:, None]
        ib = right["idx"].to_numpy()[None, :]
        keep = (est > 0) & (ia < ib)
        r, c = np.nonzero(keep)
        return pd.DataFrame({"a": ia[r, 0], "b": ib[0, c], "estimate": est[r, c]})

    return compare


def similarity_from_signatures(signatures: DataFrame, n_feeds: int, k: int = MINHASH_SIZE, block: int = 256) -> DataFrame:
    """(a, b, estimate) for feed pairs whose signatures agree somewhere; estimate ~ Jaccard.

    Signatures are compared block against block (each group holds two blocks of at most
    ``block`` signatures), so no group grows with the number of feeds.
    """
    block = max(1, min(block, n_feeds))
    nb = max(1, math.ceil(n_feeds / block))
    rows = signatures.select("idx", "sig", (F.col("idx") / F.lit(block)).cast("int").alias("blk"))
    paired = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("o")).select(
        F.least("blk", "o").alias("bi"), F.greatest("blk", "o").alias("bj"), "idx", "sig"
    )
    return paired.groupBy("bi", "bj").applyInPandas(_similarity_fn(block, k), "a long, b long, estimate double")
