"""Ranked search against scores of every document worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from hostsift.llm import ranked_search
from tests.conftest import scale_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, items, limit=50):
    counts = [(i, Counter(TERM.findall((text or "").translate(UPPER)))) for i, text in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        terms = set(TERM.findall((text or "").translate(UPPER)))
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in terms}
        scored = []
        for i, c in counts:
            m = 50 + (50 * c.total() * n) // max(total, 1)
            score = sum(weight[t] * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(rows, key=repr)


def test_odd_texts_and_ties(spark, monkeypatch):
    draw = random.Random(5)
    words = ["alpha", "Beta", "gamma", "délta", "eps1", "zeta", "eta", "theta"] + [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 40)))) for i in range(300)]
    docs += [(400 + i, "alpha beta, ALPHA-gamma") for i in range(90)]
    docs += [(7, "alpha"), (7, "alpha"), (None, "alpha beta"), (800, None), (801, ""), (802, " .,;"), (803, "alpha w1 " * 40_000)]
    items = [(1, "Alpha beta gamma?"), (2, None), (3, ""), (4, "nowhere to be found"), (5, "délta eps1 w1 w2 w3 w3"), (5, "zeta"), (None, "eta"), (6, " ".join(words))]
    left = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, terms string").repartition(5)
    right = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    want = brute_force(docs, items)
    assert sorted(map(tuple, ranked_search.rank_documents(left, right).collect()), key=repr) == want
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 30)  # several blocks of queries
    monkeypatch.setattr(ranked_search, "GROUP_CELLS", 8)
    assert sorted(map(tuple, ranked_search.rank_documents(left, right).collect()), key=repr) == want
    assert ranked_search.rank_documents(left.limit(0), right).count() == 0
    assert ranked_search.rank_documents(left, right.limit(0)).count() == 0


def test_stored_documents(spark):
    folder = scale_dir("sf0.01")
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    want = brute_force([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items])
    assert sorted(map(tuple, ranked_search.benchmark_search(spark, folder).collect()), key=repr) == want
