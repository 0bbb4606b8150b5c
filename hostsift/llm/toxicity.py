"""Toxicity scores from a learned lexicon, misspellings included, read in context.

The lexicon is learned from labelled documents: words, and stems that stand for all words that
begin with them, which are far more frequent in toxic documents.  A Levenshtein automaton for the
lexicon is intersected with its trie and made deterministic as it is used, so one walk over a
word's letters finds every entry within one edit (only exact ones for short entries and stems).
A misspelling counts less than the entry itself, and not at all if labelled clean documents use it.

Each hit is weighed by its window of ``WINDOW`` words on either side: other hits nearby make abuse
likelier, quotation marks around the word or a reporting word before it make quotation likelier.
A logistic curve over a document's total and its density per word gives the score.

Labels are used from documents outside the held-out fold only, at most ``SAMPLE`` of them, taken by
a hash of their id; the lexicon and the clean words are no larger than that sample's vocabulary.  Null and empty texts score like texts without hits.  Without both labels in
the sample there is nothing to learn and every text scores 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.llm.text import in_fold, read_table

SAMPLE = 20_000
HELD_OUT = (3, 1)
LEAST_SCORE = 0.7
WINDOW = 8
STEMS = range(3, 13)
FUZZY_LENGTH = 5
FUZZY_WEIGHT = 0.6
QUOTED_WEIGHT = 0.4
_WORD = re.compile(r"\w+")
_QUOTES = "\"“”„«»"
# Words that announce what someone else said.
REPORTING = frozenset("said says wrote quoted quote called saying writes word words term sagte schrieb dit dijo".split())


class LexiconAutomaton:
    """Lexicon trie intersected with Levenshtein automata of distance one, determinised lazily."""

    def __init__(self, weights: dict[str, float], clean: frozenset[str]):
        self.weights, self.clean = weights, clean
        self.next: list[dict[str, int]] = [{}]
        self.entry: list[str | None] = [None]
        self.fuzzy: list[bool] = [False]
        for entry in weights:
            node, letters = 0, entry.rstrip("*")
            for c in letters:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({}), self.entry.append(None), self.fuzzy.append(False)
                node = self.next[node][c]
                self.fuzzy[node] |= entry == letters and len(letters) >= FUZZY_LENGTH
            self.entry[node] = entry
        for node in range(len(self.next) - 1, -1, -1):  # children have larger numbers
            self.fuzzy[node] |= any(self.fuzzy[n] for n in self.next[node].values())
        self.states: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.sets: list[frozenset] = []
        self.stems: list[float] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        whole, todo = set(places), [p for p in places if p[1] == 0]
        for node, _ in todo:  # a letter of the entry is missing
            whole |= {(n, 1) for n in self.next[node].values() if self.fuzzy[n]}
        whole = {(n, e) for n, e in whole if not e or (n, 0) not in whole}
        key = frozenset(whole)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            self.stems.append(max((self.weights[x] for n, e in key if not e and (x := self.entry[n]) and x[-1] == "*"), default=0.0))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.sets[state]:
            if letter in self.next[node]:
                places.add((self.next[node][letter], edits))
            if not edits and self.fuzzy[node]:
                places.add((node, 1))  # an extra letter
                places |= {(n, 1) for c, n in self.next[node].items() if c != letter and self.fuzzy[n]}
        to = self._state(places) if places else -1
        self.steps[state][letter] = to
        return to

    def weight(self, word: str) -> float:
        """The largest weight of an entry that the word matches; misspellings weigh less."""
        state, best = self.start, 0.0
        for letter in word:
            state = self.steps[state].get(letter) if letter in self.steps[state] else self._step(state, letter)
            if state < 0:
                return best
            if self.stems[state] > best:
                best = self.stems[state]
        for node, edits in self.sets[state]:
            entry = self.entry[node]
            if entry is None or entry[-1] == "*":
                continue
            if not edits:
                best = max(best, self.weights[entry])
            elif len(entry) >= FUZZY_LENGTH and word not in self.clean:
                best = max(best, FUZZY_WEIGHT * self.weights[entry])
        return best


def hit_totals(text: str, automaton: LexiconAutomaton, memory: dict[str, float]) -> tuple[float, float]:
    """Weighed hits of a text: their sum, and their sum per hundred words."""
    words = _WORD.findall(text.lower())
    fresh = {w for w in words if w not in memory}
    if len(memory) + len(fresh) > 1_000_000:
        memory.clear()
        fresh = set(words)
    for w in fresh:
        memory[w] = automaton.weight(w)
    found = np.fromiter(map(memory.__getitem__, words), np.float64, len(words))
    hits = np.flatnonzero(found)
    if not len(hits):
        return 0.0, 0.0
    quoted = _quoted(text, hits) if any(q in text for q in _QUOTES) else np.zeros(len(hits), bool)
    total = 0.0
    for k, at in enumerate(hits):
        near = np.searchsorted(hits, at + WINDOW, "right") - np.searchsorted(hits, at - WINDOW)
        spoken = quoted[k] or not REPORTING.isdisjoint(words[max(0, at - 3) : at])
        total += found[at] * (QUOTED_WEIGHT if spoken else 1.0) * (1 + 0.25 * min(near - 1, 4))
    return total, 100 * total / (len(words) + 10)


def _quoted(text: str, hits: np.ndarray) -> np.ndarray:
    """Whether each hit stands in a short quotation: between marks at most ``2 * WINDOW`` words apart."""
    pieces = re.split(f"[{_QUOTES}]", text)
    sizes = [len(_WORD.findall(p)) for p in pieces]
    ends = np.cumsum(sizes)
    piece = np.minimum(np.searchsorted(ends, hits, "right"), len(pieces) - 1)
    return (piece % 2 == 1) & (piece < len(pieces) - 1) & (np.array(sizes)[piece] <= 2 * WINDOW)


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per term and label: documents and places.  Stems are counted by their words' beginnings."""
    for batch in batches:
        for label, texts in batch.groupby("toxic")["text"]:
            places, holders = Counter(), Counter()
            for text in texts:
                own = Counter()
                for word, n in Counter(_WORD.findall(text.lower())).items():
                    own[word] += n
                    for k in STEMS:
                        if k < len(word):
                            own[word[:k] + "*"] += n
                places.update(own)
                holders.update(own.keys())
            terms = list(holders)
            yield pd.DataFrame({"term": terms, "toxic": int(label), "docs": [holders[t] for t in terms], "places": [places[t] for t in terms]})


def _lexicon(sample: DataFrame) -> tuple[dict[str, float], frozenset[str]]:
    """Weighed entries, and clean words that look like misspellings of them."""
    counted = sample.mapInPandas(_term_counts, "term string, toxic int, docs long, places long")
    toxic = F.col("toxic") == 1
    terms = counted.groupBy("term").agg(
        *(F.sum(F.when(side, F.col(c)).otherwise(0)).alias(f"{c}_{k}") for k, side in ((1, toxic), (0, ~toxic)) for c in ("docs", "places"))
    ).checkpoint()
    whole = terms.filter(~F.col("term").endswith("*")).agg(F.sum("places_1").alias("t"), F.sum("places_0").alias("c")).first()
    if not whole.t or not whole.c:
        return {}, frozenset()
    share = F.lit(whole.t / (whole.t + whole.c))
    n = F.col("places_1") + F.col("places_0")
    part = F.col("places_1") / n
    # Log-likelihood ratio of the term's places against the share that toxic text has of all text.
    gain = F.col("places_1") * F.log(part / share) + F.when(part < 1, F.col("places_0") * F.log((1 - part) / (1 - share))).otherwise(0.0)
    lift = (F.col("places_1") + 0.1) / share / ((F.col("places_0") + 0.5) / (1 - share))
    good = terms.filter((F.col("docs_1") >= 3) & (lift >= 8)).select("term", gain.alias("gain"), F.log(lift).alias("lift"))
    top = good.filter("gain >= 10").orderBy(F.desc("gain"), F.desc(F.length("term")), "term").collect()
    chosen: dict[str, float] = {}
    taken: set[str] = set()
    for row in top:  # of a word and its beginnings, keep the one that tells most
        letters = row.term.rstrip("*")
        beginnings = {letters[:k] for k in range(1, len(letters) + 1)}
        if letters in taken or any(b + "*" in chosen for b in beginnings):
            continue
        chosen[row.term] = min(float(row.lift), 6.0) / 6.0
        taken |= beginnings
    finder = LexiconAutomaton(chosen, frozenset())

    @F.pandas_udf("boolean")
    def alike(words: pd.Series) -> pd.Series:
        return words.map(lambda w: w not in chosen and finder.weight(w) > 0)

    used = terms.filter(~F.col("term").endswith("*") & (F.col("docs_0") >= 1) & (F.col("places_0") * share >= F.col("places_1") * (1 - share)))
    clean = used.filter(alike("term")).select("term").collect()
    return chosen, frozenset(r.term for r in clean)


def _features(total: np.ndarray, density: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(4 * density)], axis=1)


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE):
    """A pandas UDF that scores texts, learned from ``labels`` (``doc_id``, ``toxic``) of ``docs``."""
    known = labels.filter("toxic in (0, 1)").filter(~in_fold(F.col("doc_id"), *HELD_OUT)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    weights, clean = _lexicon(rows)
    shared = docs.sparkSession.sparkContext.broadcast((weights, clean))

    def totals(batches: Iterator[pd.Series]) -> Iterator[np.ndarray]:
        automaton, memory = LexiconAutomaton(*shared.value), {}
        for texts in batches:
            yield np.array([hit_totals(t, automaton, memory) for t in texts]).reshape(-1, 2)

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in totals(batches):
            yield pd.Series(list(found), dtype=object)

    seen = rows.select(measure("text").alias("m"), "toxic").toPandas() if weights else pd.DataFrame({"toxic": []})
    curve = np.array([-math.inf, 0.0, 0.0])
    if seen["toxic"].nunique() == 2:
        found = np.stack(seen["m"].to_numpy())
        curve = _fit(_features(found[:, 0], found[:, 1]), seen["toxic"].to_numpy(float))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in totals(batches):
            x = _features(found[:, 0], found[:, 1])
            yield pd.Series(1 / (1 + np.exp(-np.clip(x[:, 1:] @ curve[1:] + curve[0], -700, 700))))

    return score


def score_toxicity(text: Column, scorer) -> Column:
    return scorer(F.coalesce(text, F.lit("")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score ``LEAST_SCORE`` or more."""
    return docs.filter(score_toxicity(F.col("text"), learn_toxicity(docs, labels)) < LEAST_SCORE)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scorer = learn_toxicity(docs, read_table(spark, tables, "labels"))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), *HELD_OUT).alias("held_out"), score_toxicity(F.col("text"), scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
