"""Licence scan of documents with a positional index of rare licence words.

A text's words are its runs of ASCII letters and digits and non-ASCII characters, with ASCII
letters in lower case.  Three set phrases are counted at every place where their words stand
consecutively.  Licence texts are found in three steps:

1. The index lists, for each template, its highest-IDF words with their position in it (IDF over
   the templates).
2. Words of a document that are in the index vote for a template and a relative position; a
   template is proposed where enough of its IDF mass lines up at one position.
3. A proposed template counts only if its mandatory key phrase stands in the document.

Everything runs as built-in column functions.  Only documents that hold some key phrase are
split into words, and votes are summed before they are shuffled, as bit masks, so repeated words
and repeated rows change nothing.  A null text is empty and has no labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.llm.text import ensure_checkpoint_dir, read_table

PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

# Label, mandatory key phrase, and the characteristic opening or grant of well-known licences.
TEMPLATES = (
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    ("agpl", "affero general public license", "under the terms of the gnu affero general public license"),
    ("gpl", "gnu general public license", "under the terms of the gnu general public license"),
    ("cc-by", "creative commons attribution", "licensed under a creative commons attribution international license"),
    ("cc0", "cc0 1 0 universal", "creative commons cc0 1 0 universal public domain dedication"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("epl", "eclipse public license", "made available under the terms of the eclipse public license"),
)
# Short notices give only a licence's name; the name is both key phrase and template.
NOTICES = (
    ("apache-2.0", "apache license version 2 0"), ("apache-2.0", "apache license 2 0"), ("apache-2.0", "apache 2 0 license"),
    ("mit", "mit license"), ("bsd", "bsd license"), ("isc", "isc license"),
    ("mpl-2.0", "mozilla public license version 2 0"), ("mpl-2.0", "mozilla public license v 2 0"), ("mpl-2.0", "mozilla public license 2 0"),
    ("lgpl", "lesser general public license"), ("agpl", "affero general public license"), ("gpl", "gnu general public license"),
    ("cc-by", "creative commons attribution license"), ("cc-by", "creative commons attribution 4 0"), ("cc-by", "creative commons attribution 3 0"),
    ("cc0", "cc0 1 0"), ("unlicense", "the unlicense"), ("epl", "eclipse public license"),
)
TEMPLATES += tuple((label, name, name) for label, name in NOTICES)
RARE_WORDS = 5
LEAST_SHARE = 0.6
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def marked_words(text: Column) -> Column:
    """The words of a text, each between two bars: ``|all||rights||reserved|``; none: empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL)
    inner = F.trim(F.regexp_replace(lower, _SEPARATORS, " "))
    return F.when(inner == "", "").otherwise(F.concat(F.lit("|"), F.replace(inner, F.lit(" "), F.lit("||")), F.lit("|")))


def _marked(phrase: str) -> str:
    return "".join(f"|{w}|" for w in phrase.split())


def _places(marked: Column, phrase: str) -> Column:
    cut = F.octet_length(marked) - F.octet_length(F.replace(marked, F.lit(phrase), F.lit("")))
    return F.floor(cut / len(phrase)).cast("long")


def _words(marked: Column) -> Column:
    """Number of words in marked text: half its bars."""
    return F.floor((F.octet_length(marked) - F.octet_length(F.replace(marked, F.lit("|"), F.lit("")))) / 2).cast("long")


def rare_word_index() -> list[tuple[str, int, int, int, float]]:
    """Postings ``(word, template, position, bit, share)``; a template's shares sum to 1."""
    texts = [t.split() for _, _, t in TEMPLATES]
    holders = Counter(w for t in texts for w in set(t))
    postings = []
    for k, words in enumerate(texts):
        idf = {w: math.log(1 + len(texts) / holders[w]) for w in words}
        rare = sorted(dict.fromkeys(words), key=lambda w: (-idf[w], words.index(w)))[:RARE_WORDS]
        total = sum(idf[w] for w in rare)
        postings += [(w, k, words.index(w), 1 << bit, idf[w] / total) for bit, w in enumerate(rare)]
    return postings


def _template_labels(marked: DataFrame) -> DataFrame:
    """``key, found (labels), best`` of the documents in which templates line up.  Takes ``key, words``."""
    postings = rare_word_index()
    keys = [_marked(key) for _, key, _ in TEMPLATES]
    some_key = "|".join(re.escape(k) for k in keys)
    held = F.array_compact(F.array(*(F.when(F.contains("words", F.lit(k)), F.lit(i)) for i, k in enumerate(keys))))
    candidates = marked.filter(F.col("words").rlike(some_key)).select("key", "words", held.alias("held"))
    words = candidates.select("key", "held", F.posexplode(F.split(F.expr("substr(words, 2, length(words) - 2)"), r"\|\|")).alias("at", "word"))
    index = marked.sparkSession.createDataFrame(postings, "word string, template int, position int, bit int, share double")
    votes = words.join(F.broadcast(index), "word").filter(F.array_contains("held", F.col("template")))
    lined = votes.groupBy("key", "template", (F.col("at") - F.col("position")).alias("start")).agg(F.bit_or("bit").alias("bits"))
    shares = {(t, b): s for _, t, _, b, s in postings}
    mass = sum((F.when((F.col("template") == t) & (F.col("bits").bitwiseAND(b) != 0), s).otherwise(0.0) for (t, b), s in shares.items()), F.lit(0.0))
    label = F.element_at(F.array(*(F.lit(name) for name, _, _ in TEMPLATES)), F.col("template") + 1)
    good = lined.select("key", label.alias("label"), F.least(mass, F.lit(1.0)).alias("mass")).filter(F.col("mass") >= LEAST_SHARE)
    return good.groupBy("key").agg(F.collect_set("label").alias("found"), F.max("mass").alias("best"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): set phrases and licence labels.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``:
    places of set phrases with their smallest and largest first word, sorted distinct labels
    joined by commas, and the score: 1 with a set phrase, else the best lined-up share.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", F.xxhash64("text").alias("key"), marked_words(F.col("text")).alias("words"))
    counts, firsts, lasts, labels = [], [], [], []
    for label, phrase in PHRASES:
        mark = _marked(phrase)
        there = F.contains("words", F.lit(mark))
        before = F.substring_index("words", mark, 1)
        after = F.substring_index("words", mark, -1)
        counts.append(_places(F.col("words"), mark))
        firsts.append(F.when(there, _words(before)))
        lasts.append(F.when(there, F.col("n_words") - _words(after) - len(phrase.split())))
        labels.append(F.when(there, F.lit(label)))
    base = marked.select(
        "doc_id", "key", _words(F.col("words")).alias("n_words"), "words",
    ).select(
        "doc_id", "key", "n_words", sum(counts[1:], counts[0]).alias("n_base"), F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"), F.array_compact(F.array(*labels)).alias("base"),
    )
    found = _template_labels(marked.select("key", "words"))
    joined = base.join(found, "key", "left")
    both = F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(both), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and labels of all documents."""
    return scan_licenses(read_table(spark, tables, "documents").select("doc_id", "text"))
