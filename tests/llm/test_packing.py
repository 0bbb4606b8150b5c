"""Packing: every token id lies in exactly one piece, and sequences have next to no padding."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from hostsift.llm import packing
from tests.conftest import scale_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(rows, texts, window=packing.WINDOW):
    """Compare pieces with the tokenizer library's ids; return the padding of all sequences."""
    tokenizer = Tokenizer.from_file(VOCABULARY)
    left = {}
    for i, (key, text) in enumerate(texts):
        left.setdefault(key, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID])
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == left.keys()
    for key, documents in left.items():
        # Rows with one id are told apart by their order: all pieces of one, then those of the next.
        got, documents = sorted(pieces[key], key=lambda r: (r.start, r.length)), sorted(documents, key=len)
        if len(documents) > 1:
            assert sum(r.length for r in got) == sum(map(len, documents))
            continue
        ids, at = documents[0], 0
        for r in got:
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert np.frombuffer(bytes(r.ids), "<u4").tolist() == ids[at : at + r.length]
            at += r.length
        assert at == len(ids)
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= window
        padding += 0 if at & (at - 1) == 0 else window - at
    return padding


def test_packs_odd_texts_whole(spark):
    texts = [
        (1, None), (2, ""), (3, "  "), (4, "one  two\n three \n"), (5, "é ¿qué?  日本 語　 x"), (6, "a <|endoftext|>  b  <|endoftext|>"),
        (7, "long " * 9000), (8, "x" * 7000), (9, "same row"), (9, "same row"), (None, "no id"), (10, "\x1c a \x1d b   c"),
    ]
    docs = spark.createDataFrame([(i, t, 5, "kept out") for i, t in texts], "doc_id long, text string, length int, ids string")
    assert check(packing.pack_documents(docs, VOCABULARY).collect(), texts) == 0
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_packs_stored_documents(spark):
    docs = spark.read.parquet(f"{scale_dir('sf0.01')}/documents.parquet")
    rows = packing.pack_documents(docs.repartition(3), VOCABULARY).collect()
    assert check(rows, [(r.doc_id, r.text) for r in docs.collect()]) == 0
    digests = packing.document_packing(spark, scale_dir("sf0.01")).collect()
    assert len({(r.sequence_id, r.offset) for r in digests}) == len(digests)
    ids = {(r.doc_id, r.start, r.length): zlib.crc32(bytes(r.ids)) for r in rows}
    same = [r.ids_crc32 == ids[key] for r in digests if (key := (r.doc_id, r.start, r.length)) in ids]
    assert len(same) > len(digests) / 2 and all(same)


def test_repeat_counts_stay_within_the_histogram():
    ways = packing.fillings(64)
    assert (ways.sum(axis=0) == 64).all() and ways.shape[1] == len({tuple(w) for w in ways.T})
    lengths = np.random.default_rng(1).integers(1, 64, 3000)
    histogram = np.bincount(lengths, minlength=64)
    used, counts = packing.repeat_counts(histogram, ways)
    taken = sum(np.bincount(row, counts, 64) for row in used)[1:]
    assert (taken <= histogram[1:]).all()
    assert taken.sum() > 0.9 * len(lengths)


def test_most_documents_stay_whole():
    lengths = np.random.default_rng(2).integers(1, 2048, 5000)
    pieces = packing.pack_lengths(lengths, packing.fillings(2048))
    # Laid end to end and cut at every border, about half of them would be cut.
    assert (np.bincount(pieces["document"]) > 1).mean() < 0.15
