"""The whole pipeline over the stored documents, and its last stage on clashing columns."""

from __future__ import annotations

import corpus_pipeline
from hostsift.llm import near_duplicates
from hostsift.llm.text import read_table
from tests.conftest import scale_dir


def test_stages_take_effect(spark):
    folder = scale_dir("sf0.01")
    docs, seen = read_table(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns + ["copies"] * (name == "source_mix")
        assert kept.select(*docs.columns).exceptAll(docs).isEmpty()
        seen.append(kept.count())
        docs = kept
    assert docs.filter("copies < 1").isEmpty()
    assert read_table(spark, folder, "documents").count() > seen[0] > seen[1] > seen[2] >= seen[3] > 0
    left = near_duplicates.group_near_duplicates(docs)
    assert left.filter("not kept").isEmpty()
    assert sorted(corpus_pipeline.run(spark, folder).select("doc_id", "copies").collect()) == sorted(docs.select("doc_id", "copies").collect())


def test_odd_rows_and_clashing_columns(spark):
    folder = scale_dir("sf0.001")
    rows = [(1, "one two three", "a", "s1", "c1", "t"), (2, None, "a", "s2", "c2", "t"), (3, "", None, "s3", "c3", "t"), (4, "four five " * 50, None, "s4", "c4", "t")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string, size string, copies string, target string")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).isEmpty()
        kept = stage(spark, docs, folder)
        assert sorted(kept.columns) == sorted(docs.columns)
        by_id = {r.doc_id: r for r in kept.collect()}
        assert by_id.keys() == ({1, 4} if name == "source_mix" else {1, 2, 3, 4})
        assert all((r.size, r.target) == (f"s{i}", "t") for i, r in by_id.items())
