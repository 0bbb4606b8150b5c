"""Observation files and catalog drafts against DuckDB SQL, plus hand-made edge cases."""

from __future__ import annotations

import pytest
from hostsift.plans import intake_sql as s
from hostsift.sources import catalog as cat
from hostsift.sources import observations as obs
from tests.conftest import  spark_rows


def test_observation_rules(spark):
    rows = [
        (1, 1, "a.com\t3\t1"),
        (1, 2, "b.com\t 4 \t1\r"),  # CR makes the flag not '1'
        (1, 3, "c.com\t5"),  # two fields: dropped
        (1, 4, ""),
        (2, 1, "d.com\tx7\t1"),  # non-integer id rejects file 2
        (2, 2, "e.com\t8\t1"),
    ]
    files = spark.createDataFrame(rows, "file_id bigint, line_no int, line string")
    got = spark_rows(obs.import_observations(files))
    assert got == [(1, 1, "a.com", 3, True), (1, 2, "b.com", 4, False)]
    errs = {r.file_id: r for r in obs.observation_file_errors(files).collect()}
    assert (errs[1].lines, errs[1].dropped, errs[1].rejected, errs[1].bad_flags) == (4, 2, False, 1)
    assert errs[2].rejected


def test_catalog_validation_cases(spark):
    drafts = [
        (1, '[{"name": "a", "url": "u"}, {"name": "b", "url": "v", "nsfw": true, "preserve": 1}]'),
        (2, '{"name": "a", "url": "u"}'),
        (3, '[{"name": "a"}]'),
        (4, '[{"name": "a", "url": "u", "nsfw": "yes"}]'),
        (5, '[{"name": "a", "url": "u", "nsfw": null}]'),
        (6, "[]"),
        (7, ""),
        (8, '[{"name": "a", "url": '),
        (9, '["just text"]'),
        (10, '[{"name": 5, "url": "u", "preserve": true, "extra": {"k": 1}}]'),
        (11, '[{"name": "old", "url": "u", "name": "new"}]'),
    ]
    df = spark.createDataFrame(drafts, "draft_id bigint, body string")
    checked = cat.validate_catalog_texts(df)
    valid = {r.draft_id: (r.is_valid, r.entry_count) for r in checked.collect()}
    assert valid == {
        1: (True, 2), 2: (False, None), 3: (False, None), 4: (False, None), 5: (False, None),
        6: (True, 0), 7: (False, None), 8: (False, None), 9: (False, None), 10: (True, 1),
        11: (True, 1),
    }
    entries = spark_rows(cat.catalog_entries(checked))
    assert entries == [
        (1, 0, "a", "u", False, False),
        (1, 1, "b", "v", True, False),
        (10, 0, "5", "u", False, True),
        (11, 0, "new", "u", False, False),
    ]


def test_catalog_file_keeps_the_last_entry_of_a_name(spark, tmp_path):
    path = tmp_path / "catalog.json"
    path.write_text('[{"name": "a", "url": "u"}, {"name": "b", "url": "v"}, {"name": "a", "url": "w", "nsfw": true}]')
    assert spark_rows(cat.read_catalog_file(spark, str(path))) == [
        (1, "b", "v", False, False, True),
        (2, "a", "w", True, False, False),
    ]
