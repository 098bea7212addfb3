"""Tests for validation rules and validation job output."""

import pytest

from tagcrate.jobs import quality
from tagcrate.operators import rule_tables
from tagcrate.schema import TABLE_SCHEMAS
from tagcrate.sources.tables import read_table
from tests.helpers import final_plan, make_flat_df, collect_rows, make_song, make_df


def test_validate_tags_scans_once_and_sorts_by_rule_and_filename(spark, sample_dir):
    violations_df = quality.validate_tags(spark, sample_dir)
    sort_keys = [row[:2] for row in collect_rows(violations_df)]
    assert sort_keys == sorted(sort_keys)
    assert final_plan(violations_df).count("FileScan") == 1
    assert "PushedFilters: [Or(" in final_plan(violations_df)


def test_check_rule_table_writes_all_violations_across_multiple_passes(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(rule_tables, "_RULES_PER_PASS", 2)
    rules = [
        {"rule_id": 1, "rule_kind": "range", "tag_name": "Length", "max_value": 999},
        {"rule_id": 2, "rule_kind": "not_null", "tag_name": "genre"},
        {
            "rule_id": 3,
            "rule_kind": "not_null",
            "tag_name": "title",
            "anti_conditional_on": "GENRE",
        },
        {"rule_id": 4, "rule_kind": "range", "tag_name": "title", "max_value": 1},
    ]
    songs_df = make_flat_df(
        make_song(genre=None, filename="a"), make_song(length=999, filename="b")
    )
    rules_df = make_df(rules, TABLE_SCHEMAS["check_rules"])
    report_df = rule_tables.check_rule_table(songs_df, rules_df, str(tmp_path))

    violations_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert sorted(collect_rows(violations_df)) == [
        (1, "a", "1000"),
        (2, "a", None),
        (3, "a", "Title"),
    ]
    assert sorted(collect_rows(report_df))[2:] == [
        (3, True, 1, "a"),
        (4, False, None, None),
    ]
