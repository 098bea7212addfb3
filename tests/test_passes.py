"""Tests for the number of input table scans in multi-output and multi-stage jobs."""

import pytest

from tagcrate.commands import Request, run_on_dataframe
from tagcrate.jobs.catalog import JOBS
from tagcrate.sources.tables import read_table
from tests.helpers import count_scans


@pytest.fixture(autouse=True)
def whole_paths_in_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("build_star_schema", "flat_tags", 2),
        ("denormalize_star", "flat_tags", 2),
        ("export_nested_json", "flat_tags", 1),
        ("json_schema_report", "json_lines", 1),
        ("load_json_flat", "json_lines", 1),
        # One scan each for genre baselines and folder modes, two for frequent titles,
        # and one to compute all signals.
        ("score_suspect_tags", "flat_tags", 5),
        ("stream_album_totals", "flat_tags", 1),
        ("stream_new_albums", "flat_tags", 1),
    ],
)
def test_job_scans_input_table_expected_number_of_times(
    spark, sample_dir, name, table, scans
):
    assert (
        count_scans(f"{table}.parquet", lambda: JOBS[name](spark, sample_dir).toArrow())
        == scans
    )


def test_stats_commands_share_one_aggregation(spark, sample_dir):
    flat_df = read_table(spark, sample_dir, "flat_tags")
    request = Request("csv", commands=["stats", "show", "extended-stats"])
    # The second scan fetches the first songs ordered by title.
    assert (
        count_scans("flat_tags.parquet", lambda: run_on_dataframe(flat_df, request))
        == 2
    )
