"""Tests for the cleanup pipeline: its four outputs and the number of input rows it reads."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from tagcrate.jobs.quality import plan_tag_edits
from tagcrate.operators import cleanup
from tagcrate.operators.aliases import spelling_variants
from tagcrate.operators.repair import fill_from_album
from tagcrate.plans.staging import checkpoint
from tagcrate.session import HOT_GROUP_ROWS
from tagcrate.sources.tables import read_table
from tests.helpers import (
    collect_multiset,
    make_flat_df,
    generate_songs,
    count_input_rows,
    collect_rows,
    make_song,
)

SKEW_SETTINGS = {HOT_GROUP_ROWS: 3, "spark.sql.autoBroadcastJoinThreshold": -1}
parametrize_plans = pytest.mark.parametrize(
    "settings", [{}, SKEW_SETTINGS], ids=["whole", "split"]
)


def test_cleanup_input_scans_are_bounded(spark, tmp_path):
    songs_df = generate_songs(4_000).withColumn(
        "genre", when(col("track") > 1, col("genre"))
    )
    songs_df.write.parquet(f"{tmp_path}/flat_tags.parquet")
    assert (
        count_input_rows(
            lambda: plan_tag_edits(spark, str(tmp_path), f"{tmp_path}/out")
        )
        < 9 * 4_000
    )
    assert spark.read.parquet(f"{tmp_path}/out/edits").count() == 200


@parametrize_plans
def test_exact_duplicates_and_null_filenames_are_not_conflicts(configure, settings):
    configure(settings)
    null_row = dict.fromkeys(make_song())
    consistent_rows = [
        make_song(),
        null_row,
        null_row | {"filename": "bare"},
        make_song(filename=None),
    ]
    conflicting_rows = [
        null_row | {"filename": "", tag: "x"} for tag in ("album", "artist")
    ]
    marked_df = cleanup.mark_conflicts(
        make_flat_df(*(consistent_rows + conflicting_rows) * 2)
    )
    assert collect_multiset(
        marked_df.where("is_conflict").drop("is_conflict")
    ) == collect_multiset(make_flat_df(*conflicting_rows))
    assert collect_multiset(
        marked_df.where("NOT is_conflict").drop("is_conflict")
    ) == collect_multiset(make_flat_df(*consistent_rows))


def test_row_with_null_filename_is_repaired_but_produces_no_edit():
    songs_df = make_flat_df(
        make_song(),
        make_song(filename=None, genre=None),
        make_song(filename="", genre=None),
    )
    repaired_df = cleanup.repair_all(songs_df)
    assert collect_rows(repaired_df.select("genre")) == [("Rock",)] * 3
    assert collect_rows(cleanup.tag_edits(repaired_df)) == [("", "genre", None, "Rock")]


@pytest.mark.parametrize(
    "name", ["filename", "'/disk/song.mp3'"], ids=["folder", "file"]
)
def test_skewed_folder_or_filename_is_spread_across_partitions(configure, name):
    configure(
        {HOT_GROUP_ROWS: 500, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    configure({"spark.sql.files.minPartitionNum": 8})
    marked_df = cleanup.mark_conflicts(
        generate_songs(4_000).withColumn("filename", expr(name))
    )
    partition_sizes = collect_multiset(marked_df.select(spark_partition_id())).values()
    assert sum(partition_sizes) == 4_000
    assert max(partition_sizes) < 1_500
