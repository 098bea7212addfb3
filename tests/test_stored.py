"""Tests for stored table commits, compaction, failure recovery and idempotent updates."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tagcrate.jobs import changes as jobs
from tagcrate.operators import upkeep
from tagcrate.operators.changes import apply_changes, latest_changes
from tagcrate.operators.upkeep import StoredCollection, StoredExport
from tagcrate.plans.groups import latest_per_key
from tagcrate.sources.documents import read_export_lines
from tagcrate.sources.stored import StoredTable, aggregating_merge, list_commits
from tagcrate.sources.tables import read_table
from tests.helpers import (
    collect_multiset,
    make_change,
    make_changes_df,
    count_scans,
    data_files,
    make_flat_df,
    generate_songs,
    measure_io_bytes,
    collect_rows,
    max_scanned_rows,
    make_song,
    make_df,
    read_output_lines,
)

KEY_VALUE_SCHEMA = "key int, value string, time int"


def make_key_value_table(spark, folder, **options) -> StoredTable:
    """Return a table that keeps the latest value per key and treats a null value as a delete."""
    merge = aggregating_merge(lambda df: latest_per_key(df, ["key"], ["time"]).dropna())
    return StoredTable(spark, str(folder), KEY_VALUE_SCHEMA, merge, **options)


def make_key_value_df(values: dict, time: int):
    return make_df(
        [(key, value, time) for key, value in values.items()], KEY_VALUE_SCHEMA
    )


def collect_pairs(df) -> list[tuple]:
    return sorted(collect_rows(df.drop("time")))


def collect_export_lines(export: StoredExport) -> list[str]:
    return sorted(
        line for folder in export.folders() for line in read_output_lines(folder)
    )


def test_single_key_lookup_reads_only_matching_bucket(spark, configure, tmp_path):
    configure({"parquet.page.row.count.limit": 100})
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key="key")
    table.create(
        spark.range(100_000).selectExpr("int(id) AS key", "'old' AS value", "0 AS time")
    )
    table.commit(make_key_value_df({7: "new", 8: "new"}, 1))
    matched_df = table.read_matching(make_key_value_df({7: None}, 2))
    assert collect_pairs(matched_df) == [(7, "new"), (7, "old")]
    assert max_scanned_rows(matched_df) < 500


def test_bucket_pruning_is_skipped_for_large_key_sets(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key="key")
    table.create(make_key_value_df({7: "wanted", -7: "other", None: "no key"}, 0))
    keys_df = spark.range(5_000).selectExpr("int(id) AS key")
    assert measure_io_bytes(lambda: table.read_matching(keys_df, key_count=5_000)) == 0
    assert collect_pairs(table.read_matching(keys_df, key_count=5_000)) == [
        (7, "wanted")
    ]


def test_upserts_and_deletes_are_consistent_across_compactions(spark, tmp_path):
    table, expected = make_key_value_table(spark, tmp_path, compact_every=3), {}
    for version in range(8):
        previous_state = dict(expected)
        update = {
            version % 4: f"v{version}",
            (version + 2) % 4: None,
            10 + version: "new",
        }
        assert table.commit(make_key_value_df(update, version), version)
        expected = {key: value for key, value in (expected | update).items() if value}
        assert collect_pairs(table.read()) == sorted(expected.items())
        assert collect_pairs(table.read(before=version)) == sorted(
            previous_state.items()
        )
    assert [commit.version for commit in list_commits(spark, str(tmp_path))] == [
        3,
        4,
        5,
        6,
        7,
    ]


def test_compaction_preserves_files_from_previous_runs(spark, tmp_path):
    make_key_value_table(spark, tmp_path).create(make_key_value_df({1: "first"}, 0))
    original_files = data_files(tmp_path)
    reopened_table = make_key_value_table(spark, tmp_path, compact_every=1)
    for time, value in enumerate("abc", start=1):
        reopened_table.commit(make_key_value_df({1: value}, time))
    assert all(path.exists() for path in original_files)


def test_version_is_committed_only_once(spark, tmp_path):
    table = make_key_value_table(spark, tmp_path)
    assert table.commit(make_key_value_df({1: "first"}, 1), 1)
    assert not table.commit(make_key_value_df({1: "again"}, 2), 1)
    assert collect_pairs(table.read()) == [(1, "first")]


def test_rejects_table_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="file pattern"):
        make_key_value_table(spark, tmp_path / "Live [1999]").create(
            make_key_value_df({1: "lost"}, 0)
        )


def test_failed_and_incomplete_commits_leave_table_unchanged(spark, tmp_path):
    table = make_key_value_table(spark, tmp_path)
    table.create(make_key_value_df({1: "old"}, 0))
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "if(id < 7, 'new', raise_error('lost')) AS value", "1 AS time"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.commit(failing_df)
    table.commit(make_key_value_df({1: "unfinished"}, 2))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_pairs(table.read()) == [(1, "old")]

    table.commit(make_key_value_df({2: "new"}, 3))
    assert collect_pairs(table.read()) == [(1, "old"), (2, "new")]


def test_stale_changes_do_not_overwrite_updates_or_restore_deleted_rows(
    spark, tmp_path
):
    collection = StoredCollection(spark, str(tmp_path))
    collection.create(
        make_flat_df(
            *(make_song(filename=name) for name in ["gone", "edited", "same", "same"])
        )
    )
    collection.merge(
        make_changes_df(
            make_change(1, 9, filename="gone", removed=True),
            make_change(2, 9, filename="edited"),
        )
    )
    collection.merge(
        make_changes_df(
            make_change(3, 1, filename="gone"), make_change(4, 1, filename="edited")
        )
    )
    files = sorted(collect_rows(collection.read().select("filename", "change_id")))
    assert files == [("edited", 2), ("same", None), ("same", None)]


@pytest.mark.parametrize(
    "job", [jobs.merge_tag_changes, jobs.upsert_id_tables, jobs.refresh_nested_export]
)
def test_update_jobs_are_idempotent(spark, odd_dir, tmp_path, job):
    first_result = collect_multiset(job(spark, odd_dir, str(tmp_path)))
    assert collect_multiset(job(spark, odd_dir, str(tmp_path))) == first_result


def test_incremental_export_refresh_matches_full_rebuild(spark, odd_dir, tmp_path):
    songs_df, changes_df = (
        read_table(spark, odd_dir, name) for name in ("flat_tags", "tag_changes")
    )
    refreshed, rebuilt = (
        StoredExport(spark, f"{tmp_path}/{name}") for name in ("old", "new")
    )
    refreshed.create(songs_df)
    refreshed.refresh(changes_df)
    rebuilt.create(apply_changes(songs_df, latest_changes(changes_df)))
    assert collect_export_lines(refreshed) == collect_export_lines(rebuilt)


def test_read_export_lines_parses_edge_case_artist_names(spark, tmp_path):
    names = [
        None,
        "",
        "null",
        "albums",
        '"albums":[',
        'x","albums":[{',
        "\\",
        "a\nb",
        "🎵",
    ]
    export = StoredExport(spark, str(tmp_path))
    export.create(make_flat_df(*(make_song(artist=name) for name in names)))
    lines_df = read_export_lines(spark, *export.folders())
    assert collect_multiset(lines_df.select("artist")) == {(name,): 1 for name in names}


def test_refresh_does_not_read_or_write_unaffected_buckets(spark, tmp_path):
    export = StoredExport(spark, str(tmp_path))
    export.create(
        make_flat_df(
            *(make_song(artist=f"artist {n}", filename=str(n)) for n in range(100))
        )
    )
    original_folders = export.folders()
    unaffected_folders = [
        folder
        for folder in original_folders
        if '"artist 7"' not in "".join(read_output_lines(folder))
    ]
    # Corrupt the unaffected buckets so that any attempt to read them fails.
    for path in (path for folder in unaffected_folders for path in data_files(folder)):
        path.write_text("unreadable")

    export.refresh(
        make_changes_df(make_change(1, 0, filename="7", artist="artist 7", title="New"))
    )
    (rewritten_folder,) = set(export.folders()) - set(unaffected_folders)
    assert rewritten_folder not in original_folders
    assert sum('"New"' in line for line in read_output_lines(rewritten_folder)) == 1


def test_deleting_last_document_empties_bucket(spark, tmp_path):
    export = StoredExport(spark, str(tmp_path))
    export.create(make_flat_df(make_song()))
    export.refresh(make_changes_df(make_change(1, 0, removed=True)))
    assert export.read().collect() == []


def test_refresh_applies_inserts_and_deletes_and_preserves_other_documents(
    spark, tmp_path
):
    export = StoredExport(spark, str(tmp_path))
    export.create(
        make_flat_df(
            make_song(artist="Stays", filename="a"),
            make_song(artist="Leaves", filename="b"),
        )
    )
    before = {json.loads(line)["artist"]: line for line in collect_export_lines(export)}
    export.refresh(make_changes_df(make_change(1, 0, filename="b", artist="Arrives")))
    after = {json.loads(line)["artist"]: line for line in collect_export_lines(export)}

    assert sorted(collect_rows(export.affected_artists())) == [
        ("Arrives",),
        ("Leaves",),
    ]
    assert sorted(after) == ["Arrives", "Stays"]
    assert after["Stays"] == before["Stays"]


def test_export_create_and_refresh_have_bounded_io_amplification(spark, tmp_path):
    songs_df = generate_songs(20_000)
    changes_df = make_changes_df(
        *(make_change(n, 0, artist=f"Artist {n}", filename=str(n)) for n in range(100))
    )
    export = StoredExport(spark, str(tmp_path))
    create_io_bytes = measure_io_bytes(lambda: export.create(songs_df))
    refresh_io_bytes = measure_io_bytes(lambda: export.refresh(changes_df))
    export_size = sum(map(len, collect_export_lines(export)))
    # The I/O budget covers the documents plus two compressed shuffles of their songs.
    assert export_size < create_io_bytes < 2.5 * export_size
    assert export_size < refresh_io_bytes < 2 * export_size


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_refresh_scans_export_only_twice(spark, configure, tmp_path, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    export = StoredExport(spark, str(tmp_path))
    export.create(
        make_flat_df(
            make_song(),
            make_song(album="Other", filename="a"),
            make_song(artist="B", filename="b"),
        )
    )
    changes_df = make_changes_df(make_change(1, 0, title="New"))
    assert count_scans("/bucket=", lambda: export.refresh(changes_df)) == 2


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_refresh_preserves_null_keys_and_duplicate_rows(
    spark, configure, tmp_path, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    null_row = dict.fromkeys(make_song())
    rows = [
        null_row | {"artist": artist, "year": year, "filename": f"{artist} {year} {n}"}
        for artist in (None, "")
        for year in (None, 2000)
        for n in range(2)
    ]
    songs_df = make_flat_df(*rows * 2, null_row)
    changes = [
        make_change(1, 0, **rows[0] | {"title": ""}),
        make_change(2, 0, **rows[4], removed=True),
    ]
    refreshed, rebuilt = (
        StoredExport(spark, f"{tmp_path}/{name}") for name in ("old", "new")
    )
    refreshed.create(songs_df)
    refreshed.refresh(make_changes_df(*changes * 2))
    rebuilt.create(apply_changes(songs_df, make_changes_df(*changes)))
    assert collect_export_lines(refreshed) == collect_export_lines(rebuilt)
    assert collect_multiset(refreshed.affected_artists()) == {(None,): 1, ("",): 1}


@pytest.mark.parametrize(
    "log", [[], [make_change(1, 0, filename="unknown", removed=True)]]
)
def test_noop_refresh_does_not_rewrite_files(spark, tmp_path, log):
    export = StoredExport(spark, str(tmp_path))
    export.create(make_flat_df(make_song()))
    original_files = data_files(tmp_path)
    export.refresh(make_changes_df(*log))
    assert data_files(tmp_path) == original_files


def test_refresh_handles_json_delimiters_in_tag_values(spark, tmp_path):
    # These tag values mimic the structure of the enclosing JSON document.
    names = [
        None,
        "",
        "]},{",
        ']},{"album":',
        ',{"year":',
        '"songs":[',
        '"albums":[',
        "\\",
        "🎵",
    ]
    keys = [
        (artist, album, year)
        for artist in names
        for album in names
        for year in (None, 2000)
    ]
    rows = [
        make_song(artist=artist, album=album, year=year, title=album, filename=str(n))
        for n, (artist, album, year) in enumerate(keys * 2)
    ]
    changes_df = make_changes_df(
        *(make_change(n, 0, **row | {"track": 2}) for n, row in enumerate(rows[::5]))
    )
    refreshed, rebuilt = (
        StoredExport(spark, f"{tmp_path}/{name}") for name in ("old", "new")
    )
    refreshed.create(make_flat_df(*rows))
    refreshed.refresh(changes_df)
    rebuilt.create(apply_changes(make_flat_df(*rows), latest_changes(changes_df)))
    assert collect_export_lines(refreshed) == collect_export_lines(rebuilt)


def test_refresh_handles_file_hash_collisions(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        upkeep, "_file_hash", lambda: lit(0).cast("bigint").alias("file")
    )
    export = StoredExport(spark, str(tmp_path))
    export.create(
        make_flat_df(
            make_song(artist="Stays", filename="a"),
            make_song(artist="Leaves", filename="b"),
        )
    )
    (unaffected_line,) = (
        line for line in collect_export_lines(export) if "Stays" in line
    )
    export.refresh(make_changes_df(make_change(1, 0, filename="b", removed=True)))
    assert collect_rows(export.affected_artists()) == [("Leaves",)]
    assert collect_export_lines(export) == [unaffected_line]


def test_refresh_recovers_export_interrupted_before_index_creation(
    spark, monkeypatch, tmp_path
):
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "create", lambda *_: None)
        StoredExport(spark, str(tmp_path)).create(
            make_flat_df(make_song(artist="First"))
        )
    export = StoredExport(spark, str(tmp_path))
    for n, artist in enumerate(["Second", "Third"]):
        export.refresh(make_changes_df(make_change(n, n, artist=artist)))
        assert collect_rows(export.read().select("artist")) == [(artist,)]
    assert sorted(collect_rows(export.affected_artists())) == [
        ("First",),
        ("Second",),
        ("Third",),
    ]
