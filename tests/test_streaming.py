"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from functools import partialmethod
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tagcrate.jobs import streams
from tagcrate.jobs.sql import load_statements
from tagcrate.schema import TABLE_SCHEMAS
from tagcrate.sources import tables
from tagcrate.sources.delimited import stream_scrape_lines
from tagcrate.sources.stored import StoredTable
from tagcrate.streaming.scanners import ScanSessions
from tagcrate.streaming.scrapes import ScrapeLoader
from tests.helpers import collect_multiset, make_change, collect_rows, run_sql
from tests.odd_tables import generate_edge_case_tables, write_file, write_tables

STREAMED_TABLES = {
    "stream_album_totals": "tag_changes",
    "stream_confirm_moves": "tag_changes",
    "stream_current_tags": "tag_changes",
    "stream_new_albums": "tag_changes",
    "stream_scan_sessions": "tag_changes",
    "stream_scrape_progress": "tag_reads",
    "stream_validate_changes": "tag_changes",
}


def add_stream_file(data_dir: str, table_name: str, rows: list[dict]) -> None:
    table_dir = Path(data_dir, f"{table_name}.parquet")
    staging_path = table_dir / ".arriving"
    write_file(staging_path, rows, TABLE_SCHEMAS[table_name])
    staging_path.rename(table_dir / f"arrival-{len(list(table_dir.iterdir()))}.parquet")


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_handles_out_of_order_data_and_mid_batch_failure(
    spark, monkeypatch, tmp_path, name, streamed
):
    inputs = generate_edge_case_tables(seed=1)
    rows = inputs.pop(streamed)
    data_dir = write_tables(tmp_path / "in", inputs, files=1)
    job = getattr(streams, name)
    output_dir = f"{tmp_path}/out"
    original_commit = StoredTable.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise InterruptedError("stopped after one commit")

    add_stream_file(data_dir, streamed, rows[0::3])
    job(spark, data_dir, output_dir)
    add_stream_file(data_dir, streamed, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "commit", commit_then_fail)
        job(spark, data_dir, output_dir)
    add_stream_file(data_dir, streamed, rows[2::3])

    assert collect_multiset(job(spark, data_dir, output_dir)) == collect_multiset(
        run_sql(load_statements()[name], data_dir)
    )


@pytest.mark.parametrize("name", ["stream_confirm_moves", "stream_validate_changes"])
def test_time_ordered_micro_batches_read_sufficient_history(
    spark, monkeypatch, tmp_path, name
):
    monkeypatch.setattr(tables, "BYTES_PER_BATCH", 1)
    changes = sorted(
        generate_edge_case_tables(seed=2)["tag_changes"],
        key=lambda row: row["scanned_at"],
    )
    data_dir = write_tables(tmp_path, {}, files=1)
    for start in range(0, len(changes), 140):
        add_stream_file(data_dir, "tag_changes", changes[start : start + 145])
    actual_df = getattr(streams, name)(spark, data_dir)
    assert collect_multiset(actual_df) == collect_multiset(
        run_sql(load_statements()[name], data_dir)
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_compaction_between_micro_batches_preserves_results(
    spark, monkeypatch, tmp_path, name
):
    monkeypatch.setattr(tables, "BYTES_PER_BATCH", 1)
    patched_init = partialmethod(StoredTable.__init__, compact_every=2)
    monkeypatch.setattr(StoredTable, "__init__", patched_init)
    data_dir = write_tables(tmp_path / "in", generate_edge_case_tables(seed=3), files=4)

    actual_df = getattr(streams, name)(spark, data_dir, f"{tmp_path}/out")
    assert collect_multiset(actual_df) == collect_multiset(
        run_sql(load_statements()[name], data_dir)
    )
    assert list(tmp_path.glob("out/*/v0000000003-snapshot-*"))


def test_late_change_merges_two_sessions_in_running_stream(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {"tag_changes": [make_change(1, 0), make_change(2, 3_000)]}
    )
    job = ScanSessions(spark, f"{tmp_path}/out")
    query = job.start(
        tables.stream_table(spark, data_dir, "tag_changes"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_rows(job.read().select("changes")) == [(1,), (1,)]
        add_stream_file(
            data_dir, "tag_changes", [make_change(3, 1_500), make_change(1, 0)]
        )
        query.processAllAvailable()
        assert collect_rows(job.read().select("changes")) == [(3,)]
    finally:
        query.stop()


def test_scrape_files_are_loaded_exactly_once_on_batch_replay(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def load_scrapes():
        loader = ScrapeLoader(spark, f"{tmp_path}/out")
        records_df = loader.catch_up(stream_scrape_lines(spark, str(input_dir)))
        return sorted(collect_rows(records_df.select("scrape_file", "album")))

    (input_dir / "first.tsv").write_text("A\nA\n")
    assert load_scrapes() == [("first.tsv", "A")] * 2
    for commit_file in (tmp_path / "out/checkpoint/commits").iterdir():
        commit_file.unlink()
    (input_dir / "second.tsv").write_text("B\n")
    assert load_scrapes() == [
        ("first.tsv", "A"),
        ("first.tsv", "A"),
        ("second.tsv", "B"),
    ]


def test_stream_raises_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.stream_current_tags(spark, str(tmp_path))


def test_loading_archived_scrapes_is_idempotent(spark, odd_dir, tmp_path):
    first_result = collect_multiset(
        streams.stream_load_scrapes(spark, odd_dir, str(tmp_path))
    )
    assert (
        collect_multiset(streams.stream_load_scrapes(spark, odd_dir, str(tmp_path)))
        == first_result
    )
