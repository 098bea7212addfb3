"""Example-based tests for the change log operators."""

from pyspark.sql.functions import unix_micros, unix_seconds

from tagcrate.operators.changes import tag_history
from tagcrate.operators.moves import follow_moves, match_removals
from tagcrate.operators.scan_sessions import merge_sessions, build_partial_sessions
from tests.helpers import make_change, make_changes_df, collect_rows
from tests.odd_tables import START


def seconds_since_start(col_name: str):
    return (unix_seconds(col_name) - int(START.timestamp())).alias(col_name)


def test_version_spans_noop_changes_and_ends_at_first_removal():
    history_df = tag_history(
        make_changes_df(
            make_change(1, 10, genre=None),
            make_change(2, 20, genre=None),
            make_change(3, 30, removed=True),
            make_change(4, 40, removed=True, title="ignored"),
            make_change(5, 50, genre=None),
            make_change(6, 50),
            make_change(6, 50),
        )
    )
    intervals_df = history_df.select(
        "change_id",
        "version",
        seconds_since_start("valid_from"),
        seconds_since_start("valid_to"),
    )
    assert sorted(collect_rows(intervals_df)) == [
        (1, 1, 10, 30),
        (5, 2, 50, 50),
        (6, 3, 50, None),
    ]


def test_move_chains_follow_merges_and_cycles_in_chronological_order():
    moves = [("b", "z"), ("a", "b"), ("x", "b"), ("b", "b"), ("b", "a")]
    rows = [
        make_change(n, 0, moved_from=old, filename=new)
        for n, (old, new) in enumerate(moves)
    ]
    assert sorted(collect_rows(follow_moves(make_changes_df(*rows)))) == [
        (0, "b", "z", 1),
        (1, "a", "a", 3),
        (2, "x", "a", 3),
        (3, "b", "a", 2),
        (4, "b", "a", 1),
    ]


def test_duplicate_change_ids_do_not_fan_out_move_chains():
    rows = [
        make_change(n, offset + 2 * n, moved_from=str(n), filename=str(n + 1))
        for n in range(40)
        for offset in (0, 1)
    ]
    assert sorted(collect_rows(follow_moves(make_changes_df(*rows)))) == [
        (n, str(n), "40", 40 - n) for n in range(40)
    ]


def test_removal_matches_moves_within_ten_minutes_inclusive():
    offsets = [-600.001, -600, 0, 600, 600.001]
    moves = [
        make_change(n, 1_000 + offset, moved_from="old")
        for n, offset in enumerate(offsets)
    ]
    removals = [make_change(n, 1_000, filename="old", removed=True) for n in (21, 20)]
    changes_df = make_changes_df(*moves, *removals).withColumn(
        "scanned_us", unix_micros("scanned_at")
    )
    matched_df = match_removals(
        changes_df.where("NOT removed"), changes_df.where("removed")
    )
    actual = dict(collect_rows(matched_df.select("change_id", "removal_id")))
    assert actual == {0: None, 1: 20, 2: 20, 3: 20, 4: None}


def test_session_ends_only_when_gap_exceeds_thirty_minutes():
    changes_df = make_changes_df(
        *(make_change(n, offset) for n, offset in enumerate([0, 1_800, 3_600, 5_401]))
    )
    sessions_df = merge_sessions(build_partial_sessions(changes_df))
    intervals_df = sessions_df.select(
        seconds_since_start("started_at"), seconds_since_start("ended_at"), "changes"
    )
    assert sorted(collect_rows(intervals_df)) == [(0, 3_600, 3), (5_401, 5_401, 1)]
