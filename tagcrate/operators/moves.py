"""Resolve file moves in the change log to their final filenames and tell moves from copies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    inline,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)

from tagcrate.functions.values import round_down
from tagcrate.operators.changes import CHANGE_ORDER
from tagcrate.plans.graphs import traverse_to_roots
from tagcrate.plans.windows import ordered_groups, running_min

# Maximum scan time gap between a move and the removal of its source: ten minutes in microseconds.
MOVE_TOLERANCE_US = 600_000_000


def is_relocation() -> Column:
    """Return whether the change records a file being moved or copied to its filename."""
    return ~col("removed") & col("moved_from").isNotNull()


def follow_moves(changes: DataFrame) -> DataFrame:
    """Follow each move through later moves and return the final filename and number of `hops`."""
    moves = changes.where(is_relocation()).select(
        *CHANGE_ORDER, "moved_from", "filename"
    )
    edges = _with_successor(moves).select(
        col("change_id").alias("node"),
        col("successor.change_id").alias("next"),
        _move_segment(col("moved_from"), col("filename"), lit(1).cast("bigint")).alias(
            "value"
        ),
    )
    chains = traverse_to_roots(edges.dropDuplicates(["node"]), _merge_segments)
    return chains.reached.select(col("node").alias("change_id"), "value.*")


def _with_successor(moves: DataFrame) -> DataFrame:
    """Add `successor`, the first later move whose source is this move's destination.

    Each move is exploded into an arrival event at its destination and a departure event at its
    source. With a filename's events sorted newest first, an arrival's `successor` is the running
    minimum of the departures.
    """
    endpoints = posexplode(array("filename", "moved_from")).alias(
        "is_departure", "name"
    )
    events_desc = ordered_groups(
        moves.select("*", endpoints),
        keys=["name"],
        order=[-unix_micros("scanned_at"), bitwise_not("change_id"), "is_departure"],
        copies_matter=False,
    )
    departure = when(col("is_departure") == 1, struct(*CHANGE_ORDER))
    return (
        events_desc.add(successor=running_min(departure))
        .rows()
        .where("is_departure = 0")
    )


def _move_segment(source: Column, dest: Column, hops: Column) -> Column:
    """Build a struct summarizing consecutive moves: source, final destination and hop count."""
    return struct(
        source.alias("moved_from"), dest.alias("final_filename"), hops.alias("hops")
    )


def _merge_segments(near: Column, far: Column) -> Column:
    return _move_segment(
        near["moved_from"], far["final_filename"], near["hops"] + far["hops"]
    )


def match_removals(moves: DataFrame, removals: DataFrame) -> DataFrame:
    """Return distinct moves, each with the lowest `removal_id` of its source within the tolerance.

    A range join would be quadratic for a hot filename. Instead, time is split into buckets as wide
    as a move's full tolerance interval, so each interval covers a suffix of one bucket and a prefix
    of the next. A forward running minimum over each bucket handles the prefixes, and a backward one
    the suffixes. Both inputs must have a `scanned_us` timestamp in microseconds.
    """
    scanned_us = col("scanned_us")
    bounds = _bidirectional_rows(
        scanned_us + MOVE_TOLERANCE_US, scanned_us - MOVE_TOLERANCE_US
    )
    move_events = moves.select("*", lit(1).alias("is_move"), bounds)
    removal_events = removals.select(
        "change_id",
        col("filename").alias("moved_from"),
        lit(0).alias("is_move"),
        _bidirectional_rows(scanned_us, scanned_us),
    )
    ordered_events = ordered_groups(
        move_events.unionByName(removal_events, allowMissingColumns=True),
        keys=["moved_from", "block", "direction"],
        order=["time", "is_move", "change_id"],
        copies_matter=False,
    )
    removal_id = when(col("is_move") == 0, col("change_id"))
    matches = (
        ordered_events.add(removal_id=running_min(removal_id))
        .rows()
        .where("is_move = 1")
    )
    return matches.groupBy(*moves.columns).agg(F.min("removal_id").alias("removal_id"))


def _bidirectional_rows(forward_us: Column, backward_us: Column) -> Column:
    """Generate two rows of `block`, `direction` and `time`, negating time in the backward row."""

    def build_row(time_us: Column, direction: int) -> Column:
        return struct(
            round_down(time_us, 2 * MOVE_TOLERANCE_US).alias("block"),
            lit(direction).alias("direction"),
            (time_us * direction).alias("time"),
        )

    return inline(array(build_row(forward_us, 1), build_row(backward_us, -1)))
