"""Derive each file's current state and history from the change log.

The log may contain late or duplicate events. Changes are applied in event-time order
(`CHANGE_ORDER`), never in arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, unix_micros

from tagcrate.plans.groups import latest_per_key
from tagcrate.plans.joins import salted_lookup_join
from tagcrate.plans.windows import lead_value, ordered_groups, lag_value, running_sum
from tagcrate.schema import FLAT_COLUMNS, TAG_COLUMNS

CHANGE_ORDER = ("scanned_at", "change_id")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per file: flat columns, `change_id`, `scanned_at` and `removed`."""
    states = changes.select(*FLAT_COLUMNS, "change_id", "scanned_at", "removed")
    return latest_per_key(states, ["filename"], CHANGE_ORDER)


def apply_changes(flat_df: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply upserts and deletes from `latest_changes`, replacing all rows of each changed file."""
    unchanged = salted_lookup_join(
        flat_df, latest.select("filename"), ["filename"], "left_anti"
    )
    return unchanged.unionByName(latest.where(~col("removed")).select(*FLAT_COLUMNS))


def tag_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each file's tags, with version numbers and validity periods.

    Only a change that alters the file's state opens or closes a period. This also drops duplicate
    events, since a redelivered change leaves the state as it was.
    """
    ordered_changes = ordered_groups(
        changes.select("change_id", "scanned_at", "removed", *FLAT_COLUMNS),
        keys=["filename"],
        order=[unix_micros("scanned_at"), "change_id"],
        copies_matter=False,
    )
    state = struct("removed", *TAG_COLUMNS)
    exists = ~col("removed")
    periods = (
        ordered_changes.add(before=lag_value(state))
        .where(~state.eqNullSafe(col("before")))
        .add(version=running_sum(exists.cast("int")), valid_to=lead_value("scanned_at"))
        .where(exists)
    )
    return periods.rows().select(
        "change_id",
        col("version").cast("int"),
        col("scanned_at").alias("valid_from"),
        "valid_to",
        *FLAT_COLUMNS,
    )
