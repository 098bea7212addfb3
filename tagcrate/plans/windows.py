"""Skew-tolerant ordered window functions.

A standard window processes each group in one task. Here, hot groups are range-partitioned into
slices. Each slice is windowed independently and then combined with a carry-over value from the
other slices, computed from one summary row per slice. All other groups use a standard window.

    by_time = ordered_groups(plays, keys=["song"], order=["second", "play_id"])
    by_time.add(cumulative_ms=running_sum("ms"), prev_second=lag_value("second")).rows()
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tagcrate.functions.values import add_known, array_literal
from tagcrate.plans.groups import hot_group_predicate
from tagcrate.plans.staging import materialize_with_metrics
from tagcrate.session import hot_group_rows

_SLICE = "_slice"
_MAX_SLICES = 8_192
_MIN_SLICES = 4
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so it can be computed per slice.

    `within_slice` evaluates the function over one slice. `summary` aggregates a slice, given the
    sort key of its rows. `across_slices` computes each slice's carry-over value from the group's
    slice summaries, and `combine` merges that value with a row's within-slice result.
    """

    within_slice: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Compute the sum of non-null values up to and including the current row."""
    return _running_aggregate(value, F.sum, add_known)


def running_min(value: Column | str) -> SlicedWindowFunction:
    """Compute the minimum non-null value up to and including the current row."""
    return _running_aggregate(value, F.min, least)


def running_max(value: Column | str) -> SlicedWindowFunction:
    """Compute the maximum non-null value up to and including the current row."""
    return _running_aggregate(value, F.max, greatest)


def lag_value(value: Column | str) -> SlicedWindowFunction:
    """Get the previous row's value, or null for a group's first row. `value` must be non-null."""
    return _offset_value(value, lag, max_by)


def lead_value(value: Column | str) -> SlicedWindowFunction:
    """Get the next row's value, or null for a group's last row. `value` must be non-null."""
    return _offset_value(value, lead, min_by)


def _running_aggregate(
    value: Column | str, agg_fn: Callable, combine_fn: Callable
) -> SlicedWindowFunction:
    def aggregate_up_to(
        frame_end: int, column: Column | str, window: WindowSpec
    ) -> Column:
        return agg_fn(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return SlicedWindowFunction(
        within_slice=lambda window: aggregate_up_to(0, value, window),
        summary=lambda _: agg_fn(value),
        across_slices=lambda summary, window: aggregate_up_to(-1, summary, window),
        combine=combine_fn,
    )


def _offset_value(
    value: Column | str, offset_fn: Callable, boundary_fn: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within_slice=lambda window: offset_fn(value).over(window),
        summary=lambda sort_key: boundary_fn(value, sort_key),
        across_slices=lambda summary, window: offset_fn(summary).over(window),
        combine=coalesce,
    )


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Ordered rows split into regular groups (`whole`) and hot groups (`sliced`), if any.

    Any chain of `add` and `where` calls shuffles the regular groups only once.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    whole: DataFrame
    sliced: DataFrame | None = None

    def add(self, **window_fns: SlicedWindowFunction) -> Self:
        """Add one column for each named window function."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        columns = {name: fn.within_slice(window) for name, fn in window_fns.items()}
        sliced_df = None if self.sliced is None else self._add_to_slices(window_fns)
        return replace(self, whole=self.whole.withColumns(columns), sliced=sliced_df)

    def where(self, condition: Column) -> Self:
        """Filter the rows. Window functions added later see only the matching rows."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced_df)

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.union(self.sliced.drop(_SLICE))
        )

    def _add_to_slices(
        self, window_fns: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        columns = {
            name: fn.combine(fn.within_slice(window), col("_carried")[name])
            for name, fn in window_fns.items()
        }
        joined_df = self.sliced.join(
            self._carried(window_fns), [*self.keys, _SLICE], "left"
        )
        return joined_df.withColumns(columns).select(*self.sliced.columns, *window_fns)

    def _carried(self, window_fns: Mapping[str, SlicedWindowFunction]) -> DataFrame:
        """Compute each slice's carry-over values from the other slices in its group."""
        sort_key = _sort_key(self.order)
        summaries_df = self.sliced.groupBy(*self.keys, _SLICE).agg(
            *(fn.summary(sort_key).alias(name) for name, fn in window_fns.items())
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_columns = (
            fn.across_slices(col(name), window).alias(name)
            for name, fn in window_fns.items()
        )
        return summaries_df.select(
            *self.keys, _SLICE, struct(*carry_columns).alias("_carried")
        )


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    copies_matter: bool = True,
) -> OrderedGroups:
    """Group by the non-null columns `keys` and sort by the non-null integer expressions `order`.

    Rows that tie on `order` share a slice, so duplicates cannot be spread across slices. Hot
    groups are therefore deduplicated when `copies_matter` is false.
    """
    is_hot = hot_group_predicate(df, keys)
    if is_hot is None:
        return OrderedGroups(keys, order, df)

    hot_df = df.where(is_hot)
    staged_df, metrics = materialize_with_metrics(
        hot_df if copies_matter else hot_df.distinct(), row_count=count("*")
    )
    bounds = _sample_range_bounds(
        staged_df.select(_sort_key(order)), metrics["row_count"]
    )
    sliced_df = staged_df.withColumn(_SLICE, _slice_index(_sort_key(order), bounds))
    return OrderedGroups(keys, order, df.where(~is_hot), sliced_df)


def _sort_key(order: Sequence[Column | str]) -> Column:
    """Combine the ordering expressions into a single comparable sort key."""
    return array(*order).cast("array<bigint>")


def _sample_range_bounds(sort_keys_df: DataFrame, row_count: int) -> list[list[int]]:
    """Return range bounds that split the rows roughly evenly. They affect balance, not results.

    As in Spark's range partitioning, the bounds come from a sample of limited size.
    """
    target_slices = math.ceil(
        _MIN_SLICES * row_count / hot_group_rows(sort_keys_df.sparkSession)
    )
    num_slices = min(target_slices, _MAX_SLICES)
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
    sample = sorted(
        sort_key for (sort_key,) in sort_keys_df.sample(fraction, seed=0).collect()
    )
    return sample[:: max(1, len(sample) // num_slices)]


def _slice_index(sort_key: Column, bounds: list[list[int]]) -> Column:
    """Count the range bounds less than or equal to `sort_key` using binary search."""
    bounds_array = array_literal(bounds, "array<array<bigint>>")
    strides = [1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(bounds_array, index + stride - 1) <= sort_key
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)
