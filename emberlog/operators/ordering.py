"""Running aggregates over ordered groups of any size.

A window partitioned by key sends a whole key to one task, which fails when a single device or log
partition holds a third of the data. To handle this skew, large groups are split into contiguous
slices. One window runs within each slice, and a second, over one summary row per slice, computes the
carry-over from the preceding or following slices. The result equals that of the plain window.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from emberlog.functions import ColumnOrName, as_column, zero_if_null
from emberlog.plans.skew import group_hash, sample_hot_groups, numeric_sort_key

SLICE_COLUMN = "_slice_no"
_OFFSET_SLICE_BITS = 15
# Boundaries are sent to every task as literals, so they are downsampled evenly above this limit.
_MAX_SLICE_BOUNDARIES = 8191


@dataclass(frozen=True)
class Ordering:
    """Grouping keys and sort order, with one slice per group. Subclasses split groups further.

    The `keys` and `order` columns must be non-null; the order of ties on `order` is undefined.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def is_cut(self) -> Column:
        """Return whether a row's group is split into multiple slices."""
        return lit(False)

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, which is non-decreasing in each group's sort order."""
        return rows.withColumn(SLICE_COLUMN, lit(0))

    def for_join(self, per_slice_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with one row per slice, if the slice count is bounded."""
        return broadcast(per_slice_df)


class _OffsetOrdering(Ordering):
    def is_cut(self) -> Column:
        return lit(True)

    def with_slice(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            SLICE_COLUMN, shiftright("log_offset", _OFFSET_SLICE_BITS)
        )

    def for_join(self, per_slice_df: DataFrame) -> DataFrame:
        # Don't broadcast: the slice count grows with the log. The join reuses the window's shuffle.
        return per_slice_df


@dataclass(frozen=True)
class _SampledOrdering(Ordering):
    """`cuts` holds the sorted slice boundaries, each a `group_hash` followed by a `numeric_sort_key`."""

    cuts: list[list[int]]

    def is_cut(self) -> Column:
        return group_hash(self.keys).isin({boundary[0] for boundary in self.cuts})

    def with_slice(self, rows: DataFrame) -> DataFrame:
        position = concat(
            array(group_hash(self.keys)), numeric_sort_key(rows, self.order)
        )
        rows = rows.withColumns(
            {"_position": when(self.is_cut(), position), SLICE_COLUMN: lit(0)}
        )
        # Binary search for the number of boundaries below each row, resolving one bit per step.
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = json.dumps(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            midpoint = get(
                from_json(lit(midpoints), "array<array<bigint>>"), SLICE_COLUMN
            )
            is_above = when(midpoint < col("_position"), 1).otherwise(0)
            rows = rows.withColumn(SLICE_COLUMN, 2 * col(SLICE_COLUMN) + is_above)
        return rows.drop("_position")


def offset_order(*keys: str) -> Ordering:
    """Return an ordering by log offset, in slices of 32,768 consecutive offsets."""
    return _OffsetOrdering(keys, ["log_offset"])


def sampled_order(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Ordering:
    """Return an ordering that splits hot groups into similarly sized slices at sampled boundaries."""
    hot_groups = sample_hot_groups(rows, keys, order)
    boundaries = sorted(
        [group, *sort_key]
        for group, samples in hot_groups.items()
        for sort_key in samples
    )
    if not boundaries:
        return Ordering(keys, order)
    return _SampledOrdering(
        keys, order, boundaries[:: math.ceil(len(boundaries) / _MAX_SLICE_BOUNDARIES)]
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding rows, or the following rows if `ahead` is set.

    `fold` aggregates over a window, `summarise` aggregates a whole slice given its rows' positions,
    and `combine` merges the within-slice result with the slice's carry-over, which may be null.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool


def highest(value: ColumnOrName, *, ahead: bool = False) -> RunningAggregate:
    """Build a running maximum, which is null if there are no values."""
    return RunningAggregate(
        as_column(value), F.max, lambda values, _: F.max(values), greatest, ahead
    )


def total(value: ColumnOrName, *, ahead: bool = False) -> RunningAggregate:
    """Build a running sum, which is 0 if there are no values."""

    def add(within_slice: Column, carryover: Column) -> Column:
        return zero_if_null(within_slice) + zero_if_null(carryover)

    return RunningAggregate(
        as_column(value), F.sum, lambda values, _: F.sum(values), add, ahead
    )


def nearest(value: ColumnOrName, *, ahead: bool = False) -> RunningAggregate:
    """Build an aggregate that returns the nearest non-null value, or null if there is none."""

    def last_non_null(values: Column) -> Column:
        return last(values, ignorenulls=True)

    def summarise_slice(values: Column, position: Column) -> Column:
        return (min_by if ahead else max_by)(values, when(values.isNotNull(), position))

    return RunningAggregate(
        as_column(value), last_non_null, summarise_slice, coalesce, ahead
    )


def with_running_aggregates(
    rows: DataFrame,
    ordering: Ordering,
    *,
    sort: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed within each group and excluding the current row.

    With `sort`, which is intended for a `sampled_order`, the window's shuffle is reused to sort the
    result globally by keys and order.
    """
    keys, order = ordering.keys, ordering.order
    slice_keys = [*keys, SLICE_COLUMN]
    within_slice = {}
    summaries = []
    carryovers = []
    combined = {}
    for name, agg in aggregates.items():
        within_slice[name] = _aggregate_over_window(agg, agg.value, slice_keys, order)
        summaries.append(agg.summarise(agg.value, struct(*order)).alias(name))
        carryovers.append(
            _aggregate_over_window(agg, col(name), keys, [SLICE_COLUMN]).alias(
                f"_inherited_{name}"
            )
        )
        combined[name] = agg.combine(col(name), col(f"_inherited_{name}"))

    # If no group is split, the optimizer prunes this empty relation, leaving a plain window.
    carryover_df = (
        ordering.with_slice(rows.filter(ordering.is_cut()))
        .groupBy(*slice_keys)
        .agg(*summaries)
        .select(*slice_keys, *carryovers)
    )
    sliced_df = ordering.with_slice(rows)
    result_df = (
        (sliced_df.repartitionByRange(*slice_keys) if sort else sliced_df)
        .withColumns(within_slice)
        .join(ordering.for_join(carryover_df), slice_keys, "left")
        .withColumns(combined)
    )
    if sort:
        result_df = result_df.sortWithinPartitions(*slice_keys, *order)
    return result_df.select(*rows.columns, *aggregates)


def _aggregate_over_window(
    agg: RunningAggregate, value: Column, keys: Sequence[str], order: Sequence[str]
) -> Column:
    direction = desc if agg.ahead else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return agg.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def with_row_number(
    rows: DataFrame,
    ordering: Ordering,
    name: str,
    *,
    start: int = 1,
    sort: bool = False,
) -> DataFrame:
    """Add a 64-bit row number within each group, beginning at `start`. See `with_running_aggregates`."""
    counted_df = with_running_aggregates(
        rows, ordering, sort=sort, **{name: total(lit(1))}
    )
    return counted_df.withColumn(name, col(name) + start)
