"""Running aggregates over ordered groups of any size.

A window sends a whole group to one task. To avoid that, a group may be split into consecutive parts,
numbered in ``PART_COLUMN``. Each part is then its own window partition, and one summary row per part
carries values over to later parts, giving the same result. Without that column,
``with_running_aggregates`` uses a plain window and reuses the input's existing partitioning.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from courtside.functions.text import ColumnOrName, to_column
from courtside.storage import materialize

PART_COLUMN = "_part"

_BEFORE = -1
_THROUGH = Window.currentRow
_WHOLE = Window.unboundedFollowing


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate function ``fold`` applied to ``value`` over a frame starting at the group's first row.

    ``reach`` is the frame's upper bound, relative to the current row. ``merge`` combines the aggregate
    over the row's own part with the aggregate carried over from other parts.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    reach: int

    def within_part(self, window: WindowSpec) -> Column:
        return self.fold(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, self.reach)
        )

    def part_summary(self, sort_key: Column, backwards: bool) -> Column:
        if self.fold is not _last_non_null:
            return self.fold(self.value)
        return (min_by if backwards else max_by)(
            self.value, when(self.value.isNotNull(), sort_key)
        )

    def across_parts(self, summary: Column, window: WindowSpec) -> Column:
        frame_end = _WHOLE if self.reach == _WHOLE else _BEFORE
        return self.fold(summary).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum of a non-null value, including the current row."""
    return RunningAggregate(
        to_column(value),
        F.sum,
        lambda local, carry: local + coalesce(carry, lit(0)),
        _THROUGH,
    )


def running_count() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over the whole group."""
    return RunningAggregate(
        to_column(value), F.sum, lambda local, carry: coalesce(carry, local), _WHOLE
    )


def preceding_max(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum value before the current row."""
    return RunningAggregate(to_column(value), F.max, greatest, _BEFORE)


def previous_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(to_column(value), _last_non_null, coalesce, _BEFORE)


def forward_fill(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(to_column(value), _last_non_null, coalesce, _THROUGH)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str] = ("seq",),
    *,
    backwards: bool = False,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each ``group_by`` group, sorted by ``order_by``, which must have no ties."""
    direction = desc if backwards else asc
    part_keys = (
        [*group_by, PART_COLUMN] if PART_COLUMN in df.columns else list(group_by)
    )
    part_window = Window.partitionBy(*part_keys).orderBy(*map(direction, order_by))
    local_columns = {
        name: agg.within_part(part_window) for name, agg in aggregates.items()
    }
    if PART_COLUMN not in df.columns:
        return df.withColumns(local_columns)

    group_window = Window.partitionBy(*group_by).orderBy(direction(PART_COLUMN))
    carry_columns = [
        agg.across_parts(col(name), group_window).alias(name)
        for name, agg in aggregates.items()
    ]
    # Materialize the carry-over values so they are computed once and Spark picks the join strategy from their actual size.
    carry_df = materialize(
        df.groupBy(*part_keys)
        .agg(
            *[
                agg.part_summary(struct(*order_by), backwards).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        .select(
            struct(*part_keys).alias("_part_key"),
            struct(*carry_columns).alias("_carried"),
            count("*").over(Window.partitionBy(*group_by)).alias("_parts"),
        )
        .filter(col("_parts") > 1)
    )
    return (
        df.withColumns(local_columns)
        .join(carry_df, struct(*part_keys) == col("_part_key"), "left")
        .withColumns(
            {
                name: agg.merge(col(name), col("_carried")[name])
                for name, agg in aggregates.items()
            }
        )
        .drop(*carry_df.columns)
    )


def partition_by_range(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into evenly sized parts for ``with_running_aggregates``, regardless of group skew.

    Only groups that cross a range boundary need carry-over values. The rows are materialized because
    the boundaries are sampled and must not change between reads.
    """
    return materialize(
        materialize(df)
        .repartitionByRange(*group_by, *order_by)
        .withColumn(PART_COLUMN, spark_partition_id())
    )
