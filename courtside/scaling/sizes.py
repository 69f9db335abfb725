"""Size checks that decide whether to broadcast a table or to split a group, and how many tasks to use."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, when

from courtside.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, ROWS_PER_TASK
from courtside.storage import materialize


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether a narrow table is within the broadcast row limit."""
    limit = MAX_BROADCAST_ROWS.of(keys.sparkSession)
    return keys.limit(limit + 1).count() <= limit


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a narrow table and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    return broadcast(keys) if is_broadcastable(keys) else keys.hint("merge")


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int, ranges_of: str | None = None
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``n_rows`` to keep task size bounded.

    Adaptive query execution sizes tasks by compressed bytes. Logs compress so well that such a task would
    hold millions of rows in each of its sorts. With ``ranges_of``, rows are range-partitioned, so a task
    gets adjacent keys and a group may be split between two values of that column.
    """
    spark = rows.sparkSession
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK.of(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return (
        rows.repartitionByRange(n_partitions, *keys, ranges_of)
        if ranges_of
        else rows.repartition(n_partitions, *keys)
    )


def split_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    max_rows: int | None = None,
    partitioned: bool = False,
    ranges_of: str | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in groups of up to ``max_rows``, and the rows in larger groups (None if there are none).

    ``max_rows`` defaults to what fits in one task. The count reads only the key columns and is partially
    aggregated before its shuffle. If ``partitioned``, the same count is reused to repartition the small
    groups with ``repartition_by_row_count``.
    """
    group_sizes = rows.groupBy(*keys).count()
    group_size = col("count")
    is_large = group_size > (max_rows or MAX_GROUP_ROWS.of(rows.sparkSession))
    n_large_groups, n_small_rows = group_sizes.agg(
        count_if(is_large), F.sum(when(~is_large, group_size))
    ).first()
    small_df, large_df = rows, None
    if n_large_groups:
        large_keys = broadcast_if_small(
            materialize(group_sizes.filter(is_large).drop("count"))
        )
        small_df, large_df = (
            rows.join(large_keys, list(keys), how) for how in ("left_anti", "left_semi")
        )
    # Spark loses the range ordering after a union with the large groups, so these tasks sort each row twice.
    n_rows_to_sort = (n_small_rows or 0) * (2 if ranges_of and n_large_groups else 1)
    return (
        repartition_by_row_count(small_df, keys, n_rows_to_sort, ranges_of)
        if partitioned
        else small_df
    ), large_df
