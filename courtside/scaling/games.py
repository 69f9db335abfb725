"""Per-game processing in a single shuffle, with a fallback for games too large for one task."""

import functools
import math
from collections.abc import Callable
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, floor, lag

from courtside.functions.keys import GAME_BLOCK_COLUMN, game_block
from courtside.scaling.running import PART_COLUMN
from courtside.scaling.sizes import repartition_by_row_count, split_by_group_size
from courtside.settings import MAX_GROUP_ROWS
from courtside.storage import materialize

# Keep parts well below the row limit so tasks stay balanced even when several parts share a partition.
_PARTS_PER_LIMIT = 16


def split_oversized_games(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into normal-sized games and oversized games, such as those inflated by duplicates or a faulty feed."""
    return split_by_group_size(df, ["game_key"])


def all_games_fit(df: DataFrame) -> bool:
    """Return whether every game is within the row limit.

    The result also applies to any derived table with at most one row per row of ``df``.
    """
    return split_oversized_games(df)[1] is None


def apply_per_game(
    df: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    assign_part: Callable[[int], Column],
    ranges_of: str | None = None,
) -> DataFrame:
    """Apply an operator that processes games independently, splitting oversized games into parts.

    Normal-sized games are partitioned by game with ``repartition_by_row_count``. ``assign_part`` takes the
    number of distinct rows per part and returns an expression for each row's part, which must follow row order.
    """
    normal_df, oversized_df = split_by_group_size(
        df, ["game_key"], partitioned=True, ranges_of=ranges_of
    )
    if oversized_df is None:
        return operator(normal_df)
    parts_df = oversized_df.withColumn(
        PART_COLUMN,
        assign_part(math.ceil(MAX_GROUP_ROWS.of(df.sparkSession) / _PARTS_PER_LIMIT)),
    )
    return operator(normal_df).unionByName(operator(parts_df).drop(PART_COLUMN))


def per_game(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator with ``apply_per_game``. Its first argument must be a log ordered by ``seq``.

    A job with several such steps can call ``all_games_fit`` once and pass the result to each as ``games_fit``.
    An operator that only compares duplicates of the same play can use ``in_blocks=True``: each task receives
    consecutive plays with their ``GAME_BLOCK_COLUMN``, so the result can be written by game without another shuffle.
    """

    @functools.wraps(operator)
    def wrapper(
        log: DataFrame,
        *args,
        games_fit: bool = False,
        in_blocks: bool = False,
        **kwargs
    ) -> DataFrame:
        def apply_operator(df: DataFrame) -> DataFrame:
            return operator(
                df.withColumn(GAME_BLOCK_COLUMN, game_block()) if in_blocks else df,
                *args,
                **kwargs
            )

        range_column = "seq" if in_blocks else None
        if games_fit:
            return apply_operator(
                repartition_by_row_count(log, ["game_key"], log.count(), range_column)
            )
        return apply_per_game(
            log,
            apply_operator,
            lambda part_size: floor(col("seq") / part_size),
            range_column,
        )

    return wrapper


def deduplicate_log(log: DataFrame, *position: str) -> DataFrame:
    """Deduplicate rows by game and the ``position`` columns (``seq`` by default).

    For use inside a per-game operator. Normal-sized games are shuffled by game, and downstream windows and
    aggregates reuse that partitioning. Oversized games are deduplicated before they are repartitioned.
    """
    position = position or ("seq",)
    if PART_COLUMN in log.columns:
        return materialize(log.dropDuplicates(["game_key", *position])).repartition(
            "game_key", PART_COLUMN
        )
    # When the block column is present, sort in storage order so the write does not need another sort.
    partition_keys = (
        [GAME_BLOCK_COLUMN, "game_key", *position]
        if GAME_BLOCK_COLUMN in log.columns
        else ["game_key"]
    )
    window = Window.partitionBy(*partition_keys).orderBy(*position)
    is_duplicate = functools.reduce(
        and_, [lag(name).over(window).eqNullSafe(col(name)) for name in position]
    )
    return (
        log.withColumn("_is_copy", is_duplicate)
        .filter(~col("_is_copy"))
        .drop("_is_copy")
    )


@per_game
def distinct_plays(log: DataFrame) -> DataFrame:
    """Deduplicate a log to one row per game and ``seq``."""
    return deduplicate_log(log)
