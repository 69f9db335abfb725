"""Bitmap aggregates that count distinct plays without a separate deduplication step.

Rows are also grouped by ``seq_block``, a block of 64 consecutive plays, and each play sets one bit in
a mask. Duplicates set the same bit, which allows partial aggregation before the shuffle and limits
streaming state to a few longs per block instead of an entry per play.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, expr, shiftright, when

from courtside.functions.measures import is_action
from courtside.vocabulary import MEASURES


def seq_block() -> Column:
    """Return the index of the 64-play block containing the play."""
    return shiftright("seq", 6).alias("seq_block")


def count_distinct_plays_if(condition: Column) -> Column:
    """Count distinct plays matching a condition. Each group must lie within one game and ``seq_block``."""
    bit = expr("shiftleft(1L, int(seq & 63))")
    return bit_count(bit_or(when(condition, bit).otherwise(0))).cast("long")


def tally(name: str) -> Column:
    """Sum a measure over distinct plays. Each group must lie within one game and ``seq_block``."""
    return sum(
        weight * count_distinct_plays_if(is_action(flag))
        for flag, weight in MEASURES[name].items()
    ).alias(name)
