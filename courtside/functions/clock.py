"""Column expressions for game periods, the countdown clock and durations."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    floor,
    lit,
    nullifzero,
    pmod,
    substring,
    when,
)

from courtside.functions.text import ColumnOrName, to_column, matches
from courtside.vocabulary import PERIODS


def parse_period_number(period: ColumnOrName = "period") -> Column:
    """Return 1 to 4 for the quarters, 5 for overtime and null otherwise."""
    return nullifzero(array_position(lit(list(PERIODS)), to_column(period))).cast("int")


def is_valid_clock(clock: ColumnOrName = "clock") -> Column:
    """Check whether a clock value matches ``MM:SS`` exactly."""
    return matches(clock, "[0-9]{2}:[0-9]{2}")


def clock_seconds(clock: ColumnOrName = "clock") -> Column:
    """Convert ``MM:SS`` to seconds, returning null for any other format."""
    minutes, seconds = (substring(clock, start, 2).try_cast("int") for start in (1, 4))
    return when(is_valid_clock(clock), minutes * 60 + seconds)


def format_duration(seconds: ColumnOrName) -> Column:
    """Format as floored minutes and remaining seconds, unpadded: 605 gives ``10:5`` and -30 gives ``-1:30``."""
    remainder = pmod(seconds, lit(60))
    return concat(
        floor(to_column(seconds) / 60).cast("string"),
        lit(":"),
        remainder.cast("string"),
    )


def within_game_time(
    start_period: Column, start_clock: Column, end_period: Column, end_clock: Column
) -> Column:
    """Check whether a play falls within an inclusive game time range.

    Periods and clocks are compared as strings, and the clock counts down. If the periods are reversed,
    only the start period from ``start_clock`` onward and the end period up to ``end_clock`` match.
    """
    period, clock = col("period"), col("clock")
    in_period_range = period.isin(start_period, end_period) | period.between(
        start_period, end_period
    )
    before_start = (period == start_period) & (clock > start_clock)
    after_end = (period == end_period) & (clock < end_clock)
    return in_period_range & ~before_start & ~after_end
