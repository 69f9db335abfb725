"""Column expressions for per-play measures.

A log has one of two schemas: plays have an ``action`` column, while analysis sheets have one column
per measure. ``measure`` and ``is_countable`` support both, so every report accepts either, and play
rows stay narrow through shuffles and sorts.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, shiftright, struct, when

from courtside.vocabulary import (
    ACTION_WORDS,
    FLAGS,
    MEASURES,
    SUB_IN,
    SUB_OUT,
    SUBSTITUTION,
)

# Bits per measure: enough for any single action's value, while fitting all 17 measures in one long.
_PACKED_BITS = 3
_PACKED_MAX = 2**_PACKED_BITS - 1


def is_action(*flags: str) -> Column:
    """Check whether the play's action matches any of the given flags; null if the action is null."""
    return col("action").isin([ACTION_WORDS[flag] for flag in flags])


def unknown_action() -> Column:
    """Return the play's action if it is not in the vocabulary, otherwise null."""
    return when(~is_action(*FLAGS) & (col("action") != SUBSTITUTION), col("action"))


def is_substitution() -> Column:
    """Check whether the play substitutes a player in or out. Never null."""
    return col("sub").eqNullSafe(SUB_IN) | col("sub").eqNullSafe(SUB_OUT)


def goes_on_court() -> Column:
    """Return true for an IN substitution, false for an OUT and null for any other play."""
    return when(is_substitution(), col("sub") == SUB_IN)


def one_if(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def action_measure(name: str) -> Column:
    """Derive a measure's value from the play's action."""
    cases = " ".join(
        f"WHEN '{ACTION_WORDS[flag]}' THEN {weight}"
        for flag, weight in MEASURES[name].items()
    )
    return expr(f"CASE action {cases} ELSE 0 END")


def points() -> Column:
    """Return the points scored by the play's action."""
    return action_measure("points")


def has_measures(log: DataFrame) -> bool:
    """Check whether a log has every measure column, which identifies it as an analysis sheet."""
    return MEASURES.keys() <= set(log.columns)


def measure(log: DataFrame, name: str) -> Column:
    """Return a measure's per-row value for either plays or an analysis sheet."""
    return col(name) if has_measures(log) else action_measure(name)


def measure_sums(
    log: DataFrame, names: Iterable[str] = tuple(MEASURES)
) -> list[Column]:
    """Build a sum aggregate for each named measure."""
    return [F.sum(measure(log, name)).alias(name) for name in names]


def pack_measures(log: DataFrame, names: Sequence[str]) -> DataFrame:
    """Bit-pack the named measures into a ``packed`` column to use in their place in shuffles and sorts.

    If any value in a sheet row does not fit, they are all stored in ``unpacked``, which is otherwise null.
    """
    if not names:
        return log
    shifts = {name: _PACKED_BITS * index for index, name in enumerate(names)}
    if has_measures(log):
        bits_in_use = expr(" | ".join(names))
        packed = expr(
            " | ".join(
                f"shiftleft(bigint({name}), {shift})" for name, shift in shifts.items()
            )
        )
        log = log.withColumn(
            "packed", when(shiftright(bits_in_use, _PACKED_BITS) == 0, packed)
        )
        return log.withColumn("unpacked", when(isnull("packed"), struct(*names)))
    packed_by_flag = {
        flag: sum(
            MEASURES[name].get(flag, 0) << shift for name, shift in shifts.items()
        )
        for flag in FLAGS
    }
    cases = " ".join(
        f"WHEN '{ACTION_WORDS[flag]}' THEN {value}L"
        for flag, value in packed_by_flag.items()
    )
    return log.withColumn("packed", expr(f"CASE action {cases} ELSE 0L END"))


def packed_sums(log: DataFrame, names: Sequence[str]) -> list[Column]:
    """Build the ``measure_sums`` aggregates for a log packed by ``pack_measures`` with the same names."""

    def unpack_measure(index: int, name: str) -> Column:
        bit_field = shiftright("packed", _PACKED_BITS * index).bitwiseAND(_PACKED_MAX)
        return (
            coalesce(bit_field, col("unpacked")[name])
            if has_measures(log)
            else bit_field
        )

    return [
        F.sum(unpack_measure(index, name)).alias(name)
        for index, name in enumerate(names)
    ]


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, keeping its name."""
    return [F.sum(name).alias(name) for name in names]


def is_countable(log: DataFrame) -> Column:
    """Check whether the row is included in reports, which exclude notices and "other" fouls."""
    if has_measures(log):
        return col("other").isNull() & (col("other_foul") == 0)
    return col("other").isNull() & ~col("action").eqNullSafe(ACTION_WORDS["other_foul"])
