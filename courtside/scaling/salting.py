"""Salted many-to-one joins for skewed keys.

Each row gets one of 64 salts. The lookup row for a key is replicated only for the salts that key uses,
which are tracked in a bitmask, so a hot key is spread across partitions while a rare key adds no cost.
Adaptive query execution can split the resulting partitions further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

SALT, SALTS = "_salt", "_salts"
_N_SALTS = 64


def add_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    """Add a salt hashed from columns that vary within a key. It is deterministic, so task retries reproduce it."""
    return df.withColumn(SALT, pmod(xxhash64(*salt_by), lit(_N_SALTS)).cast("int"))


def collect_salts() -> Column:
    """Aggregate a group's salts into a bitmask."""
    return bit_or(expr(f"shiftleft(1L, {SALT})")).alias(SALTS)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Join rows salted by ``add_salt`` to a lookup table, with an optional join ``hint``.

    ``lookup_df`` must have one row per key and include the bitmask from ``collect_salts``.
    """
    used_salts = F.filter(
        sequence(lit(0), lit(_N_SALTS - 1)), lambda salt: getbit(SALTS, salt) == 1
    )
    replicated_df = lookup_df.withColumn(SALT, explode(used_salts)).drop(SALTS)
    return df.join(
        replicated_df.hint(hint) if hint else replicated_df, [*keys, SALT], how
    ).drop(SALT)


def find_duplicate_groups(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the rows whose key occurs more than once, with their group's ``n_rows`` and ``aggregates``.

    ``having`` filters the groups further. ``df`` is read twice, so it should be materialized.
    """
    df = add_salt(df, salt_by)
    agg_columns = [column.alias(name) for name, column in aggregates.items()]
    groups = df.groupBy(*keys).agg(
        count("*").alias("n_rows"), collect_salts(), *agg_columns
    )
    groups = groups.filter(col("n_rows") > 1)
    return join_salted(df, groups if having is None else groups.filter(having), keys)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Inner-join ``df`` to a lookup table with one row per key, salting the keys to handle skew."""
    df = add_salt(df, salt_by)
    return join_salted(
        df, lookup_df.join(df.groupBy(*keys).agg(collect_salts()), list(keys)), keys
    )
