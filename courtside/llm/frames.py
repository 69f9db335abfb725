"""DataFrame helpers for adding result columns and materializing intermediate results."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, struct, transform

from courtside.session import default_settings
from courtside.storage import Materializer, scratch

# Shuffle files are never reread once a step is materialized, so clean them up immediately to free disk space.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in shared scratch storage until the context exits."""
    with default_settings(spark, _STEP_SETTINGS), scratch(spark) as materialize_temp:
        yield materialize_temp


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced multiple times."""
    return transform(array(value), func)[0]


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id."""
    return docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = "_working"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_expr: Column, fields: Sequence[str]
) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    temp_col = unused_column_name(df)
    return (
        df.withColumn(temp_col, struct_expr)
        .withColumns({field: col(temp_col)[field] for field in fields})
        .drop(temp_col)
    )


def join_decisions(
    df: DataFrame,
    decisions_df: DataFrame,
    join_key: str,
    build_result: Callable[[Column], Column],
    fields: Sequence[str],
) -> DataFrame:
    """Left join ``decisions_df`` on ``join_key`` and add ``fields`` from the struct returned by ``build_result``.

    ``build_result`` receives the matching decision row as a struct, or null if there is no match.
    """
    temp_col = unused_column_name(df)
    joined_df = df.join(
        decisions_df.select(struct("*").alias(temp_col)),
        col(join_key) == col(temp_col)[join_key],
        "left",
    )
    return with_struct_fields(joined_df, build_result(col(temp_col)), fields).drop(
        temp_col
    )
