"""The input tables, stored as ``<data_dir>/<name>.parquet`` and read with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from courtside.session import SMALL_SPLIT_SETTINGS, apply_default_settings
from courtside.storage import is_input_smaller_than
from courtside.vocabulary import LOG_HEADERS

PLAY_CONTENT_COLUMNS = ("period", "clock", "team", "player", "action", "sub", "other")


def _string_fields_ddl(names) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "seasons": "season_key string, n_games int, base_url string",
    "game_pages": "page_id long, game_key string, tab string, period string, fetched_at timestamp, html string",
    "games": "game_key string, home_team string, away_team string, date_text string",
    "commentary_cells": (
        "game_key string, period string, cell_pos int, home_text string, clock string, away_text string, "
        "fetched_at timestamp"
    ),
    "plays": f"game_key string, seq long, {_string_fields_ddl(PLAY_CONTENT_COLUMNS)}, logged_at timestamp",
    "recrawled_plays": f"crawl_id long, game_key string, seq long, {_string_fields_ddl(PLAY_CONTENT_COLUMNS)}, crawled_at timestamp",
    "sheet_rows": f"game_key string, seq long, {_string_fields_ddl(LOG_HEADERS)}",
    "box_rows": (
        "game_key string, side string, kind string, row_pos int, headers array<struct<top: string, sub: string>>, "
        "cells array<string>, fetched_at timestamp"
    ),
    "range_requests": (
        "request_id long, game_key string, player string, start_q string, start_t string, end_q string, end_t string"
    ),
}

# Spark's minimum file split size under the default configuration.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from a file or a folder of files.

    Any ``SMALL_SPLIT_SETTINGS`` not already set on the session are applied and stay in effect afterwards.
    """
    apply_default_settings(spark, SMALL_SPLIT_SETTINGS)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 2**36
) -> DataFrame:
    """Stream a table's files, including those added later. Uses the same split settings as ``read_table``."""
    apply_default_settings(spark, SMALL_SPLIT_SETTINGS)
    # A file stream needs a folder or a glob pattern; a glob also works when the table is a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(pattern)
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give each core a split. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if is_input_smaller_than(df, parallelism, parallelism * _MIN_SPLIT_BYTES)
        else df
    )
