"""Team and player box scores."""

from pyspark.sql import DataFrame, SparkSession
from courtside.operators import on_court, summaries
from courtside.sources.tables import read_table, read_tables
from courtside.storage import new_folder_path


def team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's box score per period and in total, numbered in report order."""
    return summaries.team_summary(read_table(spark, data_dir, "plays"))


def player_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's box score per period and in total, with playing time and plus-minus."""
    return summaries.player_summary(read_table(spark, data_dir, "plays"))


def player_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box score for each requested player and game-time range."""
    return summaries.player_range_summary(
        *read_tables(spark, data_dir, "plays", "range_requests")
    )


def plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points scored minus points conceded while each player was on court."""
    return on_court.plus_minus(read_table(spark, data_dir, "plays"))


def measure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the 17 measures at six grains, from player-period to all-time team totals."""
    return summaries.measure_rollup(read_table(spark, data_dir, "plays"))
