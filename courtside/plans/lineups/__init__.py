"""Lineup queries: on-court stints, player combinations and their scoring impact."""

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import lineups, on_court
from courtside.operators.lineup_repair import repair_lineups
from courtside.sources.tables import read_table, read_tables


def on_court_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous on-court stint with its points scored and conceded."""
    return on_court.on_court_stints(read_table(spark, data_dir, "plays"))


def on_court_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each scoring play to every player on court at the time."""
    return on_court.on_court_attribution(read_table(spark, data_dir, "plays"))


def lineup_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each game into segments with unchanged lineups."""
    return lineups.lineup_segments(*read_tables(spark, data_dir, "plays", "games"))


def lineup_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playing time, points and net rating per five-player lineup and season."""
    return lineups.lineup_season_stats(*read_tables(spark, data_dir, "plays", "games"))


def teammate_pair_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shared playing time and plus-minus per teammate pair and season."""
    return lineups.teammate_pair_margins(
        *read_tables(spark, data_dir, "plays", "games")
    )


def player_on_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare team performance with each player on and off the court."""
    return lineups.player_on_off(*read_tables(spark, data_dir, "plays", "games"))


def lineup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play log with missing starters and substitutions inferred, so each team has five players on court."""
    return repair_lineups(*read_tables(spark, data_dir, "plays", "games"))
