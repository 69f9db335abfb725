"""Game-level queries: scores, runs, possessions and key plays."""

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import possessions as ball
from courtside.operators import scores, situations
from courtside.sources.tables import read_table, read_tables


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final score, winner and overtime flag of every game."""
    return scores.game_results(*read_tables(spark, data_dir, "plays", "games"))


def running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score after every scoring play."""
    return scores.running_score(*read_tables(spark, data_dir, "plays", "games"))


def game_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead changes, ties, largest leads and the winner's comeback for each game."""
    return scores.game_flow(*read_tables(spark, data_dir, "plays", "games"))


def scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run of at least eight unanswered points."""
    return scores.scoring_runs(read_table(spark, data_dir, "plays"))


def possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every possession with its points and how it started and ended."""
    return ball.possessions(read_table(spark, data_dir, "plays"))


def second_chance_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return second-chance points and points off turnovers per game and team."""
    return ball.second_chance_points(read_table(spark, data_dir, "plays"))


def assist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate assists by season, team, passer and scorer."""
    return situations.assist_pairs(read_table(spark, data_dir, "plays"))


def foul_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each foul-out and the number of plays the player made afterwards."""
    return situations.foul_outs(read_table(spark, data_dir, "plays"))


def clutch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player season totals for the last five minutes of close games."""
    return situations.clutch_stats(read_table(spark, data_dir, "plays"))
