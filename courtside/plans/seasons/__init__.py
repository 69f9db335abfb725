"""Season and all-time statistics for players and teams."""

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import history, possessions, seasons, sketches
from courtside.sources.tables import read_table, read_tables


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's season totals, shooting statistics, playing time and plus-minus."""
    return seasons.player_season_stats(read_table(spark, data_dir, "plays"))


def team_season_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's pace, offensive and defensive ratings, and four factors."""
    return possessions.team_season_efficiency(
        *read_tables(spark, data_dir, "plays", "games")
    )


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league standings for every season."""
    return seasons.season_standings(*read_tables(spark, data_dir, "plays", "games"))


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten players in points, rebounds, assists, steals and blocks per game."""
    return seasons.season_leaders(read_table(spark, data_dir, "plays"))


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player's game log with rolling five-game form, career points and days of rest."""
    return history.player_rolling_form(*read_tables(spark, data_dir, "plays", "games"))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's winning and losing streaks."""
    return history.team_streaks(*read_tables(spark, data_dir, "plays", "games"))


def team_record_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top ten single-game performances in points, rebounds and assists."""
    return history.team_record_book(read_table(spark, data_dir, "plays"))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's all-time record against each opponent."""
    return history.head_to_head(*read_tables(spark, data_dir, "plays", "games"))


def approx_team_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of games, players and appearances, per team and overall."""
    return sketches.approx_team_distincts(read_table(spark, data_dir, "plays"))


def approx_scoring_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of players' single-game points, per team and overall."""
    return sketches.approx_scoring_quantiles(read_table(spark, data_dir, "plays"))
