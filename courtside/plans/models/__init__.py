"""Model queries: ratings, forecasts, playing styles and identity resolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtside.models import assist_network, elo, forecasts, identities, ratings, styles
from courtside.operators import names
from courtside.sources.tables import read_table, read_tables

# Forecast models are trained on games before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2023, 1, 1)


def team_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all teams on a common scale by scoring margin and strength of schedule."""
    return ratings.team_power_ratings(*read_tables(spark, data_dir, "plays", "games"))


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's effect on the scoring margin, controlling for teammates and opponents."""
    return ratings.adjusted_plus_minus(*read_tables(spark, data_dir, "plays", "games"))


def team_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' Elo ratings before and after every game."""
    return elo.team_elo(*read_tables(spark, data_dir, "plays", "games"))


def assist_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each team's playmakers by their centrality in its assist network."""
    return assist_network.assist_network_rank(read_table(spark, data_dir, "plays"))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each player-season by playing style."""
    return styles.similar_players(read_table(spark, data_dir, "plays"))


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all player-seasons into four playing styles."""
    return styles.player_archetypes(read_table(spark, data_dir, "plays"))


def win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the home team's win probability after each scoring play."""
    return forecasts.win_probability(
        *read_tables(spark, data_dir, "plays", "games"), HOLDOUT_START_DATE
    )


def game_winner_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the home team's pre-game win probability."""
    return forecasts.game_winner_forecast(
        *read_tables(spark, data_dir, "plays", "games"), HOLDOUT_START_DATE
    )


def player_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's points in a game from earlier games."""
    return forecasts.player_points_forecast(
        *read_tables(spark, data_dir, "plays", "games"), HOLDOUT_START_DATE
    )


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split a player's statistics within a team, and map them to a canonical name."""
    return names.player_name_variants(read_table(spark, data_dir, "plays"))


def player_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one ID per person across teams and name variants, distinguishing transfers from same-name players."""
    return identities.player_identities(
        *read_tables(spark, data_dir, "plays", "box_rows", "games")
    )


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's career totals across all teams, seasons and name variants."""
    return identities.player_careers(
        read_table(spark, data_dir, "plays"),
        player_identity_resolution(spark, data_dir),
    )
