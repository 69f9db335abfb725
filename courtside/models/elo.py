"""Team Elo ratings, computed per season."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, signum
from pyspark.sql.types import StructType

from courtside.operators.history import CALENDAR_ORDER
from courtside.operators.scores import SIDES, unpivot_sides, game_results
from courtside.scaling.running import (
    partition_by_range,
    running_count,
    with_running_aggregates,
)
from courtside.settings import MAX_GROUP_ROWS
from courtside.storage import materialize, create_empty_df

START_RATING = 1500.0

_GAME_COLUMNS = ["game_key", "season_key", "home_team", "away_team", "game_no"]
_TEAM_RATING_SCHEMA = "season_key string, team string, game_no long, rating double"
_RATING_COLUMNS = [
    "home_before",
    "away_before",
    "home_expected",
    "home_after",
    "away_after",
]


def _replay_games(batch: pd.DataFrame, k_factor: float) -> pd.DataFrame:
    batch = batch.sort_values("game_no", ignore_index=True)
    ratings = {}
    rows = []
    for game in batch.itertuples():
        home_elo = ratings.get(game.home_team, game.home_start)
        away_elo = ratings.get(game.away_team, game.away_start)
        expected = 1 / (1 + 10 ** ((away_elo - home_elo) / 400))
        delta = k_factor * (game.home_score - expected)
        ratings[game.home_team], ratings[game.away_team] = (
            home_elo + delta,
            away_elo - delta,
        )
        rows.append((home_elo, away_elo, expected, home_elo + delta, away_elo - delta))
    return batch[_GAME_COLUMNS].join(pd.DataFrame(rows, columns=_RATING_COLUMNS))


def _rate_batch(
    batch: DataFrame, current_ratings: DataFrame, k_factor: float
) -> DataFrame:
    for side in SIDES:
        start_ratings = current_ratings.select("season_key", "team", "rating").toDF(
            "season_key", f"{side}_team", f"{side}_start"
        )
        batch = batch.join(
            start_ratings, ["season_key", f"{side}_team"], "left"
        ).fillna(START_RATING, [f"{side}_start"])
    schema = batch.select(
        *_GAME_COLUMNS, *[lit(0.0).alias(name) for name in _RATING_COLUMNS]
    ).schema
    return batch.groupBy("season_key").applyInPandas(
        lambda games: _replay_games(games, k_factor), schema
    )


def _get_latest_ratings(
    rated_games: DataFrame, current_ratings: DataFrame
) -> DataFrame:
    updates = unpivot_sides(rated_games, "after").select(
        "season_key", "team", "game_no", col("after_for").alias("rating")
    )
    by_team = current_ratings.unionByName(updates).groupBy("season_key", "team")
    return by_team.agg(
        F.max("game_no").alias("game_no"), max_by("rating", "game_no").alias("rating")
    )


def team_elo(plays: DataFrame, games: DataFrame, k_factor: float = 20) -> DataFrame:
    """Compute both teams' Elo ratings before and after every dated game. Ratings reset each season.

    Each game depends on earlier results, so seasons run in parallel and their games run sequentially. A season
    too large for one task is split into batches, each starting from the previous batch's materialized ratings.
    """
    home_score = ((signum(col("home_points") - col("away_points")) + 1) / 2).alias(
        "home_score"
    )
    results = partition_by_range(
        game_results(plays, games).dropna(subset="game_date"),
        ["season_key"],
        CALENDAR_ORDER,
    )
    numbered_games = with_running_aggregates(
        results, ["season_key"], CALENDAR_ORDER, game_no=running_count()
    )
    batch_no_col = floor(
        (col("game_no") - 1) / MAX_GROUP_ROWS.of(plays.sparkSession)
    ).alias("leg_no")
    schedule = materialize(
        numbered_games.select(*_GAME_COLUMNS, home_score, batch_no_col)
    )
    last_batch_no = schedule.agg(F.max("leg_no")).first()[0] or 0

    current_ratings = create_empty_df(
        plays.sparkSession, StructType.fromDDL(_TEAM_RATING_SCHEMA)
    )
    all_rated_games = None
    for batch_no in range(last_batch_no + 1):
        rated_games = _rate_batch(
            schedule.where(col("leg_no") == batch_no), current_ratings, k_factor
        )
        if batch_no < last_batch_no:
            rated_games = materialize(rated_games)
            current_ratings = materialize(
                _get_latest_ratings(rated_games, current_ratings)
            )
        all_rated_games = (
            rated_games
            if all_rated_games is None
            else all_rated_games.unionByName(rated_games)
        )
    return all_rated_games.drop("game_no")
