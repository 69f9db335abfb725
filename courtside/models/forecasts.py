"""Forecasting models trained on games before a cutoff date and applied to all games.

Rows on or after the cutoff are flagged ``held_out``. Features use no future data, which avoids leakage.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    sqrt,
    unix_date,
    zeroifnull,
)

from courtside.functions.clock import clock_seconds, parse_period_number
from courtside.operators.history import join_game_dates
from courtside.operators.scores import (
    SIDES,
    unpivot_sides,
    game_results,
    margin,
    running_score,
)
from courtside.operators.summaries import player_game_totals
from courtside.storage import materialize, stored
from courtside.vocabulary import QUARTER_SECONDS, QUARTERS

# Floating-point sums across partitions vary slightly between runs, so round coefficients for reproducibility.
_COEFFICIENT_DECIMALS = 6

# Lookback window: long enough to span a season, short enough to exclude most of the previous one.
_RECENT_DAYS = 200


def _fit_linear_predictor(
    estimator, train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a linear model weighted by ``weight`` and return its linear predictor, or 0 for empty input."""
    vector = array_to_vector(
        array(*[feature.cast("double") for feature in features])
    ).alias("features")
    with stored(
        train_df.select(vector, col(label_col).cast("double").alias("label"), "weight")
    ) as examples:
        if examples.isEmpty():
            return lit(0.0)
        model = estimator.setWeightCol("weight").fit(examples)
    intercept, *coefs = np.around(
        [model.intercept, *model.coefficients], _COEFFICIENT_DECIMALS
    ).tolist()
    return sum(
        (coef * feature for coef, feature in zip(coefs, features)), lit(intercept)
    )


def _fit_home_win_probability(
    train_df: DataFrame, features: Sequence[Column], penalty: float
) -> Column:
    log_odds = _fit_linear_predictor(
        LogisticRegression(family="binomial", regParam=penalty),
        train_df,
        features,
        "home_won",
    )
    return (1 / (1 + exp(-log_odds))).alias("p_home_win")


def _label_decided_games(
    plays: DataFrame, games: DataFrame, held_out_from: date
) -> DataFrame:
    decided_games = game_results(plays, games).dropna(subset=["game_date", "winner"])
    labels = {
        "home_won": col("winner") == col("home_team"),
        "held_out": col("game_date") >= held_out_from,
    }
    return materialize(decided_games.withColumns(labels))


def _compute_historical_means(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, Column],
    prior_games: float,
) -> DataFrame:
    """Compute ``career_`` and ``recent_`` means over earlier dates per key and ``game_date``, shrunk towards 0.

    Rows are pre-aggregated by date, so each window holds one row per day regardless of the number of games.
    """
    daily_totals = df.groupBy(*keys, "game_date").agg(
        count("*").alias("games"),
        *[F.sum(metric).alias(name) for name, metric in metrics.items()],
    )
    date_window = Window.partitionBy(*keys).orderBy(unix_date("game_date"))
    windows = {
        "career": date_window.rangeBetween(Window.unboundedPreceding, -1),
        "recent": date_window.rangeBetween(-_RECENT_DAYS, -1),
    }
    means = [
        zeroifnull(
            F.sum(name).over(window) / (F.sum("games").over(window) + prior_games)
        ).alias(f"{prefix}_{name}")
        for prefix, window in windows.items()
        for name in metrics
    ]
    return daily_totals.select(*keys, "game_date", *means)


def win_probability(
    plays: DataFrame, games: DataFrame, held_out_from: date
) -> DataFrame:
    """Predict the home win probability after each score, modelling the lead as a random walk with drift (Stern, 1994)."""
    period_seconds_left = least(
        coalesce(clock_seconds(), lit(QUARTER_SECONDS // 2)), lit(QUARTER_SECONDS)
    )
    seconds_left = period_seconds_left + QUARTER_SECONDS * greatest(
        len(QUARTERS) - parse_period_number(), lit(0)
    )
    outcomes = _label_decided_games(plays, games, held_out_from).select(
        "game_key", "home_won", "held_out"
    )
    scores = running_score(plays, games).select(
        "game_key", "seq", "home_lead", seconds_left.alias("seconds_left")
    )
    game_states = materialize(scores.join(outcomes, "game_key"))

    volatility = sqrt(col("seconds_left") + 10)
    features = [
        col("home_lead") / volatility,
        col("home_lead"),
        col("seconds_left") / volatility,
    ]
    train_groups = game_states.filter(~col("held_out")).groupBy(
        "home_lead", "seconds_left", "home_won"
    )
    p_home_win = _fit_home_win_probability(
        train_groups.agg(count("*").alias("weight")), features, penalty=0.001
    )
    return game_states.select(
        "game_key", "seq", "home_lead", "home_won", "held_out", p_home_win
    )


def game_winner_forecast(
    plays: DataFrame, games: DataFrame, held_out_from: date
) -> DataFrame:
    """Predict the pre-game home win probability from both teams' point margins on earlier dates."""
    matchups = _label_decided_games(plays, games, held_out_from)
    team_means = _compute_historical_means(
        unpivot_sides(matchups, "points"), ["team"], {"margin": margin()}, prior_games=6
    )
    margin_cols = ("career_margin", "recent_margin")
    for side in SIDES:
        side_means = team_means.select(
            "game_date",
            *[col(name).alias(f"{side}_{name}") for name in ("team", *margin_cols)],
        )
        matchups = matchups.join(side_means, ["game_date", f"{side}_team"])
    matchups = materialize(matchups)

    features = [col(f"home_{name}") - col(f"away_{name}") for name in margin_cols]
    train_df = matchups.filter(~col("held_out")).withColumn("weight", lit(1))
    p_home_win = _fit_home_win_probability(train_df, features, penalty=0.02)
    return matchups.select(
        "game_key",
        "game_date",
        "home_team",
        "away_team",
        "home_won",
        "held_out",
        p_home_win,
    )


def player_points_forecast(
    plays: DataFrame, games: DataFrame, held_out_from: date
) -> DataFrame:
    """Predict each player's points in a game from their points and field goal attempts on earlier dates."""
    player_keys = ["team", "player"]
    attempts = col("fg_made") + col("fg_missed")
    scoring = player_game_totals(plays).select(
        "game_key", *player_keys, "points", attempts.alias("attempts")
    )
    game_log = materialize(join_game_dates(scoring, games))
    # The shrunk mean of a constant 1 measures how much history exists, so the model can fall back on the average player.
    metrics = {"points": col("points"), "attempts": col("attempts"), "history": lit(1)}
    player_means = _compute_historical_means(
        game_log, player_keys, metrics, prior_games=1
    )
    features_df = game_log.join(player_means, [*player_keys, "game_date"]).withColumn(
        "held_out", col("game_date") >= held_out_from
    )

    features = [
        col(f"{prefix}_{name}") for prefix in ("career", "recent") for name in metrics
    ]
    train_df = features_df.filter(~col("held_out")).withColumn("weight", lit(1))
    raw_prediction = _fit_linear_predictor(
        LinearRegression(regParam=0.01, solver="normal"), train_df, features, "points"
    )
    prediction = greatest(raw_prediction, lit(0.0)).alias("predicted_points")
    return features_df.select(
        "game_key", *player_keys, "game_date", "points", "held_out", prediction
    )
