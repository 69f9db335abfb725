"""Approximate per-team and overall aggregates, using mergeable sketches to avoid shuffling raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from courtside.operators.summaries import player_game_totals
from courtside.storage import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _aggregate_by_team_and_overall(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per team and overall. Unlike a rollup, this returns the overall row even for empty input."""
    team_totals = (
        df.groupBy("team").agg(*aggregates).select(lit("team").alias("grain"), "*")
    )
    return team_totals.union(df.agg(*aggregates).select(lit("all"), lit(""), "*"))


def approx_team_distincts(plays: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimate distinct games, players and appearances with HyperLogLog (about 0.8% error at the default size)."""
    has_player = col("player").isNotNull()
    key_hashes = {
        "approx_games": xxhash64("game_key"),
        "approx_players": when(has_player, xxhash64("team", "player")),
        "approx_appearances": when(has_player, xxhash64("game_key", "team", "player")),
    }
    sketches = [
        hll_sketch_agg(key_hash, log2_buckets).alias(name)
        for name, key_hash in key_hashes.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in key_hashes
    ]
    return _aggregate_by_team_and_overall(
        plays.groupBy("team").agg(*sketches), *estimates
    )


def approx_scoring_quantiles(plays: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles of players' single-game points, with a relative rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx("points", list(QUANTILES.values()), accuracy).alias(
        "estimates"
    )
    scores = materialize(player_game_totals(plays).select("team", "points"))
    totals = _aggregate_by_team_and_overall(
        scores, count("*").alias("n_values"), estimates
    )
    quantile_columns = {
        name: col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return totals.withColumns(quantile_columns).drop("estimates")
