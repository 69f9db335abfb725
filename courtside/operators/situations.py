"""Situational statistics: assist pairs, foul-outs and clutch performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from courtside.functions.clock import clock_seconds
from courtside.functions.keys import season_key
from courtside.functions.measures import (
    is_action,
    is_countable,
    measure_sums,
    one_if,
    points,
    sum_columns,
)
from courtside.functions.shooting import shooting_labels
from courtside.scaling.games import deduplicate_log, per_game
from courtside.scaling.running import (
    group_sum,
    previous_non_null,
    running_count,
    running_sum,
    with_running_aggregates,
)
from courtside.vocabulary import FLAGS, MEASURES, OVERTIME, QUARTERS


@per_game
def _count_game_assists(plays: DataFrame) -> DataFrame:
    is_basket = is_action("fg2_made", "fg3_made", "dunk_made")
    is_assist = is_action("assists")
    basket = when(is_basket, struct("player", points().alias("points")))
    events = deduplicate_log(plays.filter(is_basket | is_assist))
    return (
        with_running_aggregates(
            events,
            ["game_key", "period", "team", "clock"],
            basket=previous_non_null(basket),
        )
        .filter(is_assist & (col("player") != col("basket.player")))
        .groupBy(
            "game_key",
            "team",
            col("player").alias("passer"),
            col("basket.player").alias("scorer"),
        )
        .agg(count("*").alias("assists"), F.sum("basket.points").alias("points"))
    )


def assist_pairs(plays: DataFrame) -> DataFrame:
    """Aggregate assists by season, team, passer and scorer.

    Each assist is matched to the team's most recent basket at the same game clock.
    """
    pairs = _count_game_assists(plays).groupBy(season_key(), "team", "passer", "scorer")
    return pairs.agg(*sum_columns("assists", "points"), count("*").alias("games"))


@per_game
def foul_outs(plays: DataFrame, foul_limit: int = 5) -> DataFrame:
    """Return the foul on which each player fouled out and the number of plays they made afterwards."""
    is_foul = is_action("fouls")
    events = with_running_aggregates(
        deduplicate_log(plays.filter(is_action(*FLAGS) & col("player").isNotNull())),
        ["game_key", "team", "player"],
        foul_no=running_sum(one_if(is_foul)),
        fouls=group_sum(one_if(is_foul)),
        play_no=running_count(),
        n_plays=group_sum(lit(1)),
    )
    later_plays = (col("n_plays") - col("play_no")).alias("later_plays")
    foul_out_events = events.filter(is_foul & (col("foul_no") == foul_limit))
    return foul_out_events.select(
        "game_key", "team", "player", "fouls", "seq", "period", "clock", later_plays
    )


@per_game
def _game_clutch_totals(
    plays: DataFrame, last_seconds: int, max_margin: int
) -> DataFrame:
    is_late_game = col("period").isin(QUARTERS[-1], OVERTIME) & (
        clock_seconds() <= last_seconds
    )
    events = deduplicate_log(plays.filter(is_late_game | (points() > 0)))
    events = with_running_aggregates(
        events, ["game_key"], all_points=running_sum(points())
    )
    events = with_running_aggregates(
        events, ["game_key", "team"], own_points=running_sum(points())
    )
    margin_before = 2 * col("own_points") - col("all_points") - points()
    return (
        events.filter(
            is_late_game
            & (F.abs(margin_before) <= max_margin)
            & is_countable(plays)
            & col("player").isNotNull()
        )
        .groupBy("game_key", "team", "player")
        .agg(*measure_sums(plays))
    )


def clutch_stats(
    plays: DataFrame, last_seconds: int = 300, max_margin: int = 5
) -> DataFrame:
    """Return player season totals for plays late in the fourth quarter or overtime while the score was close."""
    key_columns = ["season_key", "team", "player"]
    return (
        _game_clutch_totals(plays, last_seconds, max_margin)
        .groupBy(season_key(), "team", "player")
        .agg(count("*").alias("games"), *sum_columns(*MEASURES))
        .select(
            *key_columns,
            "games",
            "points",
            "assists",
            "rebounds",
            "turnovers",
            *shooting_labels("fg", "fg3", "ft")
        )
    )
