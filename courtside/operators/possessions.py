"""Derive possessions and team efficiency metrics from plays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, try_divide, when

from courtside.functions.keys import season_key
from courtside.functions.measures import (
    is_action,
    measure_sums,
    one_if,
    points,
    sum_columns,
)
from courtside.operators.scores import unpivot_sides, contested_games
from courtside.scaling.games import deduplicate_log, per_game
from courtside.scaling.running import (
    forward_fill,
    previous_non_null,
    running_sum,
    with_running_aggregates,
)
from courtside.vocabulary import ACTION_WORDS

# Actions that imply the team has possession.
POSSESSION_FLAGS = (
    "fg2_missed",
    "fg2_made",
    "fg3_missed",
    "fg3_made",
    "ft_missed",
    "ft_made",
    "off_rebounds",
    "def_rebounds",
    "dunk_made",
    "turnovers",
)

_PERIOD_KEYS = ["game_key", "period"]


def _assign_possessions(plays: DataFrame) -> DataFrame:
    """Filter to possession plays, adding ``opens`` (the play starts a possession) and the possession's ``start_seq``."""
    df = deduplicate_log(plays.filter(is_action(*POSSESSION_FLAGS)))
    df = with_running_aggregates(
        df,
        _PERIOD_KEYS,
        previous_team=previous_non_null("team"),
        previous_action=previous_non_null("action"),
    )
    is_start = col("opens")
    return with_running_aggregates(
        df.withColumn("opens", ~col("team").eqNullSafe(col("previous_team"))),
        _PERIOD_KEYS,
        start_seq=forward_fill(when(is_start, col("seq"))),
        off_turnover=forward_fill(
            when(is_start, col("previous_action").eqNullSafe(ACTION_WORDS["turnovers"]))
        ),
        off_rebound_seq=previous_non_null(when(is_action("off_rebounds"), col("seq"))),
    )


@per_game
def possessions(plays: DataFrame) -> DataFrame:
    """Return one row per possession: a team's consecutive shots, rebounds and turnovers within a period."""
    numbered = with_running_aggregates(
        _assign_possessions(plays),
        ["game_key"],
        possessions_so_far=running_sum(one_if(col("opens"))),
    )
    return (
        numbered.groupBy("game_key", "start_seq", "period", "team")
        .agg(
            F.min("possessions_so_far").cast("int").alias("possession_no"),
            F.max("seq").alias("end_seq"),
            min_by("action", "seq").alias("first_action"),
            max_by("action", "seq").alias("last_action"),
            F.sum(points()).alias("points"),
            count_if(is_action("off_rebounds")).alias("off_rebounds"),
        )
        .select(
            "game_key",
            "possession_no",
            "period",
            "team",
            "start_seq",
            "end_seq",
            "first_action",
            "last_action",
            "points",
            "off_rebounds",
        )
    )


@per_game
def possession_totals(plays: DataFrame) -> DataFrame:
    """Count possessions and sum their statistics per game and team."""
    is_second_chance = col("off_rebound_seq") >= col("start_seq")
    return (
        _assign_possessions(plays)
        .groupBy("game_key", "team")
        .agg(
            count_if("opens").alias("possessions"),
            *measure_sums(
                plays,
                (
                    "points",
                    "fg_made",
                    "fg_missed",
                    "fg3_made",
                    "ft_made",
                    "ft_missed",
                    "turnovers",
                ),
            ),
            *[
                count_if(is_action(flag)).alias(flag)
                for flag in ("off_rebounds", "def_rebounds")
            ],
            F.sum(points() * one_if(is_second_chance)).alias("second_chance_points"),
            F.sum(points() * one_if(col("off_turnover"))).alias("points_off_turnovers"),
        )
    )


def second_chance_points(plays: DataFrame) -> DataFrame:
    """Return each team's points after its offensive rebounds and after its opponent's turnovers, per game."""
    return possession_totals(plays).select(
        "game_key",
        "team",
        "points",
        "off_rebounds",
        "second_chance_points",
        "points_off_turnovers",
    )


def team_season_efficiency(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute pace, points scored and allowed per 100 possessions, and the four factors from season totals."""
    game_totals = possession_totals(plays)
    game_window = Window.partitionBy("game_key")
    opponent_cols = {
        f"opponent_{name}": F.sum(name).over(game_window) - col(name)
        for name in ("points", "possessions", "def_rebounds")
    }
    season_totals = (
        unpivot_sides(contested_games(plays, games))
        .join(game_totals, ["game_key", "team"], "left")
        .fillna(0)
        .withColumns(opponent_cols)
        .groupBy(season_key(), "team")
        .agg(
            count("*").alias("games"),
            *sum_columns(*game_totals.drop("game_key", "team").columns, *opponent_cols),
        )
    )
    fg_attempts = col("fg_made") + col("fg_missed")
    return season_totals.select(
        "season_key",
        "team",
        "games",
        "possessions",
        try_divide("possessions", "games").alias("pace"),
        try_divide(100 * col("points"), "possessions").alias("off_rating"),
        try_divide(100 * col("opponent_points"), "opponent_possessions").alias(
            "def_rating"
        ),
        try_divide(col("fg_made") + 0.5 * col("fg3_made"), fg_attempts).alias(
            "efg_rate"
        ),
        try_divide(col("ft_made") + col("ft_missed"), fg_attempts).alias("ft_rate"),
        try_divide("turnovers", "possessions").alias("turnover_rate"),
        try_divide(
            "off_rebounds", col("off_rebounds") + col("opponent_def_rebounds")
        ).alias("off_rebound_rate"),
    )
