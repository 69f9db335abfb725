"""Compute season totals, standings and leaderboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    rank,
    struct,
)

from courtside.functions.keys import season_key
from courtside.functions.measures import one_if, sum_columns
from courtside.functions.shooting import (
    SHOT_KINDS,
    report_columns,
    shooting_label,
    shooting_pct,
)
from courtside.operators.scores import unpivot_sides, game_results, margin
from courtside.operators.summaries import player_game_totals, player_totals
from courtside.vocabulary import MEASURES

PLAYER_SEASON_KEYS = ["season_key", "team", "player"]
MAJOR_CATEGORIES = ["points", "rebounds", "assists", "steals", "blocks"]


def player_season_totals(plays: DataFrame) -> DataFrame:
    """Count games and sum the 17 measures per player and season. A player who changes teams gets one row per team."""
    return (
        player_game_totals(plays)
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(count("*").alias("games"), *sum_columns(*MEASURES))
    )


def player_season_stats(plays: DataFrame) -> DataFrame:
    """Build each player's season report. Shooting percentages use season totals, not averaged game percentages."""
    n_double_digit_stats = sum(one_if(col(name) >= 10) for name in MAJOR_CATEGORIES)
    totals = (
        player_totals(plays, periods=False)
        .groupBy(season_key(), "team", "player")
        .agg(
            count("*").alias("games"),
            count("seconds_played").alias("timed_games"),
            count_if(n_double_digit_stats >= 2).alias("double_doubles"),
            *sum_columns("seconds_played", "plus_minus", *MEASURES),
        )
    )
    return totals.select(
        *PLAYER_SEASON_KEYS,
        "games",
        "timed_games",
        "seconds_played",
        *report_columns(),
        "plus_minus",
        (col("points") / col("games")).alias("points_per_game"),
        "double_doubles",
    )


def shooting_splits(plays: DataFrame) -> DataFrame:
    """Return each player's numeric season shooting stats, with one row per shot type."""
    shot_structs = [
        struct(
            lit(kind).alias("shot"),
            *[
                col(f"{kind}_{outcome}").alias(outcome)
                for outcome in ("made", "missed")
            ],
        )
        for kind in SHOT_KINDS
    ]
    shots = player_season_totals(plays).select(
        *PLAYER_SEASON_KEYS, inline(array(*shot_structs))
    )
    return shots.withColumns(
        {
            "pct": shooting_pct("made", "missed"),
            "label": shooting_label("made", "missed"),
        }
    )


def season_leaders(plays: DataFrame, top: int = 10) -> DataFrame:
    """Rank each season's top players by per-game average in each major category. Ties share a rank and are all kept.

    To qualify, a player needs at least half the highest game count on their team. Each task keeps only
    its local top ranks before the ranking shuffle.
    """
    max_games = F.max("games").over(Window.partitionBy("season_key", "team"))
    rank_window = Window.partitionBy("season_key", "category").orderBy(desc("per_game"))
    return (
        player_season_totals(plays)
        .withColumn("most_games", max_games)
        .filter(2 * col("games") >= col("most_games"))
        .unpivot([*PLAYER_SEASON_KEYS, "games"], MAJOR_CATEGORIES, "category", "total")
        .filter(col("total") > 0)
        .withColumn("per_game", col("total") / col("games"))
        .withColumn("rank_no", rank().over(rank_window))
        .filter(col("rank_no") <= top)
        .select(
            "season_key",
            "category",
            "team",
            "player",
            "rank_no",
            "games",
            "total",
            "per_game",
        )
    )


def season_standings(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each season's standings, ranked by win rate and then point differential."""
    rank_window = Window.partitionBy("season_key").orderBy(
        desc("win_rate"), margin().desc()
    )
    records = (
        unpivot_sides(game_results(plays, games), "points")
        .groupBy("season_key", "team")
        .agg(
            count_if(margin() > 0).alias("wins"),
            count_if(margin() < 0).alias("losses"),
            count_if(margin() == 0).alias("draws"),
            count_if((margin() > 0) & col("is_home")).alias("home_wins"),
            *sum_columns("points_for", "points_against"),
            (count_if(margin() > 0) / count("*")).alias("win_rate"),
        )
    )
    return records.select(
        "season_key",
        "team",
        rank().over(rank_window).alias("rank_no"),
        *records.columns[2:],
    )
