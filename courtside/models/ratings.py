"""Team and player ratings adjusted for opponent strength."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    lit,
    size,
    struct,
    transform,
)

from courtside.functions.keys import season_key
from courtside.functions.measures import sum_columns
from courtside.models.ridge import fit_ridge
from courtside.operators.lineups import segments
from courtside.operators.scores import SIDES, unpivot_sides, game_results, margin
from courtside.storage import materialize
from courtside.vocabulary import GAME_SECONDS, LINEUP_SIZE


def _home_lead() -> Column:
    return col("home_points") - col("away_points")


def _signed_member(key: Column, side: str) -> Column:
    return struct(key.alias("member"), lit(1 if side == "home" else -1).alias("sign"))


def team_power_ratings(
    plays: DataFrame, games: DataFrame, prior_games: float = 5
) -> DataFrame:
    """Rate all teams on a common points scale, regularized by ``prior_games`` ties against an average team."""
    matchups = game_results(plays, games).groupBy("home_team", "away_team")
    matchups = materialize(
        matchups.agg(
            count("*").alias("weight"), *sum_columns("home_points", "away_points")
        )
    )
    members = array(*[_signed_member(col(f"{side}_team"), side) for side in SIDES])
    observations = matchups.withColumns(
        {"members": members, "target": _home_lead() / col("weight")}
    )
    ratings = fit_ridge(observations, prior_games)
    team_stats = unpivot_sides(matchups, "points").groupBy("team")
    team_stats = team_stats.agg(
        F.sum("weight").alias("games"),
        (F.sum(margin()) / F.sum("weight")).alias("avg_margin"),
    )
    return team_stats.join(ratings.withColumnRenamed("member", "team"), "team")


def adjusted_plus_minus(
    plays: DataFrame, games: DataFrame, prior_minutes: float = 500
) -> DataFrame:
    """Estimate each player's effect on the margin per 40 minutes from a season's five-on-five segments."""

    def build_lineup_members(side: str) -> Column:
        team_keys = season_key(), col(f"{side}_team").alias("team")
        return transform(
            f"{side}_players",
            lambda player: _signed_member(
                struct(*team_keys, player.alias("player")), side
            ),
        )

    has_full_lineups = (size("home_players") == LINEUP_SIZE) & (
        size("away_players") == LINEUP_SIZE
    )
    observations = materialize(
        segments(plays, games)
        .filter(has_full_lineups & (col("seconds") > 0))
        .select(
            season_key(),
            concat(*map(build_lineup_members, SIDES)).alias("members"),
            "seconds",
            (col("seconds") / 60).alias("weight"),
            (GAME_SECONDS * _home_lead() / col("seconds")).alias("target"),
        )
    )
    playing_time = (
        observations.select("seconds", inline("members"))
        .groupBy("member")
        .agg(*sum_columns("seconds"))
    )
    ratings = fit_ridge(observations, prior_minutes, apart_by=["season_key"])
    return playing_time.join(ratings.hint("merge"), "member").select(
        "member.*", "seconds", "rating"
    )
