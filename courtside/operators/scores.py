"""Compute game results and score progression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    first,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from courtside.functions.keys import game_date, season_key
from courtside.functions.measures import points
from courtside.functions.tallies import seq_block, tally
from courtside.scaling.games import deduplicate_log, per_game
from courtside.scaling.running import (
    PART_COLUMN,
    forward_fill,
    previous_non_null,
    running_sum,
    with_running_aggregates,
)
from courtside.vocabulary import OVERTIME

SIDES = ("home", "away")


def is_side(side: str) -> Column:
    """Check whether the row's team is the given side (``home`` or ``away``) of its game."""
    return col("team") == col(f"{side}_team")


def join_game_teams(df: DataFrame, games: DataFrame) -> DataFrame:
    """Join rows to their game header, keeping only those of the home or away team."""
    return df.join(games, "game_key").filter(is_side("home") | is_side("away"))


def unpivot_sides(df: DataFrame, *fields: str) -> DataFrame:
    """Unpivot to one row per side with ``is_home``, ``team``, ``opponent``, ``<field>_for`` and ``<field>_against``."""
    side_structs = [
        struct(
            lit(side == "home").alias("is_home"),
            col(f"{side}_team").alias("team"),
            col(f"{other_side}_team").alias("opponent"),
            *[col(f"{side}_{field}").alias(f"{field}_for") for field in fields],
            *[
                col(f"{other_side}_{field}").alias(f"{field}_against")
                for field in fields
            ],
        )
        for side, other_side in (SIDES, SIDES[::-1])
    ]
    return df.select("*", inline(array(*side_structs)))


def margin() -> Column:
    """Return ``points_for`` minus ``points_against``."""
    return col("points_for") - col("points_against")


def _aggregate_contested_games(
    teams: DataFrame, games: DataFrame, *aggregates: Column
) -> DataFrame:
    """Roll up one row per game and team to game level, keeping games where two distinct teams both took part."""
    header_cols = ["game_key", "home_team", "away_team", "date_text"]
    game_totals = (
        join_game_teams(teams, games.select(*header_cols))
        .groupBy(*header_cols)
        .agg(count("*").alias("sides"), *aggregates)
    )
    return game_totals.filter(col("sides") == 2).drop("sides")


def contested_games(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return the teams of each game whose header lists two distinct teams that both have plays."""
    return _aggregate_contested_games(
        plays.select("game_key", "team").distinct(), games
    ).drop("date_text")


def game_results(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return the final score, winner (null if tied) and overtime flag of every contested game."""
    block_totals = plays.groupBy("game_key", "team", seq_block()).agg(
        tally("points"), F.max(col("period") == OVERTIME).alias("overtime")
    )
    team_totals = block_totals.groupBy("game_key", "team").agg(
        F.sum("points").alias("points"), F.max("overtime").alias("overtime")
    )
    side_points = [
        F.sum(when(is_side(side), col("points"))).alias(f"{side}_points")
        for side in SIDES
    ]
    lead = col("home_points") - col("away_points")
    return _aggregate_contested_games(
        team_totals, games, *side_points, F.max("overtime").alias("overtime")
    ).select(
        "game_key",
        season_key(),
        game_date(),
        "home_team",
        "away_team",
        "home_points",
        "away_points",
        when(lead > 0, col("home_team"))
        .when(lead < 0, col("away_team"))
        .alias("winner"),
        "overtime",
    )


def _build_scoreboard(scores: DataFrame, games: DataFrame) -> DataFrame:
    running_totals = {
        f"{side}_points": running_sum(when(is_side(side), col("points")).otherwise(0))
        for side in SIDES
    }
    scoreboard = with_running_aggregates(
        join_game_teams(scores, games), ["game_key"], **running_totals
    )
    return scoreboard.withColumn("home_lead", col("home_points") - col("away_points"))


def running_score(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return the score after every scoring play of every contested game."""
    return _compute_running_score(plays, contested_games(plays, games))


@per_game
def _compute_running_score(plays: DataFrame, contested: DataFrame) -> DataFrame:
    scores = deduplicate_log(
        plays.withColumn("points", points()).filter(col("points") > 0)
    )
    return _build_scoreboard(scores, contested).select(
        "game_key",
        "seq",
        "period",
        "clock",
        "team",
        "points",
        "home_points",
        "away_points",
        "home_lead",
    )


def _get_scores_with_placeholders(plays: DataFrame) -> DataFrame:
    """Deduplicate scoring plays and collapse each team's other plays into a placeholder row with a null ``seq``."""
    seq = when(col("points") > 0, col("seq")).alias("seq")
    part_cols = [PART_COLUMN] if PART_COLUMN in plays.columns else []
    return (
        plays.withColumn("points", points())
        .select("game_key", *part_cols, "team", seq, "points")
        .distinct()
    )


@per_game
def game_flow(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute lead changes, ties, each side's largest lead and the largest deficit that the winner overcame."""
    is_score = col("points") > 0
    lead = col("home_lead")
    home_won = col("home_won")
    home_leads = when(is_score & (lead != 0), lead > 0)
    scoreboard = _build_scoreboard(
        _get_scores_with_placeholders(plays),
        games.filter(col("home_team") != col("away_team")),
    )
    flow = (
        with_running_aggregates(
            scoreboard, ["game_key"], home_led=previous_non_null(home_leads)
        )
        .groupBy("game_key")
        .agg(
            count_if(home_leads != col("home_led")).alias("lead_changes"),
            count_if(is_score & (lead == 0)).alias("times_tied"),
            F.max(greatest(lead, lit(0))).alias("largest_home_lead"),
            F.max(greatest(-lead, lit(0))).alias("largest_away_lead"),
            max_by(home_leads, "seq").alias("home_won"),
            (bool_or(is_side("home")) & bool_or(is_side("away"))).alias("contested"),
        )
    )
    comeback = when(home_won, col("largest_away_lead")).when(
        ~home_won, col("largest_home_lead")
    )
    return (
        flow.filter("contested")
        .withColumn("comeback", comeback)
        .drop("home_won", "contested")
    )


@per_game
def scoring_runs(plays: DataFrame, min_points: int = 8) -> DataFrame:
    """Find every run of at least ``min_points`` unanswered points. A period break does not end a run."""
    scores = deduplicate_log(
        plays.withColumn("points", points()).filter(col("points") > 0)
    )
    scores = with_running_aggregates(
        scores, ["game_key"], previous_team=previous_non_null("team")
    )
    starts_run = ~col("team").eqNullSafe(col("previous_team"))
    boundary_aggs = [
        agg_func(name, "seq").alias(f"{boundary}_{name}")
        for boundary, agg_func in (("start", min_by), ("end", max_by))
        for name in ("period", "clock")
    ]
    runs = (
        with_running_aggregates(
            scores, ["game_key"], start_seq=forward_fill(when(starts_run, col("seq")))
        )
        .groupBy("game_key", "start_seq")
        .agg(
            F.max("seq").alias("end_seq"),
            first("team").alias("team"),
            *boundary_aggs,
            F.sum("points").alias("points"),
            count("*").alias("n_scores"),
            count_distinct("player").alias("n_scorers"),
        )
    )
    return runs.filter(col("points") >= min_points)
