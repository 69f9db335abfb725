"""On-court lineup segments and the performance statistics derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from courtside.functions.clock import clock_seconds
from courtside.functions.keys import season_key
from courtside.functions.measures import is_substitution, one_if, sum_columns
from courtside.operators.on_court import scores_and_substitutions
from courtside.operators.scores import (
    SIDES,
    unpivot_sides,
    contested_games,
    is_side,
    margin,
    join_game_teams,
)
from courtside.scaling.games import deduplicate_log, per_game
from courtside.scaling.running import (
    previous_non_null,
    running_sum,
    with_running_aggregates,
)
from courtside.vocabulary import GAME_SECONDS, LINEUP_SIZE, SUB_IN

_PERIOD_KEYS = ["game_key", "period"]
_TOTAL_COLUMNS = ("seconds", "points_for", "points_against")


def _get_substitution_intervals(plays: DataFrame, contested: DataFrame) -> DataFrame:
    """Return each substitution with the seconds elapsed and points scored until the next one or the period's end."""
    events = deduplicate_log(
        scores_and_substitutions(plays).filter(col("player").isNotNull())
    )
    events = join_game_teams(events, contested)
    remaining_points = {
        f"{side}_to_come": running_sum(col("scored") * one_if(is_side(side)))
        for side in SIDES
    }
    substitutions = with_running_aggregates(
        events, _PERIOD_KEYS, backwards=True, **remaining_points
    ).filter(is_substitution())
    substitutions = substitutions.withColumn("time_left", clock_seconds())
    substitutions = with_running_aggregates(
        substitutions,
        _PERIOD_KEYS,
        backwards=True,
        end=previous_non_null(struct("time_left", *remaining_points)),
    )

    def get_interval_delta(name: str):
        return col(name) - when(col("end").isNull(), 0).otherwise(col("end")[name])

    return substitutions.withColumns(
        {
            "seconds": greatest(get_interval_delta("time_left"), lit(0)).cast("long"),
            **{
                f"{side}_points": get_interval_delta(f"{side}_to_come")
                for side in SIDES
            },
        }
    )


def segments(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return the intervals with unchanged lineups and nonzero time or points, with both sides' ``players``.

    Segments are numbered backwards from the period's end. Each IN is exploded over the segments up to that
    player's next substitution, so the cost is linear in the output rather than quadratic in the substitutions.
    """
    return _build_segments(plays, contested_games(plays, games).hint("merge"))


@per_game
def _build_segments(plays: DataFrame, contested: DataFrame) -> DataFrame:
    is_segment = col("seconds") + col("home_points") + col("away_points") > 0
    intervals = with_running_aggregates(
        _get_substitution_intervals(plays, contested),
        _PERIOD_KEYS,
        backwards=True,
        segments_left=running_sum(one_if(is_segment)),
    )
    intervals = with_running_aggregates(
        intervals,
        [*_PERIOD_KEYS, "team", "player"],
        backwards=True,
        left_at_next_move=previous_non_null("segments_left"),
    )

    is_sub_in = col("sub") == SUB_IN
    first_segment = col("segments_left")
    last_segment = when(is_sub_in, coalesce("left_at_next_move", lit(0)) + 1).when(
        is_segment, first_segment
    )
    is_segment_start = is_segment & (col("segment_no") == first_segment)
    return (
        intervals.filter(first_segment >= last_segment)
        .withColumn("segment_no", explode(sequence(last_segment, first_segment)))
        .groupBy(*_PERIOD_KEYS, "segment_no", "home_team", "away_team")
        .agg(
            F.max(when(is_segment_start, col("seq"))).alias("start_seq"),
            *[
                F.max(when(is_segment_start, col(name))).alias(name)
                for name in ("seconds", "home_points", "away_points")
            ],
            *[
                sort_array(
                    collect_list(when(is_sub_in & is_side(side), col("player")))
                ).alias(f"{side}_players")
                for side in SIDES
            ],
        )
        .drop("segment_no")
    )


def lineup_segments(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return ``segments`` with each lineup as a ``|``-delimited string of player names."""
    return segments(plays, games).select(
        "game_key",
        "start_seq",
        "period",
        *[array_join(f"{side}_players", "|").alias(f"{side}_lineup") for side in SIDES],
        *[size(f"{side}_players").alias(f"{side}_size") for side in SIDES],
        "seconds",
        "home_points",
        "away_points",
    )


def _aggregate_game_lineups(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Sum playing time and points per game, team and set of ``players`` on court."""
    team_segments = unpivot_sides(segments(plays, games), "players", "points")
    return team_segments.groupBy(
        "game_key", "team", col("players_for").alias("players")
    ).agg(*sum_columns(*_TOTAL_COLUMNS))


def _aggregate_by_season(df: DataFrame, *keys: str) -> DataFrame:
    per_game_totals = df.groupBy("game_key", "team", *keys).agg(
        *sum_columns(*_TOTAL_COLUMNS)
    )
    return per_game_totals.groupBy(season_key(), "team", *keys).agg(
        count("*").alias("games"), *sum_columns(*_TOTAL_COLUMNS)
    )


def lineup_season_stats(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute playing time, points and margin per 40 minutes for each five-player lineup and season."""
    full_lineups = _aggregate_game_lineups(plays, games).filter(
        size("players") == LINEUP_SIZE
    )
    season_totals = _aggregate_by_season(
        full_lineups.withColumn("lineup", array_join("players", "|")), "lineup"
    )
    return season_totals.withColumn(
        "net_per_40", try_divide(GAME_SECONDS * margin(), "seconds")
    )


def teammate_pair_margins(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute shared playing time and plus-minus for teammate pairs. Pairs are generated within each lineup."""
    pairs = (
        _aggregate_game_lineups(plays, games)
        .select("*", posexplode("players").alias("place", "player_a"))
        .withColumn(
            "player_b", explode(F.slice("players", col("place") + 2, size("players")))
        )
    )
    return _aggregate_by_season(pairs, "player_a", "player_b").withColumn(
        "plus_minus", margin()
    )


def player_on_off(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each player's on/off splits of team time and margin, over the games they played in."""
    # Append a null sentinel player to every lineup to accumulate the full-game totals.
    on_court_totals = (
        _aggregate_game_lineups(plays, games)
        .withColumn(
            "player", explode(array_append("players", lit(None).cast("string")))
        )
        .groupBy("game_key", "team", "player")
        .agg(F.sum("seconds").alias("on_seconds"), F.sum(margin()).alias("on_margin"))
    )
    is_game_total = col("player").isNull()
    team_game_window = Window.partitionBy("game_key", "team")
    off_court_columns = {
        f"off_{name}": F.max(when(is_game_total, col(f"on_{name}"))).over(
            team_game_window
        )
        - col(f"on_{name}")
        for name in ("seconds", "margin")
    }
    total_columns = ("on_seconds", "on_margin", "off_seconds", "off_margin")
    on_seconds, on_margin, off_seconds, off_margin = (
        col(name).cast("double") for name in total_columns
    )
    on_off_diff = try_divide(
        GAME_SECONDS * (on_margin * off_seconds - off_margin * on_seconds),
        on_seconds * off_seconds,
    )
    season_totals = (
        on_court_totals.withColumns(off_court_columns)
        .filter(~is_game_total)
        .groupBy(season_key(), "team", "player")
        .agg(*sum_columns(*total_columns))
    )
    return season_totals.withColumn("swing_per_40", on_off_diff)
