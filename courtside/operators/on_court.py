"""Compute on-court status, playing time and plus-minus.

Everything here is computed per *scope*: each individual period, which starts with all players off
court, and ``TOTAL``, which carries on-court state across periods. Plays are applied in ``seq``
order, never in clock order, and starters count only if the log puts them on court.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from courtside.functions.clock import clock_seconds, format_duration, is_valid_clock
from courtside.functions.measures import (
    is_substitution,
    measure,
    one_if,
    packed_sums,
    pack_measures,
)
from courtside.functions.tallies import seq_block
from courtside.scaling.games import deduplicate_log, per_game
from courtside.scaling.running import (
    previous_non_null,
    running_sum,
    with_running_aggregates,
)
from courtside.vocabulary import SUB_IN, SUB_OUT, TOTAL

SCOPE_KEYS = ["game_key", "scope"]
TEAM_SCOPE_KEYS = [*SCOPE_KEYS, "team"]
PLAYER_SCOPE_KEYS = [*TEAM_SCOPE_KEYS, "player"]


def expand_scopes(log: DataFrame, periods: bool = True) -> DataFrame:
    """Assign every row to the ``TOTAL`` scope. With ``periods``, also copy rows that have a player to their period."""
    if not periods:
        return log.withColumn("scope", lit(TOTAL))
    scopes = when(col("player").isNull(), lit([TOTAL])).otherwise(
        array("period", lit(TOTAL))
    )
    return log.withColumn("scope", explode(scopes))


def _is_player_substitution() -> Column:
    return is_substitution() & col("player").isNotNull()


def _with_points_scored(log: DataFrame) -> DataFrame:
    return log.withColumn(
        "scored", when(is_substitution(), 0).otherwise(measure(log, "points"))
    )


def scores_and_substitutions(log: DataFrame) -> DataFrame:
    """Filter to scoring plays and player substitutions, with their points in ``scored`` (0 for a substitution)."""
    return _with_points_scored(log).filter(
        _is_player_substitution() | (col("scored") > 0)
    )


def _filter_substitutions(log: DataFrame) -> DataFrame:
    return log.filter(_is_player_substitution())


def _with_court_change(df: DataFrame) -> DataFrame:
    """Add ``court_change``: 1 for entering, -1 for leaving, 0 for a repeated IN or an unmatched OUT, else null."""
    is_on = when(_is_player_substitution(), one_if(col("sub") == SUB_IN))
    df = with_running_aggregates(df, PLAYER_SCOPE_KEYS, was_on=previous_non_null(is_on))
    return df.withColumn("court_change", is_on - coalesce("was_on", lit(0)))


def _with_remaining_points(scored_log: DataFrame, periods: bool) -> DataFrame:
    """Expand rows by scope and add the remaining points of the team (``for_to_come``) and its opponents."""
    df = with_running_aggregates(
        expand_scopes(deduplicate_log(scored_log), periods),
        SCOPE_KEYS,
        backwards=True,
        all_to_come=running_sum("scored"),
    )
    df = with_running_aggregates(
        df, TEAM_SCOPE_KEYS, backwards=True, for_to_come=running_sum("scored")
    )
    return df.withColumn("against_to_come", col("all_to_come") - col("for_to_come"))


def _get_court_changes(log: DataFrame) -> DataFrame:
    return _with_court_change(
        _filter_substitutions(
            _with_remaining_points(scores_and_substitutions(log), periods=True)
        )
    )


def _with_sub_seconds(log: DataFrame) -> DataFrame:
    return log.withColumn("sub_seconds", when(is_substitution(), clock_seconds()))


def _clock_sum(direction: str) -> Column:
    return F.sum(when(col("sub") == direction, col("sub_seconds")))


def _seconds_played() -> Column:
    """Sum the IN clocks minus the OUT clocks, without pairing them. Null if either is absent or any clock is invalid."""
    all_valid = count("sub_seconds") == count_if(is_substitution())
    return when(all_valid, _clock_sum(SUB_IN) - _clock_sum(SUB_OUT)).alias(
        "seconds_played"
    )


def court_totals(
    log: DataFrame,
    periods: bool = True,
    measures: Sequence[str] = (),
    *,
    games_fit: bool = False,
) -> DataFrame:
    """Compute ``seconds_played``, ``plus_minus``, ``open_stints`` and the given measures per ``scope_roster`` row.

    Subbing in adds the scope's remaining point margin to a player's plus-minus, and subbing out subtracts the
    margin remaining at that point. This avoids joining scoring plays to on-court players, so one shuffle and
    one aggregation produce counts, time and margin together. Actions, clocks and measures are reduced to three
    numbers before that shuffle. For ``games_fit``, see ``per_game``.
    """
    packed_log = pack_measures(_with_points_scored(_with_sub_seconds(log)), measures)
    return _aggregate_court_totals(packed_log, periods, measures, games_fit=games_fit)


@per_game
def _aggregate_court_totals(
    log: DataFrame, periods: bool, measures: Sequence[str]
) -> DataFrame:
    df = _with_court_change(_with_remaining_points(log, periods))
    change = coalesce("court_change", lit(0))
    return df.groupBy(*PLAYER_SCOPE_KEYS).agg(
        *packed_sums(log, measures),
        _seconds_played(),
        F.sum(change * (col("for_to_come") - col("against_to_come"))).alias(
            "plus_minus"
        ),
        F.sum(change).alias("open_stints"),
    )


def scope_roster(log: DataFrame, periods: bool = True) -> DataFrame:
    """Return the distinct players in each scope. In ``TOTAL``, a team's rows without a player yield a null player."""
    appearances = log.select(
        "game_key", "team", "player", *(["period"] if periods else [])
    ).distinct()
    return expand_scopes(appearances, periods).select(*PLAYER_SCOPE_KEYS).distinct()


def plus_minus(log: DataFrame) -> DataFrame:
    """Compute points for minus points against while on court, for every player in ``scope_roster``."""
    return court_totals(log).select(*PLAYER_SCOPE_KEYS, "plus_minus")


def court_status(log: DataFrame) -> DataFrame:
    """Return each player's plus-minus for the game so far, and whether they are on court after its last row."""
    players = court_totals(log, periods=False)
    on_court = (col("open_stints") > 0).alias("on_court")
    return players.filter(col("player").isNotNull()).select(
        "game_key", "team", "player", "plus_minus", on_court
    )


@per_game
def sub_clock_sums(log: DataFrame) -> DataFrame:
    """Aggregate IN and OUT counts, their clock sums and the resulting playing time per player and scope."""
    substitutions = expand_scopes(
        deduplicate_log(_with_sub_seconds(_filter_substitutions(log)))
    )
    return substitutions.groupBy(*PLAYER_SCOPE_KEYS).agg(
        count_if(col("sub") == SUB_IN).alias("ins"),
        count_if(col("sub") == SUB_OUT).alias("outs"),
        _clock_sum(SUB_IN).alias("in_sum"),
        _clock_sum(SUB_OUT).alias("out_sum"),
        _seconds_played(),
    )


def playing_time(log: DataFrame) -> DataFrame:
    """Compute time on court per scope for every player with a substitution. Unbalanced logs can make it negative."""
    time_played = format_duration("seconds_played").alias("time_played")
    return sub_clock_sums(log).select(*PLAYER_SCOPE_KEYS, "seconds_played", time_played)


def invalid_substitution_clocks(log: DataFrame) -> DataFrame:
    """Return the substitutions whose invalid clock makes the player's playing time null."""
    invalid = (
        _filter_substitutions(log)
        .filter(~is_valid_clock())
        .withColumn("reason", lit("bad_clock"))
    )
    return invalid.select(
        "game_key", "seq", "reason", "period", "clock", "team", "player", "sub"
    ).distinct()


@per_game
def on_court_stints(log: DataFrame) -> DataFrame:
    """Return each on-court stint with its points for and against. An open stint extends to the end of the scope."""
    changes = _get_court_changes(log).filter(col("court_change") != 0)
    next_change = previous_non_null(
        struct("seq", "clock", "for_to_come", "against_to_come")
    )
    stints = with_running_aggregates(
        changes, PLAYER_SCOPE_KEYS, backwards=True, out=next_change
    ).filter(col("court_change") == 1)
    return stints.select(
        *SCOPE_KEYS,
        col("seq").alias("in_seq"),
        "team",
        "player",
        col("out.seq").alias("out_seq"),
        col("clock").alias("in_clock"),
        col("out.clock").alias("out_clock"),
        *[
            (col(f"{side}_to_come") - coalesce(f"out.{side}_to_come", lit(0))).alias(
                f"points_{side}"
            )
            for side in ("for", "against")
        ],
    )


@per_game
def on_court_attribution(log: DataFrame) -> DataFrame:
    """Attribute each scoring play to every on-court player: positive for the scoring team, negative for the other.

    Scoring plays with no substitution between them form a run, and runs are numbered from the end of the scope.
    An IN covers all runs until that player's next substitution. Scoring plays are exploded by their run's players
    only after the last sort, so the result, which is many times larger than the log, is never buffered or spilled.
    """
    is_score = col("scored") > 0
    first_run = col("runs_left")
    # Runs also end at seq block boundaries, so a feed without substitutions does not become a single group.
    run_key = struct(is_score.alias("is_score"), seq_block())
    df = expand_scopes(deduplicate_log(scores_and_substitutions(log)))
    df = with_running_aggregates(
        df, SCOPE_KEYS, backwards=True, next_kind=previous_non_null(run_key)
    )
    ends_run = is_score & ~run_key.eqNullSafe(col("next_kind"))
    df = with_running_aggregates(
        df, SCOPE_KEYS, backwards=True, runs_left=running_sum(one_if(ends_run))
    )
    df = with_running_aggregates(
        df,
        PLAYER_SCOPE_KEYS,
        backwards=True,
        left_at_next_move=previous_non_null(when(~is_score, first_run)),
    )
    last_run = when(is_score, first_run).when(
        col("sub") == SUB_IN, coalesce("left_at_next_move", lit(0)) + 1
    )
    players = collect_list(when(~is_score, struct("team", "player")))
    sign = when(col("team") == col("scoring_team"), 1).otherwise(-1)
    return (
        df.filter(first_run >= last_run)
        .withColumn("run_no", explode(sequence(last_run, first_run)))
        .withColumn("players", players.over(Window.partitionBy(*SCOPE_KEYS, "run_no")))
        .filter(is_score)
        .select(
            *SCOPE_KEYS,
            "seq",
            "scored",
            col("team").alias("scoring_team"),
            inline("players"),
        )
        .select(
            *SCOPE_KEYS,
            "seq",
            "team",
            "player",
            (sign * col("scored")).alias("signed_points"),
        )
    )
