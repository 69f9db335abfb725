"""Infer substitutions and starters that are missing from the play log.

A *moment* is a play with a recognized action, numbered within its period; *gap* n lies between moments n
and n + 1. Each of a player's rows is evidence about the moments on either side of it: an action
implies that they were on court before and after, an IN only after, and an OUT only before. At every
moment, each team's five players with the highest support score are assumed to be on court.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from courtside.functions.measures import (
    goes_on_court,
    is_action,
    is_substitution,
    one_if,
)
from courtside.functions.text import trim_white_space
from courtside.operators.names import resolve_game_spellings
from courtside.operators.scores import SIDES, contested_games, is_side
from courtside.scaling.games import deduplicate_log, per_game
from courtside.scaling.running import (
    PART_COLUMN,
    group_sum,
    previous_non_null,
    running_count,
    running_sum,
    with_running_aggregates,
)
from courtside.scaling.sizes import broadcast_if_small, repartition_by_row_count
from courtside.sources.tables import PLAY_CONTENT_COLUMNS
from courtside.storage import materialize
from courtside.vocabulary import (
    FLAGS,
    LINEUP_SIZE,
    NON_PLAYER_NAMES,
    OVERTIME,
    SUB_IN,
    SUB_OUT,
    SUBSTITUTION,
)

_PERIOD_KEYS = ["game_key", "period"]
_TEAM_KEYS = [*_PERIOD_KEYS, "team"]
_PLAYER_KEYS = [*_TEAM_KEYS, "player"]

# Support score for a player's own play. At other moments, each consistent adjacent row scores one point.
_OWN_PLAY_SUPPORT = 3

# Every moment of an invalid period generates claims for at least two full lineups.
_CLAIMS_PER_PLAY = 2 * LINEUP_SIZE


def _annotate_plays(plays: DataFrame, contested: DataFrame) -> DataFrame:
    """Annotate each play with its moment number and ``faults``, the count of lineup errors in its period."""
    df = deduplicate_log(plays).join(contested, "game_key", "left")
    has_valid_team = (is_side("home") | is_side("away")).eqNullSafe(True)
    is_moment = has_valid_team & is_action(*FLAGS).eqNullSafe(True)
    is_player = ~coalesce(col("player").isin("", *NON_PLAYER_NAMES), lit(True))
    df = (
        df.withColumns(
            {
                "logged_player": col("player"),
                "logged_sub": col("sub"),
                "is_moment": is_moment,
            }
        )
        .withColumns(
            {
                "player": coalesce("meant", "player"),
                "sub": when(~col("is_moment"), col("sub")),
            }
        )
        .withColumn(
            "is_evidence",
            has_valid_team & is_player & (col("is_moment") | is_substitution()),
        )
    )
    df = with_running_aggregates(
        df, _PLAYER_KEYS, was_on=previous_non_null(goes_on_court())
    )
    was_on = col("was_on").eqNullSafe(True)
    size_delta = when(
        col("is_evidence") & is_substitution(), one_if(goes_on_court()) - one_if(was_on)
    ).otherwise(0)
    df = with_running_aggregates(
        df,
        _PERIOD_KEYS,
        moment=running_sum(one_if(col("is_moment"))),
        n_moments=group_sum(one_if(col("is_moment"))),
        row_no=running_count(),
        left_on_court=group_sum(size_delta),
        **{
            f"{side}_size": running_sum(size_delta * one_if(is_side(side)))
            for side in SIDES
        },
    )
    has_invalid_size = col("is_moment") & (
        (col("home_size") != LINEUP_SIZE) | (col("away_size") != LINEUP_SIZE)
    )
    has_state_conflict = col("is_evidence") & (was_on != _was_on_court())
    return with_running_aggregates(
        df,
        _PERIOD_KEYS,
        faults=group_sum(
            one_if(has_invalid_size | has_state_conflict | (col("left_on_court") != 0))
        ),
    )


def _was_on_court() -> Column:
    return ~col("sub").eqNullSafe(SUB_IN)


def _claim_struct(
    first_moment: Column, last_moment: Column, support: Column, anchor_moment: Column
) -> Column:
    fields = {
        "first": first_moment,
        "last": last_moment,
        "support": support,
        "anchor": anchor_moment,
    }
    return struct(*[value.cast("long").alias(name) for name, value in fields.items()])


def _build_on_court_claims(annotated_plays: DataFrame) -> DataFrame:
    """Return a claim for each player and moment with positive ``support``, with the distance to its evidence row."""
    moment = col("moment")
    prior_state = struct(
        (moment - one_if(col("is_moment"))).alias("until"),
        _was_on_court().alias("on"),
        moment,
    )
    evidence = with_running_aggregates(
        annotated_plays.filter("is_evidence"),
        _PLAYER_KEYS,
        earlier=previous_non_null("seq"),
    )
    evidence = with_running_aggregates(
        evidence, _PLAYER_KEYS, backwards=True, next=previous_non_null(prior_state)
    )

    is_on_after = ~col("sub").eqNullSafe(SUB_OUT)
    initial_claim = _claim_struct(
        lit(1),
        prior_state["until"],
        one_if(col("earlier").isNull() & _was_on_court()),
        moment,
    )
    own_play_claim = _claim_struct(
        moment, moment, _OWN_PLAY_SUPPORT * one_if(col("is_moment")), moment
    )
    forward_claim = _claim_struct(
        moment + 1,
        coalesce("next.until", "n_moments"),
        one_if(is_on_after) + one_if(col("next.on")),
        when(is_on_after, moment).otherwise(col("next.moment")),
    )
    return (
        evidence.select(
            *_PLAYER_KEYS, inline(array(initial_claim, own_play_claim, forward_claim))
        )
        .filter((col("support") > 0) & (col("first") <= col("last")))
        .withColumn("moment", explode(sequence("first", "last")))
        .select(
            *_PLAYER_KEYS,
            "moment",
            "support",
            F.abs(moment - col("anchor")).alias("distance"),
        )
    )


def _build_fallback_claims(
    annotated_plays: DataFrame, invalid_periods: DataFrame
) -> DataFrame:
    """Build zero-support claims for each team's most active players in the game, to fill incomplete lineups."""
    rank_window = Window.partitionBy("game_key", "team").orderBy(
        desc("count"), "player"
    )
    most_active_players = (
        annotated_plays.filter("is_evidence")
        .groupBy("game_key", "team", "player")
        .count()
        .withColumn("distance", row_number().over(rank_window))
        .filter(col("distance") <= LINEUP_SIZE)
    )
    moments = (
        invalid_periods.filter("is_moment").select(*_PERIOD_KEYS, "moment").distinct()
    )
    claims = moments.join(most_active_players.hint("merge"), "game_key")
    return claims.select(*_PLAYER_KEYS, "moment", lit(0).alias("support"), "distance")


def _select_lineups(claims: DataFrame) -> DataFrame:
    best_claims = claims.groupBy(*_PLAYER_KEYS, "moment").agg(
        F.min(struct(-col("support"), "distance")).alias("doubt")
    )
    rank_window = Window.partitionBy(*_TEAM_KEYS, "moment").orderBy("doubt", "player")
    return best_claims.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= LINEUP_SIZE
    )


def _propose_substitutions(invalid_periods: DataFrame, lineups: DataFrame) -> DataFrame:
    """Propose a substitution at the end of each gap where the lineups or the log show a player entering or leaving.

    Each takes the ``seq`` and clock of the gap's last row, and a ``slot`` to sort after it: 1 for OUT and 2 for IN.
    """
    gap_keys = [*_PLAYER_KEYS, "moment"]
    moment = col("moment")
    gap_states = (
        lineups.select(
            *_PLAYER_KEYS, posexplode(array(moment, moment - 1)).alias("mark", "moment")
        )
        .unionByName(
            invalid_periods.filter(col("is_evidence") & is_substitution()).select(
                *gap_keys
            ),
            allowMissingColumns=True,
        )
        .groupBy(*gap_keys)
        .agg(
            bool_or(col("mark").eqNullSafe(0)).alias("on_before"),
            bool_or(col("mark").eqNullSafe(1)).alias("on_after"),
            bool_or(col("mark").isNull()).alias("logged"),
        )
    )
    transitions = gap_states.filter(
        col("logged") | (col("on_before") != col("on_after"))
    )

    start_clock = when(col("period") == OVERTIME, "05:00").otherwise("10:00")
    period_starts = invalid_periods.filter(col("row_no") == 1).withColumns(
        {"seq": col("seq") - 1, "moment": lit(0), "clock": start_clock}
    )
    position = struct(
        *[
            name
            for name in ("seq", "clock", PART_COLUMN)
            if name in invalid_periods.columns
        ]
    )
    gap_ends = (
        invalid_periods.unionByName(period_starts)
        .groupBy(*_PERIOD_KEYS, "moment")
        .agg(F.max(position).alias("end"))
    )
    return transitions.join(gap_ends, [*_PERIOD_KEYS, "moment"]).select(
        *gap_keys,
        "end.*",
        lit(SUBSTITUTION).alias("action"),
        when(col("on_after"), SUB_IN).otherwise(SUB_OUT).alias("sub"),
        (1 + one_if(col("on_after"))).alias("slot"),
        lit(True).alias("is_evidence"),
    )


def _merge_substitutions(invalid_periods: DataFrame, proposals: DataFrame) -> DataFrame:
    """Union the logged rows with the non-redundant proposals. ``is_void`` flags logged no-op substitutions."""
    merged = invalid_periods.drop("was_on").unionByName(
        proposals, allowMissingColumns=True
    )
    is_void = col("is_evidence") & goes_on_court().eqNullSafe(
        col("was_on").eqNullSafe(True)
    )
    merged = with_running_aggregates(
        merged, _PLAYER_KEYS, ("seq", "slot"), was_on=previous_non_null(goes_on_court())
    ).withColumn("is_void", is_void)
    return merged.filter((col("slot") == 0) | ~col("is_void"))


def repair_lineups(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Repair the play log so that every action has five players per side on court, including the acting player.

    The result is renumbered and is a drop-in replacement for ``plays``. ``logged_seq`` is a row's original
    sequence number, or null if it was inserted. ``repair`` is null for an unchanged row, otherwise one of:

    - ``inferred_starter``, ``inferred_substitution``: an inserted row;
    - ``void_substitution``: a logged no-op substitution, with its ``sub`` set to null;
    - ``trimmed_name``, ``respelt_name``: a name corrected because whitespace, a typo or a different Unicode
      form made it look like another player; see ``resolve_game_spellings``.

    A lineup stays incomplete if fewer than five of the team's players appear in the whole game. No
    substitutions are inferred for games without a header that matches their plays.
    """
    name_corrections = materialize(
        resolve_game_spellings(plays).filter(col("meant") != col("player"))
    )
    plays_with_corrections = plays.join(
        broadcast_if_small(name_corrections), ["game_key", "team", "player"], "left"
    )
    return _repair_lineups(
        plays_with_corrections, contested_games(plays, games).hint("merge")
    )


@per_game
def _repair_lineups(plays: DataFrame, contested: DataFrame) -> DataFrame:
    annotated_plays = materialize(_annotate_plays(plays, contested)).withColumn(
        "slot", lit(0)
    )
    valid_periods = annotated_plays.filter(col("faults") == 0)
    invalid_periods = annotated_plays.filter(col("faults") > 0)
    if PART_COLUMN not in annotated_plays.columns:
        # Partition by game so claims are built and ranked within a task, and only the plays are shuffled.
        invalid_periods = repartition_by_row_count(
            invalid_periods, ["game_key"], invalid_periods.count() * _CLAIMS_PER_PLAY
        )
    lineups = _select_lineups(
        _build_on_court_claims(invalid_periods).unionByName(
            _build_fallback_claims(annotated_plays, invalid_periods)
        )
    )
    merged = valid_periods.unionByName(
        _merge_substitutions(
            invalid_periods, _propose_substitutions(invalid_periods, lineups)
        ),
        allowMissingColumns=True,
    )

    is_inserted = col("slot") > 0
    is_void = col("is_void").eqNullSafe(True)
    repair_type = (
        when(
            is_inserted & (col("moment") == 0) & (col("sub") == SUB_IN),
            "inferred_starter",
        )
        .when(is_inserted, "inferred_substitution")
        .when(
            is_void | (col("is_moment") & col("logged_sub").isNotNull()),
            "void_substitution",
        )
        .when(col("player") != trim_white_space("logged_player"), "respelt_name")
        .when(col("player") != col("logged_player"), "trimmed_name")
    )
    repaired = merged.withColumns(
        {"sub": when(~is_void, col("sub")), "repair": repair_type}
    )
    return (
        with_running_aggregates(
            repaired,
            ["game_key"],
            ("seq", "period", "slot", "team", "player"),
            new_seq=running_count(),
        )
        .withColumns(
            {"seq": col("new_seq"), "logged_seq": when(~is_inserted, col("seq"))}
        )
        .select("game_key", "seq", *PLAY_CONTENT_COLUMNS, "logged_seq", "repair")
    )
