"""Tests that scoring plays are attributed to on-court players only after the final sort. The game is synthetic."""

from itertools import dropwhile

from courtside.operators.on_court import on_court_attribution
from tests.plan_metrics import create_fixed_plan_session, steps
from tests.rows import log, create_group_limit_session, make_df, values

STARTERS = [(team, f"{team}{number}") for team in "AB" for number in range(5)]
BASKETS = ["1Q 05:00 A A0 fg2_made"] * 100
STARTER_SUBSTITUTIONS = [f"1Q 10:00 {team} {player} IN" for team, player in STARTERS]
GAME = log(";".join([*STARTER_SUBSTITUTIONS, *BASKETS, "1Q 05:00 B B0 OUT", *BASKETS]))


def test_rows_fan_out_only_after_final_sort(spark):
    attribution_df = on_court_attribution(
        make_df(create_fixed_plan_session(spark), "plays", GAME)
    )
    nodes_up_to_final_sort = dropwhile(
        lambda node: node[0] != "Sort", steps(attribution_df)
    )
    assert (
        max(metrics.get("numOutputRows", 0) for _, metrics in nodes_up_to_final_sort)
        < attribution_df.count() / 5
    )


def test_long_scoring_runs_credit_each_player_once_with_or_without_group_splitting(
    spark,
):
    sub_out_seq = len(STARTER_SUBSTITUTIONS) + len(BASKETS) + 1
    expected = sorted(
        ("S1N1", scope, seq, team, player, 2 if team == "A" else -2)
        for scope in ("1Q", "TOTAL")
        for seq in range(len(STARTER_SUBSTITUTIONS) + 1, len(GAME) + 1)
        for team, player in STARTERS
        if seq < sub_out_seq or (seq > sub_out_seq and player != "B0")
    )
    for session in (spark, create_group_limit_session(spark, max_group_rows=160)):
        assert (
            values(on_court_attribution(make_df(session, "plays", GAME * 2)))
            == expected
        )
