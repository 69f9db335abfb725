"""Check box scores against hand-computed values, and plus-minus against a play-by-play replay."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.operators import on_court, summaries
from tests.rows import EXAMPLE_GAME, log, make_df, values


@pytest.fixture(scope="module")
def game(spark):
    plays = log(EXAMPLE_GAME)
    return make_df(spark, "plays", plays[::-1] + plays[:12])


def test_player_summary_for_example_game(game):
    columns = (
        "row_no",
        "scope",
        "player",
        "seconds_played",
        "time_played",
        "points",
        "fg_label",
        "plus_minus",
    )
    assert values(summaries.player_summary(game), *columns) == [
        (1, "1Q", "a2", 355, "5:55", 3, "100.0% (1/1)", 2),
        (2, "1Q", "a1", 245, "4:5", 2, "50.0% (1/2)", 1),
        (3, "1Q", "b1", 600, "10:0", 2, "0.0% (0/1)", -3),
        (4, "2Q", "a1", 600, "10:0", 0, "0.0% (0/1)", -2),
        (5, "2Q", "b1", None, None, 2, "100.0% (1/1)", 2),
        (6, "2Q", "b2", None, None, 0, "0.0% (0/0)", 0),
        (7, "OT", "a1", 300, "5:0", 3, "100.0% (1/1)", 3),
        (8, "TOTAL", "a1", 1145, "19:5", 5, "50.0% (2/4)", 2),
        (9, "TOTAL", "a2", 355, "5:55", 3, "100.0% (1/1)", 2),
        (10, "TOTAL", "b1", 1200, "20:0", 4, "50.0% (1/2)", -4),
        (11, "TOTAL", "b2", None, None, 0, "0.0% (0/0)", 0),
    ]


def test_team_summary_for_example_game(game):
    report = values(
        summaries.team_summary(game),
        "row_no",
        "scope",
        "team",
        "points",
        "fg_label",
        "dunks",
        "fouls",
    )
    periods = [row[1:4] for row in report[:5]]
    assert periods == [
        ("1Q", "A", 5),
        ("1Q", "B", 2),
        ("2Q", "A", 0),
        ("2Q", "B", 2),
        ("OT", "A", 3),
    ]
    assert report[5:] == [
        (6, "TOTAL", "A", 8, "60.0% (3/5)", 0, 1),
        (7, "TOTAL", "B", 4, "50.0% (1/2)", 1, 0),
    ]


def test_sort_report_returns_rows_in_display_order(game):
    players = summaries.sort_report(summaries.player_summary(game)).collect()
    assert [row.row_no for row in players] == list(range(1, 12))
    margins = on_court.plus_minus(game)
    assert summaries.sort_report(margins).collect() == values(margins)


def test_ranges_are_inclusive_and_exclude_overtime_by_default(spark, game):
    ranges = [
        (None, None, None, None),
        ("1Q", "09:30", "1Q", "08:00"),
        ("1Q", "08:00", "OT", "01:00"),
        ("2Q", "05:00", "1Q", "09:00"),
        ("3Q", "10:00", "3Q", "00:00"),
        (None, None, None, None),
    ]
    requests = make_df(
        spark,
        "range_requests",
        [(n, "S1N1", "a1", *bounds) for n, bounds in enumerate(ranges)],
    )
    assert values(
        summaries.player_range_summary(game, requests),
        "request_id",
        "points",
        "fg_label",
    ) == [
        (0, 2, "33.3% (1/3)"),
        (1, 2, "50.0% (1/2)"),
        (2, 3, "33.3% (1/3)"),
        (3, 2, "50.0% (1/2)"),
        (5, 2, "33.3% (1/3)"),
    ]


def test_player_between_accepts_bounds_as_keyword_arguments(game):
    assert values(
        summaries.player_between(game, "a1", start_t="08:00", end_q="OT"), "points"
    ) == [3]
    with pytest.raises(TypeError, match="until"):
        summaries.player_between(game, "a1", until="OT")


_POINTS = {"ft_made": 1, "dunk_made": 2, "fg3_made": 3, "fouls": 0}
_ITEMS = st.tuples(
    st.sampled_from(["1Q", "OT"]),
    st.sampled_from("ABC"),
    st.sampled_from("xy-"),
    st.sampled_from([*_POINTS, "IN", "IN", "OUT"]),
)


def _compute_expected_margins(events):
    margins = Counter({(team, player): 0 for _, team, player, _ in events})
    active_players = set()
    for _, team, player, action in events:
        if action in _POINTS:
            for player_key in active_players:
                margins[player_key] += (
                    _POINTS[action] if player_key[0] == team else -_POINTS[action]
                )
        elif player != "-":
            active_players = (
                active_players | {(team, player)}
                if action == "IN"
                else active_players - {(team, player)}
            )
    return margins


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(_ITEMS, min_size=15, max_size=40), min_size=3, max_size=6))
def test_plus_minus_matches_play_by_play_replay(spark, games):
    plays, expected = [], {}
    for number, events in enumerate(games):
        text = ";".join(
            f"{period} 05:00 {team} {player} {action}"
            for period, team, player, action in events
        )
        plays += log(text, f"G{number}")
        scopes = {
            period: [
                event for event in events if event[0] == period and event[2] != "-"
            ]
            for period in ("1Q", "OT")
        }
        for scope, scope_events in {**scopes, "TOTAL": events}.items():
            expected |= {
                (f"G{number}", scope, *player): margin
                for player, margin in _compute_expected_margins(scope_events).items()
            }
    result = on_court.plus_minus(make_df(spark, "plays", plays)).fillna("-")
    assert {row[:4]: row[4] for row in values(result)} == expected
