"""Lineup repair preserves its invariants, leaves valid logs unchanged and infers missing substitutions."""

import unicodedata
from collections import defaultdict
from random import Random

import pytest

from courtside.operators.lineup_repair import repair_lineups
from courtside.operators.names import resolve_game_spellings
from courtside.operators.scores import contested_games
from courtside.sources.tables import PLAY_CONTENT_COLUMNS, read_tables
from courtside.vocabulary import ACTION_WORDS, NON_PLAYER_NAMES
from tests.odd_tables import write_edge_case_tables
from tests.rows import log, make_df, values

NON_PLAYER_VALUES = (None, "", *NON_PLAYER_NAMES)
SUBSTITUTION_DIRECTIONS = ("IN", "OUT")


def _make_lineup_substitutions(clock, direction, home="abcde"):
    lineups = {"A": home, "B": "vwxyz"}
    return ";".join(
        f"1Q {clock} {team} {player} {direction}"
        for team in lineups
        for player in lineups[team]
    )


VALID_GAME_LOG = log(f"""{_make_lineup_substitutions("10:00", "IN")}
    1Q 09:00 A a fg2_made; 1Q 08:30 A 팀 turnovers; 1Q 08:00 A a OUT; 1Q 08:00 A f IN; 1Q 07:00 B v fouls
    1Q 06:00 A f steals; {_make_lineup_substitutions("00:00", "OUT", home="fbcde")}""")


def get_lineups_at_actions(rows, teams_by_game):
    """Replay the logs and return both lineups at each action, asserting that every substitution changes a lineup."""
    on_court, lineups = defaultdict(set), {}
    for row in sorted(rows, key=lambda row: row.seq):
        if row.team not in teams_by_game.get(row.game_key, ()):
            continue
        lineup = on_court[row.game_key, row.period, row.team]
        is_player = row.player not in NON_PLAYER_VALUES
        if row.sub in SUBSTITUTION_DIRECTIONS:
            if is_player:
                assert (row.player in lineup) == (row.sub == "OUT")
                lineup ^= {row.player}
        elif row.action in ACTION_WORDS.values():
            assert row.player in lineup or not is_player
            for team in teams_by_game[row.game_key]:
                lineups[row.game_key, team, row.logged_seq] = set(
                    on_court[row.game_key, row.period, team]
                )
    assert not any(on_court.values())
    return lineups


def test_isolated_logging_errors_are_repaired_exactly(spark):
    # Each variant is a copy of the same game with at most one synthetic scorekeeping error.
    variants = {
        "sound": VALID_GAME_LOG,
        "no starter": VALID_GAME_LOG[1:],
        "no starters at all": VALID_GAME_LOG[10:],
        "no out": VALID_GAME_LOG[:12] + VALID_GAME_LOG[13:],
        "no in": VALID_GAME_LOG[:13] + VALID_GAME_LOG[14:],
        "doubled in": VALID_GAME_LOG[:14] + VALID_GAME_LOG[13:],
        "padded name": [
            *VALID_GAME_LOG[:10],
            {**VALID_GAME_LOG[10], "player": "a "},
            *VALID_GAME_LOG[11:],
        ],
    }
    plays = [
        {**play, "game_key": key, "seq": seq}
        for key in variants
        for seq, play in enumerate(variants[key], 1)
    ]
    games = make_df(spark, "games", [(key, "A", "B") for key in variants])
    repaired = values(
        repair_lineups(make_df(spark, "plays", plays), games),
        "game_key",
        "repair",
        *PLAY_CONTENT_COLUMNS,
    )

    expected = sorted(
        str(tuple(play.get(name) for name in PLAY_CONTENT_COLUMNS))
        for play in VALID_GAME_LOG
    )
    for key in variants:
        assert (
            sorted(
                str(row[2:])
                for row in repaired
                if row[0] == key and row[1] != "void_substitution"
            )
            == expected
        )
    assert {row[:2] for row in repaired if row[1]} == {
        ("no starter", "inferred_starter"),
        ("no starters at all", "inferred_starter"),
        ("no out", "inferred_substitution"),
        ("no in", "inferred_substitution"),
        ("doubled in", "void_substitution"),
        ("padded name", "trimmed_name"),
    }


@pytest.mark.parametrize("session", ["spark", "split_spark"])
def test_malformed_logs_are_repaired_to_five_players_per_team(
    request, tmp_path, session
):
    plays, games = read_tables(
        request.getfixturevalue(session),
        write_edge_case_tables(tmp_path),
        "plays",
        "games",
    )
    teams_by_game = {
        key: teams for key, *teams in values(contested_games(plays, games))
    }
    repaired = repair_lineups(plays, games).collect()
    assert sorted(
        (row.game_key, row.logged_seq) for row in repaired if row.logged_seq is not None
    ) == values(plays.distinct(), "game_key", "seq")
    rosters = defaultdict(set)
    for row in repaired:
        is_substitution = (
            row.sub in SUBSTITUTION_DIRECTIONS or row.repair == "void_substitution"
        )
        if row.player not in NON_PLAYER_VALUES and (
            is_substitution or row.action in ACTION_WORDS.values()
        ):
            rosters[row.game_key, row.team].add(row.player)
    lineups = get_lineups_at_actions(repaired, teams_by_game)
    assert lineups and all(
        len(lineup) == min(5, len(rosters[key[:2]])) for key, lineup in lineups.items()
    )


def test_misspelt_or_decomposed_name_adds_no_substitution(spark):
    # Each synthetic misspelling affects one row. The teammates kim and kit differ by one character but are both real.
    names = {"a": "kim", "b": "kit", "f": "돌바호"}
    valid_plays = [
        {**play, "player": names.get(play["player"], play["player"])}
        for play in VALID_GAME_LOG
    ]
    misspellings = {
        "changed": (10, "kin"),
        "added": (12, "kimm"),
        "decomposed": (15, unicodedata.normalize("NFD", "돌바호")),
    }
    plays = [
        {
            **play,
            "game_key": key,
            **({"player": spelling} if index == error_index else {}),
        }
        for key, (error_index, spelling) in misspellings.items()
        for index, play in enumerate(valid_plays)
    ]
    repaired = repair_lineups(
        make_df(spark, "plays", plays),
        make_df(spark, "games", [(key, "A", "B") for key in misspellings]),
    )
    assert values(repaired, "game_key", "seq", "player", "repair") == [
        (
            key,
            play["seq"],
            play["player"],
            "respelt_name" if index == error_index else None,
        )
        for key, (error_index, _) in sorted(misspellings.items())
        for index, play in enumerate(valid_plays)
    ]


def test_typo_in_long_name_is_corrected(spark):
    name = "abcdefghij" * 20
    plays = log(
        ";".join(
            f"1Q 05:00 A {player} steals"
            for player in (name, name, name, name[1:], "x" * 100_000)
        )
    )
    assert values(resolve_game_spellings(make_df(spark, "plays", plays)), "meant") == [
        name,
        name,
        "x" * 100_000,
    ]


def _simulate_game(rng, game_key):
    """Return an error-free synthetic game log and both teams' true lineups at each action."""
    rosters, entries, true_lineups = {"A": "abcdefghij", "B": "qrstuvwxyz"}, [], {}
    for period in ("1Q", "2Q", "3Q", "4Q"):
        lineups = {team: rng.sample(roster, 5) for team, roster in rosters.items()}
        entries += [
            f"{period} 10:00 {team} {player} IN"
            for team in lineups
            for player in lineups[team]
        ]
        for _ in range(100):
            team, slot = rng.choice("AB"), rng.randrange(5)
            if rng.random() < 0.08:
                entries.append(f"{period} 05:00 {team} {lineups[team][slot]} OUT")
                lineups[team][slot] = rng.choice(
                    [player for player in rosters[team] if player not in lineups[team]]
                )
                entries.append(f"{period} 05:00 {team} {lineups[team][slot]} IN")
            else:
                entries.append(f"{period} 05:00 {team} {lineups[team][slot]} fouls")
                true_lineups |= {
                    (game_key, side, len(entries)): set(lineup)
                    for side, lineup in lineups.items()
                }
        entries += [
            f"{period} 00:00 {team} {player} OUT"
            for team in lineups
            for player in lineups[team]
        ]
    return log(";".join(entries), game_key), true_lineups


def test_recovers_true_lineups_with_ten_percent_of_substitutions_missing(spark):
    rng = Random(7)
    keys = [f"S1N{number}" for number in range(20)]
    logs, true_lineups = zip(*[_simulate_game(rng, key) for key in keys])
    incomplete_plays = [
        play
        for plays in logs
        for play in plays
        if "sub" not in play or rng.random() >= 0.1
    ]
    repaired = repair_lineups(
        make_df(spark, "plays", incomplete_plays),
        make_df(spark, "games", [(key, "A", "B") for key in keys]),
    )
    result = get_lineups_at_actions(repaired.collect(), dict.fromkeys(keys, "AB"))
    assert {len(lineup) for lineup in result.values()} == {5}
    assert sum(
        result[key] == lineup
        for expected in true_lineups
        for key, lineup in expected.items()
    ) >= 0.97 * len(result)
