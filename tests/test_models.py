"""Check fitted models against brute-force solutions and on held-out data. All leagues are synthetic."""

from datetime import date, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest

from courtside.models import assist_network, forecasts, identities, ratings, styles
from courtside.models.neighbours import nearest_neighbours
from courtside.models.ridge import fit_ridge
from courtside.operators import names, sketches
from courtside.plans.definitions import load_definition
from courtside.sources.tables import read_table, read_tables
from tests.odd_tables import write_edge_case_tables
from tests.rows import log, create_group_limit_session, make_df, values
from tests.sql_check import run_sql

SPLIT_DATE = date(2023, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root, tmp_path_factory):
    return (
        write_edge_case_tables(tmp_path_factory.mktemp("odd"))
        if request.param == "odd"
        else f"{data_root}/sf0.01"
    )


def run_reference_query(name, data_dir) -> pd.DataFrame:
    return run_sql(load_definition(name), data_dir).to_pandas()


def test_power_ratings_satisfy_normal_equations(spark, sample):
    result = (
        ratings.team_power_ratings(*read_tables(spark, sample, "plays", "games"))
        .toPandas()
        .set_index("team")
    )
    games = run_reference_query("team_results", sample).eval(
        "margin = scored - conceded"
    )
    teams = games.assign(pull=games.margin + games.opponent.map(result.rating)).groupby(
        "team"
    )
    result = result.loc[teams.size().index]
    np.testing.assert_allclose(
        (teams.size() + 5) * result.rating, teams.pull.sum(), atol=1e-3
    )
    np.testing.assert_allclose(
        result[["games", "avg_margin"]], teams.margin.agg(["size", "mean"])
    )


def test_adjusted_plus_minus_matches_dense_solution(spark, sample):
    result = ratings.adjusted_plus_minus(
        *read_tables(spark, sample, "plays", "games")
    ).toPandas()
    sides = run_reference_query("segment_sides", sample).query("seconds > 0")
    sides = sides[
        sides.players.map(len)
        .eq(5)
        .groupby([sides.game_key, sides.start_seq])
        .transform("all")
    ]
    rows = sides.explode("players").assign(sign=lambda df: np.where(df.at_home, 1, -1))
    assert len(result) == len(rows.groupby(["season_key", "team", "players"]))
    for season, season_rows in rows.groupby("season_key"):
        x = season_rows.pivot_table(
            "sign", ["game_key", "start_seq"], ["team", "players"], fill_value=0
        )
        home = sides[sides.at_home].set_index(["game_key", "start_seq"]).loc[x.index]
        weighted = x.to_numpy().T * (home.seconds / 60).to_numpy()
        y = (2400 * (home.points_for - home.points_against) / home.seconds).to_numpy()
        expected = np.linalg.solve(
            weighted @ x.to_numpy() + 500 * np.eye(x.shape[1]), weighted @ y
        )
        season_ratings = (
            result[result.season_key == season]
            .set_index(["team", "player"])
            .loc[x.columns]
        )
        np.testing.assert_allclose(season_ratings.rating, expected, atol=1e-4)
        np.testing.assert_array_equal(
            season_ratings.seconds, home.seconds.to_numpy() @ x.abs().to_numpy()
        )


@pytest.mark.parametrize(
    ("meetings", "expected"),
    [([], []), ([(1, 0)], [0, 0]), ([(1, 9), (1, 9)], [2, -2])],
)
def test_ridge_handles_empty_tied_and_repeated_observations(spark, meetings, expected):
    schema = (
        "weight double, target double, members array<struct<member: string, sign: int>>"
    )
    observations = make_df(
        spark, schema, [(*meeting, [("a", 1), ("b", -1)]) for meeting in meetings]
    )
    assert [
        rating for _, rating in values(fit_ridge(observations, 5))
    ] == pytest.approx(expected)


def _assert_page_rank(result: pd.DataFrame, pairs: pd.DataFrame, damping: float):
    for key, players in result.groupby(["season_key", "team"]):
        team_pairs = pairs[(pairs.season_key == key[0]) & (pairs.team == key[1])]
        assert set(players.player) == {*team_pairs.passer, *team_pairs.scorer}
        adjacency = (
            team_pairs.pivot_table("assists", "passer", "scorer")
            .reindex(players.player, columns=players.player)
            .fillna(0)
        )
        n_players = len(players)
        transition = (adjacency / adjacency.sum()).fillna(1 / n_players).to_numpy()
        expected = np.linalg.solve(
            np.eye(n_players) - damping * transition,
            np.full(n_players, (1 - damping) / n_players),
        )
        np.testing.assert_allclose(players.score, expected, rtol=5e-5)
        np.testing.assert_array_equal(
            players[["assists_given", "assists_received"]].T,
            [adjacency.sum(axis=1), adjacency.sum()],
        )


def test_assist_ranks_match_dense_solution(spark, sample):
    result = assist_network.assist_network_rank(
        read_table(spark, sample, "plays")
    ).toPandas()
    _assert_page_rank(result, run_reference_query("assist_pairs", sample), 0.85)


def test_large_assist_network_is_ranked_with_joins(spark):
    passes = ["ab", "ba", "cb", "db", "dc"]
    plays = log(
        ";".join(
            f"1Q 05:00 A {scorer} fg2_made; 1Q 05:00 A {passer} assists"
            for passer, scorer in passes
        )
    )
    result = assist_network.assist_network_rank(
        make_df(create_group_limit_session(spark, 4), "plays", plays), damping=0.2
    )
    pairs = pd.DataFrame(map(tuple, passes), columns=["passer", "scorer"]).assign(
        season_key="S1N", team="A", assists=1
    )
    _assert_page_rank(result.toPandas(), pairs, 0.2)


def test_nearest_neighbours_are_exact_with_many_duplicate_points(spark):
    rng = np.random.default_rng(5)
    vectors = np.vstack([rng.dirichlet(np.ones(8), 400), np.full((200, 8), 0.125)])
    owners = np.concatenate([rng.integers(0, 60, 400), np.zeros(197, int), [1, 1, 2]])
    rows = zip(range(600), owners.tolist(), vectors.tolist())
    points = make_df(spark, "id long, owner long, vector array<double>", rows)
    result = (
        nearest_neighbours(points, 5, cell_size=20)
        .toPandas()
        .sort_values(["id", "rank_no"])
    )

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    distances[owners[:, None] == owners] = np.inf
    np.testing.assert_allclose(
        result.distance.to_numpy().reshape(600, 5),
        np.sort(distances)[:, :5],
        atol=1e-12,
    )
    np.testing.assert_allclose(
        result.distance, distances[result.id, result.other_id], atol=1e-12
    )
    assert not result.duplicated(["id", "other_id"]).any()


def _make_specialist_plays_df(spark, *player_seasons):
    plays = [
        play
        for key, player, action in player_seasons
        for play in log(f"1Q 05:00 A {player} {action};" * 30, key)
    ]
    return make_df(
        spark,
        "plays",
        plays + log("1Q 05:00 A rare steals; 1Q 05:00 A - steals", "S9N1"),
    )


def test_similar_players_excludes_own_seasons(spark):
    plays = _make_specialist_plays_df(
        spark, ("S1N1", "a", "steals"), ("S2N1", "a", "steals"), ("S1N2", "b", "blocks")
    )
    assert (
        values(styles.similar_players(plays), "player", "other_player")
        == [("a", "b")] * 2 + [("b", "a")] * 2
    )


@pytest.fixture(scope="module")
def four_styles():
    """Return plays where each player favours one of four actions, plus duplicates, a timeout and an unknown action."""
    rng = Random(8)
    plays = log("1Q 05:00 A - timeout; 1Q 05:00 A p0 속공", "S9N1")
    actions = [flags[0] for flags in styles.STYLE_FLAGS.values()]
    for number in range(120):
        player_actions = rng.choices(
            actions + [actions[number % 4]] * 8, k=rng.randrange(25, 60)
        )
        plays += log(
            ";".join(
                f"1Q 05:00 A p{number % 60} {action}" for action in player_actions
            ),
            f"S{number // 60}N{number}",
        )
    return plays + plays[:500]


def test_similar_players_matches_brute_force_search(spark, four_styles):
    plays = pd.DataFrame(four_styles).drop_duplicates().query("game_key != 'S9N1'")
    counts = pd.crosstab([plays.game_key.str[:3], plays.player], plays.action)
    profiles = counts.div(counts.sum(axis=1), axis=0)[counts.sum(axis=1) >= 30]
    result = (
        styles.similar_players(make_df(spark, "plays", four_styles))
        .toPandas()
        .sort_values("rank_no")
    )
    assert len(result) == 5 * len(profiles)
    for key, neighbours in result.groupby(["season_key", "player"]):
        distances = (
            (profiles.drop(key[1], level="player") - profiles.loc[key]) ** 2
        ).sum(axis=1) ** 0.5
        neighbour_keys = list(zip(neighbours.other_season_key, neighbours.other_player))
        np.testing.assert_allclose(
            [neighbours.distance, distances[neighbour_keys]],
            [distances.nsmallest(5)] * 2,
        )


def test_archetype_clusters_are_compact_converged_and_deterministic(spark, four_styles):
    plays = make_df(spark, "plays", four_styles)
    result = (
        styles.player_archetypes(plays)
        .toPandas()
        .merge(styles.style_profiles(plays).toPandas())
    )
    vectors = np.stack(result.vector)
    centroids = np.stack(
        [
            vectors[result.archetype == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(result.distance, distances.min(axis=1))
    assert (result.distance**2).sum() <= 0.6 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()
    repartitioned_result = (
        styles.player_archetypes(plays.repartition(5)).drop("distance").toPandas()
    )
    assert len(result.merge(repartitioned_result)) == len(result)


def test_each_style_gets_own_cluster_when_few_are_distinct(spark):
    plays = _make_specialist_plays_df(
        spark, ("S1N1", "a", "steals"), ("S2N1", "c", "steals"), ("S1N2", "b", "blocks")
    )
    result = styles.player_archetypes(plays)
    assert values(result, "player", "archetype", "distance") == [
        ("a", 1, 0),
        ("b", 0, 0),
        ("c", 1, 0),
    ]


@pytest.fixture(scope="module")
def league():
    """Return plays and games where higher-numbered teams are stronger and higher-numbered players shoot more."""
    rng, plays, games = Random(6), [], []
    for number in range(240):
        key, teams = f"S1N{number}", rng.sample(range(1, 7), 2)
        baskets = []
        for minute in range(40):
            (team,), (player,) = rng.choices(
                teams, [4 + team for team in teams]
            ), rng.choices("123", [1, 3, 9])
            baskets.append(
                f"{minute // 10 + 1}Q 0{9 - minute % 10}:00 T{team} p{player} fg2_made"
            )
        plays += log(";".join(baskets), key)
        games.append(
            (
                key,
                *[f"T{team}" for team in teams],
                f"{SPLIT_DATE + timedelta(number // 2 - 60):%Y.%m.%d}",
            )
        )
    plays += log("OT --:-- New p1 ft_made; 9Q 99:99 T1 - fg3_made", "S1N998") + log(
        "1Q 01:00 T1 p1 ft_made", "S1N999"
    )
    return plays, [
        *games,
        ("S1N998", "New", "T1", "2024.01.01"),
        ("S1N999", "T1", "T2", None),
    ]


FORECASTS = [
    (forecasts.win_probability, "p_home_win", "home_won", 0.7),
    (forecasts.game_winner_forecast, "p_home_win", "home_won", 0.9),
    (forecasts.player_points_forecast, "predicted_points", "points", 0.5),
]


@pytest.mark.parametrize(("forecast", "predicted", "actual", "max_ratio"), FORECASTS)
def test_forecasts_beat_mean_baseline_without_data_leakage(
    spark, league, forecast, predicted, actual, max_ratio
):
    plays, games = league
    result = forecast(
        make_df(spark, "plays", plays), make_df(spark, "games", games), SPLIT_DATE
    ).toPandas()
    training = result[~result.held_out]
    held_out = result[result.held_out]
    assert result[predicted].between(0, 1 if actual == "home_won" else 100).all()
    mse = ((held_out[predicted] - held_out[actual]) ** 2).mean()
    assert mse <= max_ratio * ((training[actual].mean() - held_out[actual]) ** 2).mean()

    key, *_, cutoff_date = games[160]
    overtime_plays = [
        {**plays[160 * 40], "seq": 100 + n, "period": "OT"} for n in range(50)
    ]
    games_to_date = [game for game in games if (game[3] or cutoff_date) <= cutoff_date]
    perturbed = forecast(
        make_df(spark, "plays", plays + overtime_plays),
        make_df(spark, "games", games_to_date),
        SPLIT_DATE,
    ).toPandas()
    joined = result.merge(
        perturbed,
        on=[name for name in ("game_key", "seq", "team", "player") if name in result],
    )
    assert key in set(joined.game_key)
    np.testing.assert_allclose(
        joined[f"{predicted}_x"], joined[f"{predicted}_y"], rtol=1e-12
    )


@pytest.mark.parametrize(("forecast", "predicted"), [case[:2] for case in FORECASTS])
def test_forecasts_handle_zero_or_one_training_game(spark, forecast, predicted):
    plays = make_df(spark, "plays", log("1Q 05:00 A a ft_made; 1Q 04:00 B b fouls"))
    games = make_df(spark, "games", [("S1N1", "A", "B", "2023.06.01")])
    assert set(values(forecast(plays, games, SPLIT_DATE), predicted)) == {
        0.5 if predicted == "p_home_win" else 0
    }
    assert all(
        0 <= value <= 1
        for value in values(forecast(plays, games, date(2024, 1, 1)), predicted)
    )


def test_teammate_names_one_edit_apart_are_only_merged_transitively(spark):
    games = {
        "G1": ["kim", "kin", "abc", "abd"],
        "G2": ["kin", "kix", "abc", "ab"],
        "G3": ["kix", "KIM ", "ac"],
    }
    rows = [
        (key, "A", player, len(player))
        for key, players in games.items()
        for player in players
    ]
    rows.append(("G4", "B", "abe", 1))
    result = names.group_spellings(
        make_df(
            spark, "game_key string, team string, player string, n_plays long", rows
        )
    )
    assert dict(values(result, "player", "canonical_name")) == {
        **dict.fromkeys(["kim", "kin", "kix", "KIM "], "kin"),
        **{name: name for name in ("abc", "abd", "abe", "ab", "ac")},
    }


def test_distinguishes_transfers_from_same_name_players(spark):
    appearances = [
        ("A", "Mover", "steals", "1", "2019.11.01"),
        ("A", "mover ", "steals", "1", "2019.11.05"),
        ("B", "Mover", "steals", "2", "2020.11.01"),
        ("A", "Mover", "steals", "1", "2021.11.01"),
        ("A", "Unalike", "steals", "3", "2019.11.01"),
        ("B", "Unalike", "blocks", "3", "2020.11.01"),
        ("A", "Common", "steals", "4", "2019.11.01"),
        ("A", "Common", "steals", "4", "2020.02.01"),
        ("B", "Common", "steals", "5", "2019.12.01"),
        ("C", "Common", "steals", "5", "2020.12.01"),
        ("C", "Undated", "steals", "6", None),
        ("C", "팀", "turnovers", None, "2020.12.01"),
    ]
    headers = [("No", "No.1"), ("Name", "Name")]
    plays = []
    rosters = []
    games = []
    for number, (team, player, action, jersey, game_date) in enumerate(appearances):
        plays += [
            {**play, "player": player}
            for play in log(f"1Q 05:00 {team} p {action};" * 20, f"S1N{number}")
        ]
        rosters.append((f"S2N{number}", "home", "roster", 0, headers, [jersey, player]))
        games += [(f"S{stage}N{number}", team, "Z", game_date) for stage in (1, 2)]
    plays = make_df(spark, "plays", plays)
    result = identities.player_identities(
        plays, make_df(spark, "box_rows", rosters), make_df(spark, "games", games)
    )

    people = (
        result.toPandas()
        .assign(tenure=lambda df: df.team + ":" + df.player)
        .groupby("person_id")
        .tenure
    )
    assert sorted(sorted(tenures) for _, tenures in people) == [
        ["A:Common"],
        ["A:Mover", "A:mover ", "B:Mover"],
        ["A:Unalike"],
        ["B:Common", "C:Common"],
        ["B:Unalike"],
        ["C:Undated"],
    ]
    career = identities.player_careers(plays, result).where("person_name = 'Mover'")
    assert values(career, "teams", "games", "steals") == [(2, 4, 80)]


def test_matches_transfer_without_jersey_among_hundreds_of_same_name_players(spark):
    namesakes = [(f"T{number}", "blocks", "2020.11.01") for number in range(300)]
    tenures = [
        ("From", "steals", "2019.11.01"),
        *namesakes,
        ("To", "steals", "2021.11.01"),
    ]
    plays, games = [], []
    for number, (team, action, game_date) in enumerate(tenures):
        plays += log(f"1Q 05:00 {team} Common {action};" * 30, f"S1N{number}")
        games.append((f"S1N{number}", team, "Z", game_date))
    tables = (
        make_df(spark, "plays", plays),
        make_df(spark, "box_rows", []),
        make_df(spark, "games", games),
    )
    person_id_by_team = dict(
        values(identities.player_identities(*tables), "team", "person_id")
    )
    assert person_id_by_team["From"] == person_id_by_team["To"]
    assert len(set(person_id_by_team.values())) == len(namesakes) + 1


def test_resolves_identities_when_every_name_is_shared(spark):
    """Three people share each name and change teams in different years, and half of them have no known jersey."""
    rng = Random(9)
    actions = [flags[0] for flags in styles.STYLE_FLAGS.values()]
    plays, rosters, games, true_ids = [], [], [], {}
    for person in range(60):
        name, action_weights = "abcdefghijklmnopqrst"[person // 3] * 4, [
            rng.expovariate(1) for _ in actions
        ]
        team = f"T{person}"
        for year in range(2018, 2023):
            team = f"T{person}-{year}" if rng.random() < 0.5 else team
            true_ids[team, name] = person
            for game_date in (f"{year}.11.{rng.randint(10, 28)}", f"{year + 1}.03.01"):
                games.append((key := f"S1N{len(games)}", team, "Z", game_date))
                player_actions = rng.choices(actions, action_weights, k=40)
                plays += log(
                    ";".join(
                        f"1Q 05:00 {team} {name} {action}" for action in player_actions
                    ),
                    key,
                )
                if person % 2:
                    rosters.append(
                        (
                            key,
                            "home",
                            "roster",
                            0,
                            [("No", "No.1"), ("Name", "Name")],
                            [str(person), name],
                        )
                    )
    tables = (
        make_df(spark, "plays", plays),
        make_df(spark, "box_rows", rosters),
        make_df(spark, "games", games),
    )
    resolved_ids = {
        row[:2]: row[2]
        for row in values(
            identities.player_identities(*tables), "team", "player", "person_id"
        )
    }

    true_pairs, resolved_pairs = (
        {(a, b) for a, b in combinations(true_ids, 2) if ids[a] == ids[b]}
        for ids in (true_ids, resolved_ids)
    )
    assert len(true_pairs & resolved_pairs) >= 0.95 * max(
        len(true_pairs), len(resolved_pairs)
    )


def test_approx_distinct_counts_are_within_tolerance(spark, sample):
    playerless_df = make_df(spark, "plays", log("1Q 05:00 Nobody - timeout"))
    result = sketches.approx_team_distincts(
        read_table(spark, sample, "plays").union(playerless_df)
    )
    estimates = {row[1]: row[2:] for row in values(result)}
    assert estimates.pop("Nobody") == (1, 0, 0)
    exact_counts = run_sql(
        """SELECT coalesce(team, '') AS team, count(DISTINCT game_key) AS games,
            count(DISTINCT team || '|' || player) AS players,
            count(DISTINCT game_key || '|' || team || '|' || player) AS appearances
        FROM plays GROUP BY ROLLUP (team)""",
        sample,
    )
    assert len(estimates) == len(exact_counts)
    for team, *counts in exact_counts.to_pandas().itertuples(index=False):
        assert estimates[team] == pytest.approx(counts, rel=0.03)


def test_approx_distinct_counts_are_zero_for_empty_input(spark):
    assert values(sketches.approx_team_distincts(make_df(spark, "plays", []))) == [
        ("all", "", 0, 0, 0)
    ]


def test_approx_quantiles_are_within_rank_tolerance(spark, sample):
    games = run_reference_query("player_totals", sample).query("scope == 'TOTAL'")
    result = values(
        sketches.approx_scoring_quantiles(read_table(spark, sample, "plays"))
    )
    assert len(result) == games.team.nunique() + 1
    for grain, team, n_values, *estimates in result:
        points = games.points if grain == "all" else games.points[games.team == team]
        assert n_values == len(points)
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            assert (
                (points < estimate).mean() - 0.002
                <= quantile
                <= (points <= estimate).mean() + 0.002
            )
