"""Independent groups are fitted in parallel and get the same ratings as with the join-based solver."""

from unittest import mock

import pytest

from courtside.models import ratings, ridge
from courtside.sources.tables import read_tables
from tests.rows import create_group_limit_session, make_df, values


def test_normal_sized_seasons_avoid_per_iteration_shuffle(spark, data_root):
    with mock.patch.object(ridge, "_normal_equations", side_effect=AssertionError):
        result = ratings.adjusted_plus_minus(
            *read_tables(spark, f"{data_root}/sf0.001", "plays", "games")
        )
    assert any(values(result, "rating"))


def test_only_oversized_groups_use_join_based_solver(spark):
    schema = "league string, weight double, target double, members array<struct<member: string, sign: int>>"
    observations = [("large", 1, 9, [("a", 1), ("b", -1)])] * 2 + [
        ("small", 2, 9, [("c", 1), ("d", -1)])
    ]
    with mock.patch.object(
        ridge, "_normal_equations", wraps=ridge._normal_equations
    ) as normal_equations_spy:
        result = ridge.fit_ridge(
            make_df(create_group_limit_session(spark, 2), schema, observations),
            5,
            ["league"],
        )
    assert values(normal_equations_spy.call_args.args[0], "league") == [
        "large",
        "large",
    ]
    assert dict(values(result)) == pytest.approx({"a": 2, "b": -2, "c": 2, "d": -2})
