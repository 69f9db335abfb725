"""Tests for the predecessor search, using synthetic tenures that all share one player name."""

import numpy as np
import pytest

from courtside.models import predecessors
from courtside.models.predecessors import (
    NO_JERSEY,
    Tenures,
    find_min_match_costs,
    doubts,
)


def _make_tenures(n_people: int, max_events: int = 400) -> Tenures:
    """Generate three seasons per person with a per-person action distribution. About half the jerseys are unknown."""
    rng = np.random.default_rng(n_people)
    person, season = np.divmod(np.arange(3 * n_people), 3)
    first_day = 365 * (rng.integers(4, size=n_people)[person] + season) + rng.integers(
        30, size=len(person)
    )
    jersey = np.where(rng.random(len(person)) < 0.5, person % 50, NO_JERSEY)
    action_probs = rng.dirichlet(np.ones(8), n_people)[person]
    action_counts = rng.multinomial(
        rng.integers(max_events, size=len(person)), action_probs
    ).astype(float)
    rank = np.argsort(np.argsort(first_day, kind="stable"))
    return Tenures(
        rank,
        first_day,
        first_day + rng.integers(120, 160, size=len(person)),
        jersey,
        action_counts,
    )


@pytest.mark.parametrize("max_events", [3, 400])
@pytest.mark.parametrize("has_namesakes", [True, False])
def test_min_match_costs_equal_brute_force_search(has_namesakes, max_events):
    tenures = _make_tenures(200, max_events)
    expected = [min(row) for row in doubts(tenures, tenures, has_namesakes).tolist()]
    result = find_min_match_costs(tenures, tenures, has_namesakes).tolist()
    assert [row[0] < np.inf and row for row in result] == [
        row[0] < np.inf and row for row in expected
    ]


def test_pair_comparisons_grow_subquadratically(monkeypatch):
    n_pairs = []

    def match_cost_spy(later, earlier, has_namesakes):
        n_pairs[-1] += len(later.rank) * len(earlier.rank)
        return doubts(later, earlier, has_namesakes)

    monkeypatch.setattr(predecessors, "doubts", match_cost_spy)
    for tenures in map(_make_tenures, (500, 2500)):
        n_pairs.append(0)
        find_min_match_costs(tenures, tenures, has_namesakes=True)
    assert n_pairs[1] < 10 * n_pairs[0]
