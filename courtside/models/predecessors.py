"""Find each tenure's most likely same-name predecessor using branch-and-bound search.

Matches are ranked lexicographically by a *cost vector*: whole years between the tenures, whether they
lack a matching jersey, the chi-squared distance between their styles, and the earlier tenure's rank.
Each task splits the earlier tenures into cells by last game and style. A cell is pruned unless its cost
lower bound beats the tenure's best match so far, so the result is identical to an all-pairs search.
"""

import itertools
from dataclasses import dataclass

import numpy as np

# Two styles differ if a chi-squared test on their counts is significant (7 degrees of freedom, p = 0.001)
# and the effect size is too large to be explained by one player's drift over a long career.
_CHI_SQUARED_LIMIT = 24.3
_MIN_EFFECT_SIZE = 0.05

# Minimum sample size: with fewer plays, a style cannot distinguish between players.
_MIN_STYLE_EVENTS = 30

_TENURES_PER_CELL = 8
NO_JERSEY = -1

# Cells are split by date until they span about this many days, then by style.
_SEASON_DAYS = 150


@dataclass(frozen=True)
class Tenures:
    """Same-name tenures as parallel arrays. Dates and jerseys are integer-encoded; each style is a row of event counts."""

    rank: np.ndarray
    first_day: np.ndarray
    last_day: np.ndarray
    jersey: np.ndarray
    style: np.ndarray

    def __getitem__(self, index) -> "Tenures":
        return Tenures(*(values[index] for values in vars(self).values()))

    def sizes(self) -> np.ndarray:
        return self.style.sum(axis=-1)

    def shares(self) -> np.ndarray:
        return _safe_divide(self.style, self.sizes()[..., None])


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return dividend / np.where(divisor > 0, divisor, np.inf)


def _chi_squared(
    tenures: Tenures, other_style: np.ndarray, other_size: np.ndarray
) -> np.ndarray:
    size = tenures.sizes()[..., None]
    diffs = tenures.style * other_size - other_style * size
    return _safe_divide(
        diffs**2, (tenures.style + other_style) * size * other_size
    ).cumsum(axis=-1)[..., -1]


def _build_cost_vectors(
    is_feasible: np.ndarray, gap_days: np.ndarray, *tiebreakers: np.ndarray
) -> np.ndarray:
    gap_years = np.where(is_feasible, np.maximum(gap_days, 0) // 365, np.inf)
    return np.stack(np.broadcast_arrays(gap_years, *tiebreakers), axis=-1)


def doubts(later: Tenures, earlier: Tenures, has_namesakes: bool) -> np.ndarray:
    """Compute the cost vector of every (later, earlier) pair. The first element is infinite for infeasible pairs."""
    later = later[:, None]
    chi_squared = _chi_squared(later, earlier.style, earlier.sizes()[:, None])
    threshold = np.maximum(
        _CHI_SQUARED_LIMIT, _MIN_EFFECT_SIZE * (later.sizes() + earlier.sizes())
    )
    both_have_jerseys = (later.jersey != NO_JERSEY) & (earlier.jersey != NO_JERSEY)
    same_jersey = both_have_jerseys & (later.jersey == earlier.jersey)
    gap_days = later.first_day - earlier.last_day
    is_feasible = (earlier.rank < later.rank) & (chi_squared <= threshold)
    if has_namesakes:
        has_enough_events = (
            np.minimum(later.sizes(), earlier.sizes()) >= _MIN_STYLE_EVENTS
        )
        is_feasible &= (gap_days > 0) & np.where(
            both_have_jerseys, same_jersey, has_enough_events
        )
    return _build_cost_vectors(
        is_feasible, gap_days, ~same_jersey, chi_squared, earlier.rank
    )


def _cost_lower_bounds(
    later: Tenures, cell: Tenures, has_namesakes: bool, same_jersey: bool
) -> np.ndarray:
    """Return each later tenure's cost lower bound over the cell's tenures whose jersey match equals ``same_jersey``."""
    sizes = later.sizes()
    cell_shares = cell.shares()
    cell_sizes = cell.sizes()
    # The statistic grows with the other tenure's size and the difference in each share. The 0.999 allows for rounding error.
    nearest_shares = np.clip(
        later.shares(), cell_shares.min(axis=0), cell_shares.max(axis=0)
    )
    chi_squared = 0.999 * _chi_squared(
        later, nearest_shares * cell_sizes.min(), cell_sizes.min()
    ).round(9)
    threshold = np.maximum(
        _CHI_SQUARED_LIMIT, _MIN_EFFECT_SIZE * (sizes + cell_sizes.max())
    )
    is_feasible = (cell.rank.min() < later.rank) & (chi_squared <= threshold)
    if has_namesakes:
        has_enough_events = np.minimum(sizes, cell_sizes.max()) >= _MIN_STYLE_EVENTS
        is_jersey_missing = (later.jersey == NO_JERSEY) | (
            cell.jersey == NO_JERSEY
        ).any()
        is_feasible &= (later.first_day > cell.last_day.min()) & (
            same_jersey | is_jersey_missing & has_enough_events
        )
    return _build_cost_vectors(
        is_feasible,
        later.first_day - cell.last_day.max(),
        not same_jersey,
        chi_squared,
        cell.rank.min(),
    )


def _is_lower_cost(costs: np.ndarray, other: np.ndarray) -> np.ndarray:
    first_diff_idx = (costs != other).argmax(axis=1)[:, None]
    return (
        np.isfinite(costs[:, 0])
        & np.take_along_axis(costs < other, first_diff_idx, axis=1)[:, 0]
    )


def _split_cell(cell: Tenures) -> list[Tenures]:
    """Split a cell at the midpoint of its widest dimension, or by rank if all its tenures have the same features."""
    features = np.column_stack(
        [
            cell.last_day / _SEASON_DAYS,
            np.log1p(cell.sizes()) / 2,
            np.sqrt(cell.shares()),
        ]
    )
    split_feature = features[:, np.ptp(features, axis=0).argmax()]
    split_feature = split_feature if np.ptp(split_feature) > 1e-6 else cell.rank
    is_below = split_feature < (split_feature.min() + split_feature.max()) / 2
    return [cell[is_below], cell[~is_below]]


def find_min_match_costs(
    later: Tenures, earlier: Tenures, has_namesakes: bool
) -> np.ndarray:
    """Return each later tenure's minimum cost vector, which ends with its match's rank or starts with infinity if unmatched."""
    best_costs = np.full((len(later.rank), 4), np.inf)

    def search(
        indices: np.ndarray, cell: Tenures, same_jersey: bool, is_greedy: bool
    ) -> None:
        if not len(indices):
            return
        if len(cell.rank) <= _TENURES_PER_CELL:
            costs = doubts(later[indices], cell, has_namesakes)
            costs = costs[
                np.arange(len(indices)),
                np.lexsort(np.moveaxis(costs, 2, 0)[::-1])[:, 0],
            ]
            best_costs[indices] = np.where(
                _is_lower_cost(costs, best_costs[indices])[:, None],
                costs,
                best_costs[indices],
            )
            return
        children = _split_cell(cell)
        lower_bounds = [
            _cost_lower_bounds(later[indices], child, has_namesakes, same_jersey)
            for child in children
        ]
        preferred_side = _is_lower_cost(lower_bounds[1], lower_bounds[0])
        for side in (0, 1):
            should_visit = _is_lower_cost(lower_bounds[side], best_costs[indices]) & (
                preferred_side == side if is_greedy else True
            )
            search(indices[should_visit], children[side], same_jersey, is_greedy)

    # Run a greedy descent first: it gives most tenures an initial match that prunes nearly all other candidates.
    if len(earlier.rank) > _TENURES_PER_CELL:
        for jersey, is_greedy in itertools.product(
            np.setdiff1d(earlier.jersey, NO_JERSEY), (True, False)
        ):
            search(
                np.flatnonzero(later.jersey == jersey),
                earlier[earlier.jersey == jersey],
                True,
                is_greedy,
            )
        search(np.arange(len(best_costs)), earlier, same_jersey=False, is_greedy=True)
    search(np.arange(len(best_costs)), earlier, same_jersey=False, is_greedy=False)
    return best_costs
