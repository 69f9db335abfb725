"""Singular values and right singular vectors of a small square matrix, computed by bidiagonalization.

The matrix is never multiplied by its transpose, so small singular values retain their precision alongside
large ones. The algorithm follows Golub and Kahan (1965), Fernando and Parlett (1994), and Dhillon and
Parlett (2004).
"""

from dataclasses import dataclass

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)

# Vectors need explicit reorthogonalization when the relative gap between their squared singular values is below this.
_CLUSTER_GAP = 1e-3

# Offset the shift from a repeated value so inverse iteration amplifies all directions of its eigenspace equally.
_PERTURBATION = 256 * EPSILON


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that reflects ``vector`` onto the first axis, or zero if already on it."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the diagonal and superdiagonal of ``U' matrix V``, and ``V``, using two-sided Householder reflections."""
    work = matrix.astype(np.float64)
    right_basis = np.eye(len(matrix))
    for step in range(len(matrix) - 1):
        normal = _householder_vector(work[step:, step])
        work[step:, step:] -= np.outer(2 * normal, normal @ work[step:, step:])
        normal = _householder_vector(work[step, step + 1 :])
        for columns in (work[step:, step + 1 :], right_basis[:, step + 1 :]):
            columns -= np.outer(columns @ normal, 2 * normal)
    return work.diagonal().copy(), work.diagonal(1).copy(), right_basis


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float], float] | None:
    """Run one dqds sweep, lowering every eigenvalue by ``shift``.

    Return the new qd array and an upper bound on its smallest eigenvalue, or None if a pivot is negative.
    """
    new_q, new_e = [], []
    pivot = min_pivot = q[0] - shift
    for off_diagonal, next_q in zip(e, q[1:]):
        if pivot < 0:
            return None
        total = pivot + off_diagonal
        new_q.append(total)
        new_e.append(next_q * (off_diagonal / total))
        pivot = next_q * (pivot / total) - shift
        min_pivot = min(min_pivot, pivot)
    return None if pivot < 0 else ([*new_q, pivot], new_e, min_pivot)


def squared_singular_values(
    diagonal: np.ndarray, superdiagonal: np.ndarray
) -> np.ndarray:
    """Return a bidiagonal matrix's squared singular values in descending order, to high relative accuracy.

    Shifts approach a block's smallest eigenvalue, more aggressively after each successful sweep, until the
    block splits.
    """
    values = []
    blocks = [((diagonal**2).tolist(), (superdiagonal**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        upper_bound, safety_margin = 0.0, 0.25
        while e and min(e) > EPSILON**2 * total_shift:
            shift = upper_bound * (1 - safety_margin)
            if sweep_result := _dqds_sweep(q, e, shift):
                (q, e, upper_bound), total_shift, safety_margin = (
                    sweep_result,
                    total_shift + shift,
                    safety_margin / 8,
                )
            else:
                upper_bound, safety_margin = shift / 2, 0.25
        if e:
            split = e.index(min(e))
            blocks += [
                (q[: split + 1], e[:split], total_shift),
                (q[split + 1 :], e[split + 1 :], total_shift),
            ]
        else:
            values.append(q[0] + total_shift)
    return np.sort(values)[::-1]


@dataclass(frozen=True)
class _Twisted:
    """Twisted factorization of ``B'B - shift * I``.

    Elimination runs from the top and bottom towards the twist index, the row where the matrix is closest
    to singular. Each step is a tuple of (row, adjacent row nearer the twist, elimination multiplier).
    """

    twist: int
    steps: list[tuple[int, int, float]]
    pivots: np.ndarray

    @classmethod
    def of(
        cls, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float
    ) -> "_Twisted":
        q = (diagonal**2).tolist()
        e = (superdiagonal**2).tolist()
        size = len(diagonal)
        tiny = EPSILON**2 * shift
        top_aux = [-shift] * size
        bottom_aux = [q[-1] - shift] * size
        top_pivots = [tiny] * size
        bottom_pivots = [tiny] * size
        for row in range(size - 1):
            top_pivots[row] = q[row] + top_aux[row] or tiny
            top_aux[row + 1] = e[row] * (top_aux[row] / top_pivots[row]) - shift
        for row in range(size - 1, 0, -1):
            bottom_pivots[row] = e[row - 1] + bottom_aux[row] or tiny
            bottom_aux[row - 1] = (
                q[row - 1] * (bottom_aux[row] / bottom_pivots[row]) - shift
            )
        twist_pivots = np.add(top_aux, bottom_aux) + shift
        twist = int(np.abs(twist_pivots).argmin())
        off_diagonal = diagonal[:-1] * superdiagonal
        steps = [
            (row, row + 1, off_diagonal[row] / top_pivots[row]) for row in range(twist)
        ]
        steps += [
            (row, row - 1, off_diagonal[row - 1] / bottom_pivots[row])
            for row in range(size - 1, twist, -1)
        ]
        return cls(
            twist,
            steps,
            np.array(
                [
                    *top_pivots[:twist],
                    twist_pivots[twist] or tiny,
                    *bottom_pivots[twist + 1 :],
                ]
            ),
        )

    def _outwards(self, vector: np.ndarray) -> np.ndarray:
        for row, inner_row, multiplier in reversed(self.steps):
            vector[row] -= multiplier * vector[inner_row]
        vector /= np.abs(vector).max()
        return vector / np.linalg.norm(vector)

    def null_vector(self) -> np.ndarray:
        """Return the approximate unit null vector, with zero residual in every row except the twist index."""
        return self._outwards(
            (np.arange(len(self.pivots)) == self.twist).astype(np.float64)
        )

    def inverse_step(self, vector: np.ndarray) -> np.ndarray:
        """Run one inverse iteration step: solve with ``vector`` as the right-hand side and normalize."""
        vector = vector.copy()
        for row, inner_row, multiplier in self.steps:
            vector[inner_row] -= multiplier * vector[row]
        return self._outwards(vector / self.pivots)


def _orthogonalize(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


def right_singular_vectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Return orthonormal right singular vectors as rows, one per eigenvalue.

    ``eigenvalues`` must be the leading squared singular values, positive and in descending order. A repeated
    value yields the same vector again, so inverse iteration is used to find another in its eigenspace.
    """
    vectors = np.zeros((len(eigenvalues), len(diagonal)))
    for index, eigenvalue in enumerate(eigenvalues):
        cluster = vectors[:index][eigenvalues[:index] < eigenvalue * (1 + _CLUSTER_GAP)]
        vector = _orthogonalize(
            cluster, _Twisted.of(diagonal, superdiagonal, eigenvalue).null_vector()
        )
        if np.linalg.norm(vector) < 0.5:
            perturbed_factorization = _Twisted.of(
                diagonal, superdiagonal, eigenvalue * (1 + _PERTURBATION)
            )
            vector = np.random.default_rng(index).standard_normal(len(diagonal))
            for _ in range(4):
                vector = _orthogonalize(
                    cluster, perturbed_factorization.inverse_step(vector)
                )
        vectors[index] = vector / np.linalg.norm(vector)
    return vectors


def compute_svd(matrix: np.ndarray, n_components: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values in descending order, and up to ``n_components`` right singular vectors as rows.

    Vectors are returned only for the leading singular values that exceed the round-off threshold.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(len(matrix)), np.zeros((0, len(matrix)))
    diagonal, superdiagonal, right_basis = bidiagonalize(matrix / scale)
    eigenvalues = squared_singular_values(diagonal, superdiagonal)
    leading = eigenvalues[
        eigenvalues > eigenvalues[0] * (64 * len(matrix) * EPSILON) ** 2
    ][:n_components]
    return (
        scale * np.sqrt(eigenvalues),
        right_singular_vectors(diagonal, superdiagonal, leading) @ right_basis.T,
    )
