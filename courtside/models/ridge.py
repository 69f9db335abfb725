"""Sparse ridge regression using the conjugate gradient method on the normal equations.

An observation has a ``weight``, a ``target`` and ``members``, each with its ``sign`` (1 or -1). The ratings minimize

    sum of weight * (target - sum of sign * rating)^2  +  penalty * sum of rating^2.

Observations are aggregated once into a sparse matrix with one row per pair of co-occurring members. Each
iteration is one job that joins the matrix with the vector; the vectors stay distributed, and only three sums
are returned to the driver. Groups that share no member are independent, so a small one is solved in a single task.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, explode, inline, lit, when

from courtside.scaling.sizes import repartition_by_row_count, split_by_group_size
from courtside.settings import MAX_GROUP_ROWS
from courtside.storage import materialize, create_empty_df, scratch

# Upper bound on each rating's absolute error, since the error is at most |residual| / penalty.
_TOLERANCE = 1e-4
_TASK_TOLERANCE = 1e-10
_MAX_STEPS = 10_000


def _normal_equations(observations: DataFrame, penalty: float) -> DataFrame:
    """Build the matrix as (``member``, ``other``, ``entry``), with the right-hand side in ``pull`` on diagonal rows."""
    pairs = observations.select(
        "weight", "target", inline("members"), explode("members").alias("met")
    )
    on_diagonal = col("member") == col("other")
    signed_weight = col("sign") * col("weight")
    pair_sums = pairs.groupBy("member", col("met.member").alias("other")).agg(
        F.sum(signed_weight * col("met.sign")).alias("entry"),
        F.sum(signed_weight * col("target")).alias("pull"),
    )
    entry = col("entry") + when(on_diagonal, float(penalty)).otherwise(0.0)
    return pair_sums.withColumns(
        {"entry": entry, "pull": when(on_diagonal, col("pull"))}
    )


def _encode_members(members: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``members``, returning the distinct values and each entry's index into them."""
    indices = np.zeros(len(members), np.int64)
    for field in members.flatten() if pa.types.is_struct(members.type) else [members]:
        encoded = field.dictionary_encode(null_encoding="encode")
        codes = indices * len(encoded.dictionary) + encoded.indices.to_numpy()
        _, first_indices, indices = np.unique(
            codes, return_index=True, return_inverse=True
        )
    return members.take(first_indices), indices


def _fit_in_task(observations: pa.Table, penalty: float) -> pa.Table:
    """Fit the ratings of one small group. The solver is matrix-free, so memory is linear in the observations."""
    member_lists = observations["members"].combine_chunks()
    members, member_idx = _encode_members(member_lists.flatten().field("member"))
    row_idx = member_lists.value_parent_indices().to_numpy()
    sign = member_lists.flatten().field("sign").to_numpy()
    signed_weight = sign * observations["weight"].to_numpy()[row_idx]
    diagonal = np.bincount(member_idx, signed_weight * sign) + penalty
    residual = np.bincount(
        member_idx, signed_weight * observations["target"].to_numpy()[row_idx]
    )
    rating = np.zeros(len(members))
    direction = 0.0
    gamma = 1.0
    for _ in range(_MAX_STEPS):
        if np.sum(residual * residual) <= (_TASK_TOLERANCE * penalty) ** 2:
            return pa.table({"member": members, "rating": rating})
        new_gamma = np.sum(residual * residual / diagonal)
        direction = residual / diagonal + new_gamma / gamma * direction
        gamma = new_gamma
        fitted = np.bincount(row_idx, sign * direction[member_idx])
        matvec = (
            np.bincount(member_idx, signed_weight * fitted[row_idx])
            + penalty * direction
        )
        alpha = gamma / np.sum(direction * matvec)
        rating = rating + alpha * direction
        residual = residual - alpha * matvec
    raise ArithmeticError("ratings did not converge")


def fit_ridge(
    observations: DataFrame, penalty: float, apart_by: Sequence[str] = ()
) -> DataFrame:
    """Fit a ``rating`` for every ``member``. Disjoint groups of members, such as seasons, are fitted independently.

    ``apart_by`` names columns whose groups share no member; the observations should then be materialized.
    Those groups are shuffled once and fitted in parallel. Only groups too large for one task use the
    distributed solver.
    """
    if not apart_by:
        return _fit_distributed(observations, penalty)
    n_members = array_size("members.sign")
    n_entries, max_members = observations.agg(
        F.sum(n_members), F.max(n_members)
    ).first()
    max_rows = math.ceil(
        MAX_GROUP_ROWS.of(observations.sparkSession) / (max_members or 1)
    )
    small_groups, large_groups = split_by_group_size(observations, apart_by, max_rows)
    schema = (
        observations.select(inline("members"))
        .select("member")
        .schema.add("rating", "double")
    )
    groups = repartition_by_row_count(small_groups, apart_by, n_entries or 0).groupBy(
        *apart_by
    )
    ratings = groups.applyInArrow(lambda group: _fit_in_task(group, penalty), schema)
    return (
        ratings
        if large_groups is None
        else ratings.unionByName(_fit_distributed(large_groups, penalty))
    )


def _fit_distributed(observations: DataFrame, penalty: float) -> DataFrame:
    """Fit ratings for any number of members using distributed joins.

    Uses the conjugate gradient variant of Chronopoulos and Gear (1989), which needs one global reduction
    per iteration, with a Jacobi (diagonal) preconditioner.
    """
    residual, zero = col("residual"), lit(0.0)
    preconditioned = residual / col("diagonal")
    with scratch(observations.sparkSession) as checkpoint:
        matrix = checkpoint(_normal_equations(observations, penalty))
        state = (
            matrix.filter(col("pull").isNotNull())
            .select(
                "member", col("entry").alias("diagonal"), col("pull").alias("residual")
            )
            .withColumns({"rating": zero, "direction": zero, "response": zero})
        )
        if state.isEmpty():
            return create_empty_df(
                state.sparkSession, state.select("member", "rating").schema
            )
        gamma = alpha = None
        for _ in range(_MAX_STEPS):
            terms = matrix.join(
                state.select(
                    col("member").alias("other"), preconditioned.alias("factor")
                ),
                "other",
            )
            products = terms.groupBy("member").agg(
                F.sum(col("entry") * col("factor")).alias("product")
            )
            metrics, summands = Observation(), [
                residual * residual,
                residual * preconditioned,
                col("product") * preconditioned,
            ]
            state = checkpoint(
                state.join(products, "member").observe(
                    metrics, array(*map(F.sum, summands)).alias("all")
                )
            )
            residual_norm_sq, new_gamma, delta = metrics.get["all"]
            if residual_norm_sq <= (_TOLERANCE * penalty) ** 2:
                return materialize(state.select("member", "rating"))

            beta = new_gamma / gamma if gamma else 0.0
            gamma, alpha = new_gamma, new_gamma / (
                delta - (beta * new_gamma / alpha if alpha else 0)
            )
            direction, matvec = preconditioned + beta * col("direction"), col(
                "product"
            ) + beta * col("response")
            updates = {
                "rating": col("rating") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
            state = state.withColumns(
                {**updates, "direction": direction, "response": matvec}
            ).drop("product")
    raise ArithmeticError("ratings did not converge")
