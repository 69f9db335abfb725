"""Exact k-nearest-neighbour search for low-dimensional vectors, without comparing all pairs.

A k-d tree partitions the points into cells of roughly equal count. Each point first searches its own cell
for an upper bound on the neighbour distance, and is then replicated to the other cells within that radius.
The splits are fitted on a bounded sample; they affect performance but never the result.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pandas_udf,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from courtside.storage import materialize

_MAX_DEPTH = 18
_MAX_SAMPLE = 1_000_000
_SAMPLE_PER_CELL = 64


class Cells(NamedTuple):
    """A complete k-d tree, indexed from 1. Node n routes points above its split value to 2n + 1 and others to 2n."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "Cells":
        split_axes = np.zeros(2**depth, int)
        split_values = np.zeros(2**depth)
        node_points = {1: sample}
        for node in range(1, 2**depth):
            points = node_points.pop(node)
            if len(points):
                split_axes[node] = points.var(axis=0).argmax()
                split_values[node] = np.median(points[:, split_axes[node]])
            is_above = points[:, split_axes[node]] > split_values[node]
            node_points[2 * node], node_points[2 * node + 1] = (
                points[~is_above],
                points[is_above],
            )
        return cls(depth, split_axes, split_values)

    def within(self, points: np.ndarray, radius: np.ndarray) -> list[np.ndarray]:
        """Return each point's own cell and all other cells strictly within its radius."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), int)
        cell_offsets = np.zeros_like(points)
        for _ in range(self.depth):
            split_offset = points[point_idx, self.axis[node]] - self.cut[node]
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(point_idx)), self.axis[node]] = split_offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) < radius[point_idx]
            near_child = 2 * node + (split_offset > 0)
            point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses_split]])
        return np.split(
            node[point_idx.argsort(kind="stable")], np.bincount(point_idx).cumsum()[:-1]
        )


def _fit_cells(points: DataFrame, cell_size: int) -> Cells:
    n_points = points.count()
    depth = min(math.ceil(math.log2(max(n_points / cell_size, 1))), _MAX_DEPTH)
    if depth == 0:
        return Cells.fit(np.empty((0, 1)), 0)
    sample_size = min(_SAMPLE_PER_CELL * 2**depth, _MAX_SAMPLE, n_points)
    sample = (
        points.select("vector")
        .sample(sample_size / n_points, seed=0)
        .limit(_MAX_SAMPLE)
        .toArrow()
    )
    return Cells.fit(np.stack(sample["vector"].to_numpy()), depth)


def _knn_in_tile(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    query_vectors = np.stack(queries["vector"])
    candidate_vectors = np.stack(candidates["vector"])
    distance_scores = (candidate_vectors * candidate_vectors).sum(
        axis=1
    ) - 2 * query_vectors @ candidate_vectors.T
    distance_scores[
        queries["owner"].to_numpy()[:, None] == candidates["owner"].to_numpy()
    ] = np.inf
    top_k_idx = distance_scores.argpartition(
        min(k, len(candidate_vectors)) - 1, axis=1
    )[:, :k]
    query_idx, position = np.nonzero(
        np.isfinite(np.take_along_axis(distance_scores, top_k_idx, axis=1))
    )
    neighbour_idx = top_k_idx[query_idx, position]
    return pd.DataFrame(
        {
            "id": queries["id"].to_numpy()[query_idx],
            "other_id": candidates["id"].to_numpy()[neighbour_idx],
            "distance": np.linalg.norm(
                query_vectors[query_idx] - candidate_vectors[neighbour_idx], axis=1
            ),
        }
    )


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Find each query's nearest candidates in its ``cell``. Skewed cells are salted into tiles of bounded size."""

    def count_slices(points: DataFrame, side: str) -> DataFrame:
        return points.groupBy("cell").agg(
            ceil(count("*") / tile_size).alias(f"{side}_slices")
        )

    slice_counts = count_slices(queries, "query").join(
        count_slices(candidates, "candidate"), "cell"
    )

    def group_by_tile(points: DataFrame, side: str, other_side: str):
        own_slice = pmod(xxhash64("id"), f"{side}_slices").alias(f"{side}_slice")
        other_slices = explode(sequence(lit(0), col(f"{other_side}_slices") - 1)).alias(
            f"{other_side}_slice"
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        columns = [col(name).alias(name) for name in ("cell", "id", "owner", "vector")]
        replicated = points.join(slice_counts, "cell").select(
            *columns, own_slice, other_slices
        )
        return replicated.groupBy("cell", "query_slice", "candidate_slice")

    cogrouped = group_by_tile(queries, "query", "candidate").cogroup(
        group_by_tile(candidates, "candidate", "query")
    )
    return cogrouped.applyInPandas(
        lambda query_pdf, candidate_pdf: _knn_in_tile(query_pdf, candidate_pdf, k),
        "id long, other_id long, distance double",
    )


def _top_n_per_group(
    df: DataFrame, n: int, partition_by: list[str], order_by: list[str]
) -> DataFrame:
    ranked = df.withColumn(
        "rank_no",
        row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )
    return ranked.where(col("rank_no") <= n)


def nearest_neighbours(points: DataFrame, k: int, cell_size: int = 1024) -> DataFrame:
    """Return each point's ``k`` nearest neighbours with a different owner as ``id, other_id, distance, rank_no``.

    ``points`` must be materialized and have a unique long ``id``, a long ``owner`` and a ``vector``.
    """
    points = points.select("id", "owner", "vector")
    broadcast_tree = points.sparkSession.sparkContext.broadcast(
        tuple(_fit_cells(points, cell_size))
    )

    @pandas_udf("array<long>")
    def find_cells_within(vector: pd.Series, radius: pd.Series) -> pd.Series:
        return pd.Series(
            Cells(*broadcast_tree.value).within(np.stack(vector), radius.to_numpy())
        )

    assigned_points = materialize(
        points.withColumn("cell", find_cells_within("vector", lit(0.0))[0])
    )
    # Cap duplicate vectors at k per owner and 2k overall. Every query still gets k from other owners, if that many exist.
    candidates = _top_n_per_group(
        _top_n_per_group(assigned_points, k, ["vector", "owner"], ["id"]),
        2 * k,
        ["vector"],
        ["id"],
    )
    local_matches = materialize(
        _top_n_per_group(
            _search_cells(assigned_points, candidates, k, 2 * cell_size),
            k,
            ["id"],
            ["distance", "other_id"],
        )
    )

    radii = local_matches.where(col("rank_no") == k).select("id", "distance")
    nearby_cells = array_remove(
        find_cells_within("vector", coalesce("distance", lit(math.inf))), col("cell")
    )
    cross_cell_queries = materialize(
        assigned_points.join(radii, "id", "left").select(
            *points.columns, explode(nearby_cells).alias("cell")
        )
    )
    all_matches = local_matches.drop("rank_no").unionByName(
        _search_cells(cross_cell_queries, candidates, k, 2 * cell_size)
    )
    return _top_n_per_group(all_matches, k, ["id"], ["distance", "other_id"])
