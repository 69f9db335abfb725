"""PCA whitening of embeddings: project onto the principal components and scale each to unit variance.

Uses tall-skinny QR (Demmel et al., 2012): each task reduces its centred rows, block by block, to one
triangular R factor, and the factors are merged by tree reduction. No vectors are shuffled, and the driver
collects only one square matrix of the embedding dimension, whose singular vectors are the components.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    desc,
    floor,
    forall,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from courtside.llm.bidiagonal import EPSILON, compute_svd

# Maximum number of R factors merged by one task.
_FAN_IN = 16


@dataclass(frozen=True)
class WhiteningModel:
    """PCA whitening parameters fitted on ``n_rows`` vectors with the given ``mean``.

    ``components`` holds one unit vector per row, ``deviations`` their standard deviations in descending
    order, and ``explained`` their explained variance ratios. Variances use ``n_rows`` as the denominator.
    """

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN elements."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")).eqNullSafe(
        True
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert the non-null vectors to a matrix with one vector per row."""
    return vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, dim)


def _incremental_qr(blocks: Iterable[np.ndarray], n_cols: int) -> np.ndarray:
    r_factor = np.zeros((n_cols, n_cols))
    for block in blocks:
        r_factor = np.linalg.qr(np.vstack([r_factor, block]), mode="r")
    return r_factor


def _centred_factor(
    vectors: DataFrame, approx_mean: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and the R factor from the QR factorisation of the mean-centred vectors.

    ``approx_mean`` is the mean up to rounding error. A leading column of ones absorbs the residual.
    """
    n_cols = len(approx_mean) + 1
    schema = "branch int, factor array<double>"

    def factorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            np.insert(
                _to_matrix(batch["vector"], len(approx_mean)) - approx_mean,
                0,
                1,
                axis=1,
            )
            for batch in batches
        )
        yield pa.record_batch({"factor": [_incremental_qr(blocks, n_cols).ravel()]})

    def merge_factors(factors: pa.Table) -> pa.Table:
        blocks = _to_matrix(
            factors.sort_by("branch")["factor"].combine_chunks(), n_cols**2
        ).reshape(-1, n_cols, n_cols)
        parent_branch = pa.array([factors["branch"][0].as_py() // _FAN_IN], pa.int32())
        return pa.table(
            {
                "branch": parent_branch,
                "factor": [_incremental_qr(blocks, n_cols).ravel()],
            }
        )

    factors = vectors.mapInArrow(
        factorise_partition, "factor array<double>"
    ).withColumn("branch", spark_partition_id())
    n_branches = vectors.rdd.getNumPartitions()
    while n_branches > 1:
        factors = factors.groupBy(
            floor(col("branch") / _FAN_IN).alias("fork")
        ).applyInArrow(merge_factors, schema)
        n_branches = -(-n_branches // _FAN_IN)
    r_factor = _incremental_qr(
        _to_matrix(factors.toArrow()["factor"].combine_chunks(), n_cols**2).reshape(
            -1, n_cols, n_cols
        ),
        n_cols,
    )
    return approx_mean + r_factor[0, 1:] / r_factor[0, 0], r_factor[1:, 1:]


def _compute_vector_stats(
    df: DataFrame, column: str
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and centred R factor of the finite vectors with the most common dimension."""
    vectors = df.select(col(column).cast("array<double>").alias("vector"))
    vectors = vectors.filter(is_finite(col("vector")) & (size("vector") > 0))
    elements = vectors.select(
        size("vector").alias("width"), posexplode("vector").alias("place", "entry")
    )
    means = elements.groupBy("width", "place").agg(
        count("*").alias("n_rows"), avg("entry").alias("mean")
    )
    mean_vector = sort_array(collect_list(struct("place", "mean")))["mean"].alias(
        "centre"
    )
    modal_stats = (
        means.groupBy("n_rows", "width")
        .agg(mean_vector)
        .orderBy(desc("n_rows"), desc("width"))
        .first()
    )
    if modal_stats is None:
        return 0, np.zeros(0), np.zeros((0, 0))
    return modal_stats.n_rows, *_centred_factor(
        vectors.filter(size("vector") == modal_stats.width),
        np.array(modal_stats.centre),
    )


def fit_whitening(
    df: DataFrame, n_components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on ``column``, keeping the top ``n_components`` (all by default).

    Null, empty and non-finite vectors are ignored, as are those without the most common dimension
    (ties go to the larger one). Duplicate rows are all counted. Zero-variance directions cannot be
    scaled, so the model may have fewer components than requested, and has none for empty input.
    Components with equal variance form an arbitrary orthonormal basis of their subspace. Each
    component's sign is chosen so that its largest-magnitude element is positive.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("n_components must be at least 1")
    n_rows, mean, r_factor = _compute_vector_stats(df, column)
    singular_values, components = compute_svd(r_factor, n_components or len(mean))
    # Singular values below double precision at the scale of the mean are rounding error, not variance.
    top_values = singular_values[
        singular_values > EPSILON * np.abs(mean).max(initial=0)
    ][: len(components)]
    components = components[: len(top_values)]
    for component in components:
        component *= np.sign(component[np.abs(component).argmax()])
    return WhiteningModel(
        n_rows,
        mean,
        components,
        top_values / np.sqrt(n_rows),
        (top_values / np.hypot.reduce(singular_values)) ** 2,
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column: the centred vector projected onto each component, in standard deviations.

    The result is null if the vector is null, non-finite or does not match the model's dimension.
    """
    mean = model.mean
    projection = model.components.T / model.deviations

    def project_vectors(vectors: pa.Array) -> pa.Array:
        coordinates = (_to_matrix(vectors, len(mean)) - mean) @ projection
        offsets = np.append(0, np.cumsum(vectors.is_valid())) * projection.shape[1]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), coordinates.ravel(), mask=vectors.is_null()
        )

    vector = col(column).cast("array<double>")
    valid_vector = when(is_finite(vector) & (size(vector) == len(mean)), vector)
    return df.withColumn(
        "whitened", arrow_udf(project_vectors, "array<double>")(valid_vector)
    )


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and identity matrices, or 0 with no vectors."""
    n_rows, mean, r_factor = _compute_vector_stats(df, column)
    return float(
        np.abs(r_factor.T @ r_factor / n_rows - np.eye(len(mean))).max(initial=0)
    )
