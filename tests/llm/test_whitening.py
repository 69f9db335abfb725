import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from courtside.llm.bidiagonal import bidiagonalize, compute_svd, squared_singular_values
from courtside.llm.queries import whitened_embeddings
from courtside.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpus import collect_by_id
from tests.rows import make_arrow_table, make_df

SPECTRA = {
    "spread": lambda rng, size: rng.random(size),
    "all equal": lambda rng, size: np.ones(size),
    "graded": lambda rng, size: 10.0 ** -rng.integers(0, 9, size),
    "with zeros": lambda rng, size: rng.integers(0, 3, size).astype(float),
    "clustered": lambda rng, size: 1
    + rng.integers(0, 4, size) * 10.0 ** -rng.integers(4, 16),
}


def _random_orthogonal_matrix(rng, size):
    return np.linalg.qr(rng.standard_normal((size, size)))[0]


def _make_embeddings_df(spark, vectors):
    return make_df(
        spark, "vec_id long, embedding array<double>", list(enumerate(vectors))
    )


@pytest.mark.parametrize("rotated", [True, False])
@pytest.mark.parametrize("spectrum", SPECTRA)
def test_svd_matches_numpy(spectrum, rotated):
    rng = np.random.default_rng(1)
    for size in [*range(1, 20), 64]:
        matrix = np.diag(SPECTRA[spectrum](rng, size))
        if rotated:
            matrix = (
                _random_orthogonal_matrix(rng, size)
                @ matrix
                @ _random_orthogonal_matrix(rng, size)
            )
        singular_values, vectors = compute_svd(matrix, size)
        assert singular_values == pytest.approx(np.linalg.svd(matrix)[1], abs=1e-13)
        assert len(vectors) == np.linalg.matrix_rank(matrix, tol=1e-11)
        assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-11)
        assert np.allclose(
            matrix.T @ matrix @ vectors.T,
            vectors.T * singular_values[: len(vectors)] ** 2,
            atol=1e-11,
        )


def test_bidiagonalization_preserves_inner_products():
    matrix = np.triu(np.random.default_rng(2).standard_normal((9, 9)))
    diagonal, superdiagonal, right = bidiagonalize(matrix)
    bidiagonal = np.diag(diagonal) + np.diag(superdiagonal, 1)
    assert np.allclose(right @ bidiagonal.T @ bidiagonal @ right.T, matrix.T @ matrix)


def test_tiny_singular_values_retain_relative_accuracy():
    diagonal = 10.0 ** -np.arange(0, 60, 6)
    squared_values = squared_singular_values(diagonal, diagonal[:-1])
    assert np.log(squared_values).sum() == pytest.approx(
        2 * np.log(diagonal).sum(), abs=1e-12
    )


@pytest.mark.parametrize("n_partitions", [1, 40])
def test_whitening_matches_numpy_with_large_mean_offset(spark, n_partitions):
    rng = np.random.default_rng(3)
    points = 1e9 + rng.standard_normal((30, 5)) * [
        1e6,
        1e3,
        1,
        1,
        1e-2,
    ] @ _random_orthogonal_matrix(rng, 5)
    embeddings_df = _make_embeddings_df(spark, points.tolist()).repartition(
        n_partitions, "vec_id"
    )
    model = fit_whitening(embeddings_df)
    centred = (points - 1e9) - (points - 1e9).mean(axis=0)
    _, singular_values, singular_vectors = np.linalg.svd(centred)
    assert model.deviations == pytest.approx(singular_values / math.sqrt(30), rel=1e-6)
    assert model.explained == pytest.approx(
        singular_values**2 / (singular_values**2).sum(), rel=1e-6
    )
    assert np.allclose(
        np.abs(model.components @ singular_vectors.T), np.eye(5), atol=1e-6
    )
    assert identity_error(whiten(embeddings_df, model)) < 1e-6


def test_skips_invalid_vectors_and_preserves_other_columns(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [math.nan, 0.0, 0.0],
        [math.inf, 0.0, 0.0],
        [1.0, 2.0],
    ]
    coplanar_vectors = [
        [1.0, 0.0, 7.0],
        [-1.0, 0.0, 7.0],
        [0.0, 1.0, 7.0],
        [0.0, -1.0, 7.0],
    ] * 2
    embeddings_df = _make_embeddings_df(
        spark, invalid_vectors + coplanar_vectors
    ).selectExpr("*", "'old' AS whitened", "1 AS vector")
    model = fit_whitening(embeddings_df)
    assert (model.n_rows, model.explained.tolist()) == (8, pytest.approx([0.5, 0.5]))
    rows_by_id = collect_by_id(whiten(embeddings_df, model), "vec_id")
    assert [rows_by_id[vec_id]["whitened"] for vec_id in range(6)] == [None] * 6
    assert [
        np.linalg.norm(rows_by_id[vec_id]["whitened"]) for vec_id in range(6, 14)
    ] == pytest.approx([math.sqrt(2)] * 8)
    assert rows_by_id[6]["vector"] == 1


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    assert len(fit_whitening(_make_embeddings_df(spark, vectors)).components) == 0
    table = make_arrow_table(
        "vec_id long, embedding array<float>", list(enumerate(vectors))
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_report_matches_numpy(spark, data_root, tmp_path):
    vectors = pq.read_table(f"{data_root}/sf0.001/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    vectors += vectors[:1] * 200
    table = make_arrow_table(
        "vec_id long, embedding array<float>",
        list(enumerate([*vectors, None, [math.nan] * 64])),
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    report_pdf = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toPandas()
    )

    points = np.floor(256 * np.array(vectors)).astype(np.int64)
    unique_points = np.unique(points, axis=0)
    variances, eigenvectors = (
        values[..., ::-1]
        for values in np.linalg.eigh(np.cov(unique_points.T, bias=True))
    )
    expected = (
        (points - unique_points.mean(axis=0))
        @ eigenvectors[:, :4]
        / np.sqrt(variances[:4])
    )
    whitened = report_pdf.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(
        whitened, expected * np.sign(whitened[0] * expected[0]), atol=1e-9
    )
    assert (
        report_pdf.deviation[::4].tolist()
        == ((len(unique_points) * points - unique_points.sum(axis=0)) ** 2)
        .sum(axis=1)
        .tolist()
    )
    assert report_pdf.explained[:4].tolist() == pytest.approx(
        variances[:4] / variances.sum()
    )
    assert (set(report_pdf.n), report_pdf.component[:4].tolist()) == (
        {len(unique_points)},
        [1, 2, 3, 4],
    )
    assert report_pdf.identity_error.max() < 1e-9
