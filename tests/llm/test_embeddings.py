import numpy as np
import pytest

from courtside.llm.embeddings import find_near_duplicate_vectors
from courtside.llm.small_world import SmallWorld
from tests.llm.corpus import collect_by_id, find_component_roots
from tests.rows import make_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_test_vectors():
    """Generate random vectors, pairs on both sides of the threshold, a dense cluster, duplicates and a long chain."""
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1200, 32)))
    perturbed = base_vectors[:200] + rng.normal(size=(200, 32)) * rng.uniform(
        0.01, 0.05, size=(200, 1)
    )
    cluster = base_vectors[300] + rng.normal(size=(300, 32)) * 0.02
    chain = base_vectors[301] + np.cumsum(rng.normal(size=(40, 32)) * 0.025, axis=0)
    vectors = np.vstack(
        [
            base_vectors,
            perturbed,
            cluster,
            chain,
            np.repeat(cluster[:2], 20, axis=0),
            base_vectors[400:450],
        ]
    )
    labels = (np.arange(len(vectors)) >= len(vectors) - 50).astype(int)
    order = rng.permutation(len(vectors))
    return vectors[order], labels[order]


def test_graph_search_finds_nearest_neighbours():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(3000, 16)))
    queries = l2_normalize(rng.normal(size=(200, 16)))
    graph = SmallWorld.build(vectors, 8, 24)
    assert [len(layer) for layer in graph.layers] == [3000, 375, 46, 5]
    assert (
        graph.search(queries, 24)[0][:, 0] == (queries @ vectors.T).argmax(axis=1)
    ).mean() >= 0.95


@pytest.mark.parametrize("settings", [{}, {"shard_size": 700, "degree": 4, "beam": 1}])
def test_links_and_components_against_brute_force(spark, settings):
    vectors, labels = make_test_vectors()
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = find_component_roots(range(len(labels)), np.argwhere(adjacency).tolist())
    df = make_df(
        spark, SCHEMA, list(zip(range(len(labels)), vectors.tolist(), labels.tolist()))
    )
    actual = [
        row
        for _, row in sorted(
            collect_by_id(find_near_duplicate_vectors(df, **settings), "vec_id").items()
        )
    ]

    n_links = np.array([row["n_links"] for row in actual])
    n_expected = adjacency.sum(axis=1)
    assert (n_links <= n_expected).all() and (
        n_links[n_expected > 0] / n_expected[n_expected > 0]
    ).mean() >= 0.99
    assert all(roots[row["component_id"]] == roots[row["vec_id"]] for row in actual)
    assert (
        np.mean([row["component_id"] == roots[row["vec_id"]] for row in actual]) >= 0.99
    )
    assert all(
        row["audit_recall"] >= 0.98
        and row["kept"] == (row["vec_id"] == row["component_id"])
        for row in actual
    )
    assert max(row["beam"] for row in actual) > 1


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *[(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)],
        *[
            (20, [1.0, 1.0], None),
            (21, [1.0, 1.0], None),
            (None, [1.0, 1.0], 0),
            (22, [1.0, 1.0, 0.0], 0),
        ],
        *[
            (30, [1.0, 1.0], 0),
            (30, [1.0, 1.0], 0),
            (31, [1e300, 1e300], 0),
            (32, [1e-300, 1e-300], 0),
        ],
        *[(40, [2.0], 0), (41, [-2.0], 0)],
    ]
    df = make_df(
        spark,
        f"{SCHEMA}, kept string, shard string",
        [(*row, "x", "y") for row in rows],
    )
    actual = find_near_duplicate_vectors(df).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected = (
            (2, 30, row.vec_id == 30)
            if row.vec_id in (30, 31, 32)
            else (0, row.vec_id, True)
        )
        assert (row.n_links, row.component_id, row.kept, row.shard) == (*expected, "y")


def test_empty_table(spark):
    assert find_near_duplicate_vectors(make_df(spark, SCHEMA, [])).collect() == []
