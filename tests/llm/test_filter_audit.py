import itertools
import random

import pytest
from pyspark.sql.functions import col, lit

from courtside.llm.filter_audit import audit_filters, flag_duplicates
from tests.rows import make_df

FILTERS = ["short", "mask", "kept"]
SCHEMA = "part string, short boolean, mask boolean, kept boolean, weights long"


def _audit(df):
    return audit_filters(
        df,
        {name: col(name) for name in FILTERS},
        col("part"),
        {"words": col("weights")},
    )


def _simulate_filter_orders(rows):
    """Compute the expected audit metrics by applying the filters sequentially in every possible order."""
    metrics = {}
    for part, order in itertools.product(
        {row["part"] for row in rows}, itertools.permutations(FILTERS)
    ):
        remaining = part_rows = [row for row in rows if row["part"] == part]
        for step, name in enumerate(order, 1):
            removed, remaining = [row for row in remaining if row[name]], [
                row for row in remaining if not row[name]
            ]
            metrics[part, order, step] = {
                "filter": name,
                "kept": len(remaining),
                "removed": len(removed),
                "redundant": sum(
                    bool(row[name]) and any(row[prior] for prior in order[: step - 1])
                    for row in part_rows
                ),
                "unique_fails": sum(
                    [other for other in FILTERS if row[other]] == [name]
                    for row in part_rows
                ),
                "words": sum(row["weights"] or 0 for row in removed),
            }
    for (part, _, _), row in metrics.items():
        filter_metrics = [
            other
            for key, other in metrics.items()
            if (key[0], other["filter"]) == (part, row["filter"])
        ]
        row["shapley"] = sum(other["removed"] for other in filter_metrics)
    return metrics


def test_audit_matches_simulation_of_all_filter_orders(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 5 + ["", None]),
            *rng.choices([True, False, None], k=3),
            rng.choice([None, 1, 2**40]),
        )
        for _ in range(300)
    ]
    rows = make_df(
        spark,
        SCHEMA,
        [*rows, ("clean", False, False, False, 1), ("lost", True, True, True, 1)],
    )
    actual = {
        (row.pop("part"), tuple(row.pop("filter_order")), row.pop("step")): row
        for row in _audit(rows).toArrow().to_pylist()
    }
    assert actual == _simulate_filter_orders(rows.toArrow().to_pylist())


def test_empty_table_returns_no_rows(spark):
    assert _audit(make_df(spark, SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "n_filters, loss", [(0, "words"), (9, "words"), (2, "Removed")]
)
def test_rejects_invalid_audit_arguments(spark, n_filters, loss):
    with pytest.raises(ValueError):
        audit_filters(
            spark.range(1),
            {str(n): lit(True) for n in range(n_filters)},
            lit(""),
            {loss: lit(1)},
        )


def test_flags_duplicates_of_rows_with_lower_id(spark):
    cases = [
        (2, "a", False),
        (2, "a", False),
        (5, "a", True),
        (5, "a", True),
        (None, "a", False),
    ]
    cases += [
        (7, None, False),
        (8, None, False),
        (1, "b", False),
        *((doc_id, "b", True) for doc_id in range(9, 200)),
    ]
    actual = flag_duplicates(
        make_df(spark, "doc_id long, digest string, first boolean", cases), "digest"
    ).collect()
    assert len(actual) == len(cases) and all(
        row["is_copy"] == row["first"] for row in actual
    )
