"""Audit what each filter removes under every possible filter order.

Rows that fail the same filters behave identically in every order, so Spark first aggregates them by part
and failure bitmask. A mask matrix holds 0 where a filter fails and infinity where it passes; a position
matrix holds each filter's step in each order. Their min-plus product gives the step at which each mask
is removed in each order, and the metrics are computed by scatter-adding weights to those steps.
"""

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, struct, when

from courtside.llm.frames import unused_column_name
from courtside.scaling.salting import join_salted, add_salt, collect_salts

# The output has one row per order and step, which is 322,560 rows per part at this limit.
MAX_FILTERS = 8

_KEY_FIELDS = {
    "part": "string",
    "filter_order": "array<string>",
    "step": "int",
    "filter": "string",
}
_COUNT_COLUMNS = ["kept", "removed", "redundant", "unique_fails", "shapley"]


def compute_removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the zero-based step of the first failing filter per order and mask, or the filter count if all pass."""
    mask_matrix = np.where(fails, 0, np.inf)
    steps = np.full((len(positions), len(fails)), float(fails.shape[1]))
    for position, penalty in zip(positions.T, mask_matrix.T):
        np.minimum(steps, position[:, None] + penalty, out=steps)
    return steps.astype(np.intp)


def _compute_metrics(
    fails: np.ndarray, weights: np.ndarray, orders: np.ndarray
) -> list[np.ndarray]:
    """Return the ``_COUNT_COLUMNS`` metrics followed by the losses, each indexed by order and step.

    The first weight of each mask is its row count.
    """
    n_orders, n_filters = orders.shape
    positions = np.argsort(orders)
    n_rows = weights[:, 0]
    step_weights = np.zeros((n_orders, n_filters + 1, weights.shape[1]), np.int64)
    np.add.at(
        step_weights,
        (np.arange(n_orders)[:, None], compute_removal_steps(fails, positions)),
        weights[None],
    )
    removed, *losses = np.moveaxis(step_weights[:, :n_filters], 2, 0)
    # A row that fails a filter is removed at or before that filter's step.
    redundant = (n_rows @ fails)[orders] - removed
    unique_fails = (n_rows * (fails.sum(axis=1) == 1)) @ fails
    shapley = np.take_along_axis(removed, positions, axis=1).sum(axis=0)
    return [
        n_rows.sum() - removed.cumsum(axis=1),
        removed,
        redundant,
        unique_fails[orders],
        shapley[orders],
        *losses,
    ]


def _audit_part(
    masks: pa.Table, filters: Sequence[str], losses: Sequence[str]
) -> pa.Table:
    orders = np.array(list(itertools.permutations(range(len(filters)))))
    names = np.array(filters, object)
    fails = (masks["mask"].to_numpy()[:, None] >> np.arange(len(filters))) & 1
    weights = np.array(masks["weights"].to_pylist(), np.int64)
    keys = [
        pa.repeat(masks["part"][0], orders.size),
        pa.array(np.repeat(names[orders], len(filters), axis=0).tolist()),
        np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)),
        names[orders].ravel(),
    ]
    metrics = [metric.ravel() for metric in _compute_metrics(fails, weights, orders)]
    return pa.table([*keys, *metrics], names=[*_KEY_FIELDS, *_COUNT_COLUMNS, *losses])


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return metrics for the ``filter`` at each ``part``, ``filter_order`` and one-based ``step``, including zeros.

    ``failures`` maps each filter name to its condition for removing a row; a null condition passes. The counts are
    ``kept`` (rows left after the step), ``removed`` (rows dropped at the step), ``redundant`` (rows that fail the
    filter but were removed earlier), ``unique_fails`` (rows that fail only this filter) and ``shapley`` (the
    filter's removals summed over all orders). Each entry in ``losses`` is an integer or boolean weight summed
    over the removed rows, with nulls treated as 0.

    Duplicate rows are counted separately, a null part forms its own group, and empty input returns no rows.
    Each part's task receives at most one row per mask, regardless of the part's size.
    """
    filters, losses = list(failures), dict(losses or {})
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit of all orders takes from 1 to {MAX_FILTERS} filters"
        )
    if conflicts := {name.lower() for name in losses} & {*_KEY_FIELDS, *_COUNT_COLUMNS}:
        raise ValueError(f"the audit has its own columns {sorted(conflicts)}")
    mask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(failures.values())
    )
    loss_sums = [
        F.sum(coalesce(weight.cast("long"), lit(0))) for weight in losses.values()
    ]
    masks = df.groupBy(part.cast("string").alias("part"), mask.alias("mask"))
    masks = masks.agg(array(count("*"), *loss_sums).alias("weights"))
    loss_names = list(losses)
    column_types = _KEY_FIELDS | dict.fromkeys([*_COUNT_COLUMNS, *loss_names], "long")
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
    return masks.groupBy("part").applyInArrow(
        lambda table: _audit_part(table, filters, loss_names), schema
    )


def flag_duplicates(docs: DataFrame, content_col: str) -> DataFrame:
    """Add ``is_copy``, true if a row with a smaller ``doc_id`` has the same ``content_col`` (ideally a text hash).

    Rows with a null id or content are never flagged, and rows sharing an id are not duplicates of each other.
    ``docs`` is read twice, so it should be materialized. Salting spreads the duplicates of one text across tasks.
    """
    row_col = unused_column_name(docs)
    salted_df = add_salt(
        docs.select(
            col(content_col).alias("content"), "doc_id", struct("*").alias(row_col)
        ),
        ["doc_id"],
    )
    id_ranges_df = salted_df.groupBy("content").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), collect_salts()
    )
    joined_df = join_salted(
        salted_df,
        id_ranges_df.filter(col("first") < col("last")),
        ["content"],
        "left",
        "merge",
    )
    is_duplicate = (col("first") < col("doc_id")).eqNullSafe(True)
    return joined_df.select(
        col(row_col).withField("is_copy", is_duplicate).alias(row_col)
    ).select(f"{row_col}.*")
