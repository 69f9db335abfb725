"""Helpers for running a query's reference SQL in DuckDB and comparing the result with Spark's."""

import math
import os

import duckdb
import pyarrow as pa

from courtside.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str, tables=tuple(SCHEMAS)) -> pa.Table:
    # Some reference queries are brute force. Cap spill size so a very long game fails instead of filling the disk.
    with duckdb.connect(config={"max_temp_directory_size": "1GB"}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return connection.sql(sql).to_arrow_table()


def _normalize_field(field: pa.Field) -> tuple[str, str]:
    return field.name, (
        "timestamp"
        if pa.types.is_timestamp(field.type)
        else str(field.type).removeprefix("large_")
    )


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    schemas = [
        list(map(_normalize_field, table.schema)) for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"
