"""Helpers for comparing query results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from assayer.plans.catalog import Query
from assayer.plans.plain_sql import get_sql_for_query
from assayer.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
                )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(query: Query, data_dir: str) -> pa.Table:
    """Run the query's reference SQL in DuckDB and return the result."""
    return run_sql(get_sql_for_query(query), data_dir)


def to_sorted_tuples(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float columns first and float columns last."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(row) for row in result]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        column_indices = sorted(range(len(row)), key=float_indices.__contains__)
        return [(row[i] is not None, row[i]) for i in column_indices]

    return sorted(rows, key=sort_key)


def _type_family(kind: pa.DataType) -> str:
    """Normalize a type by ignoring its width, which differs between engines.

    Zero-scale decimals count as integers because DuckDB returns integer sums as decimals.
    """
    if pa.types.is_integer(kind) or pa.types.is_decimal(kind) and not kind.scale:
        return "integer"
    if pa.types.is_timestamp(kind):
        return "instant" if kind.tz else "clock time"
    return (
        f"list of {_type_family(kind.value_type)}"
        if pa.types.is_list(kind)
        else str(kind)
    )


def assert_rows_equal(
    actual, expected, rel: float = 1e-9, abs_tol: float = 1e-9
) -> None:
    """Assert that both results have the same rows in any order, with a tolerance for floats."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        actual = actual.toArrow()
        assert actual.column_names == expected.column_names
        assert list(map(_type_family, actual.schema.types)) == list(
            map(_type_family, expected.schema.types)
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float | int):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=rel, abs_tol=abs_tol)
        return left == right

    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
