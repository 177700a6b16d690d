"""Helpers for comparing Spark and DuckDB results row by row, ignoring row order."""

import math
import tempfile
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``folder`` registered as a same-named view."""
    spill_dir = Path(tempfile.gettempdir(), f"duckdb-{uuid4().hex}")
    with duckdb.connect(config={"temp_directory": str(spill_dir)}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point error can't reorder them."""
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(query, folder)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
