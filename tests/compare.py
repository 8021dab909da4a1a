"""Helpers for comparing job output with reference results from plain SQL or Python."""

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridledger import plain_sql

# Ties may round in either direction, and the error carries into sums of rounded values.
ROUNDING_TOLERANCES = {
    "avg_cost_per_gwh": 0.011,
    "previous_avg_cost_per_gwh": 0.011,
    "optimized_cost_per_gwh": 0.011,
    "cost_per_gwh": 0.011,
    "saving_per_gwh": 0.021,
    "measure_total": 0.031,
    "bar_start": 0.2,
    "bar_end": 0.2,
    "cost_saving_percentage": 0.101,
    "avg_saving_pct": 0.101,
    "pooled_saving_pct": 1e-4,
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet input in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_sql_statement(data_dir: str, name: str) -> pa.Table:
    return connect(data_dir).sql(plain_sql.load_statement(name)).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so floating-point noise can't change the row order."""
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [pc.round(c, 5) for c in table.columns if pa.types.is_floating(c.type)]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + float_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            tolerance = ROUNDING_TOLERANCES.get(name, 1e-8)
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=tolerance, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            first_mismatch = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(first_mismatch, 1).to_pylist()
                == expected.slice(first_mismatch, 1).to_pylist()
            )


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def to_multiset(rows: DataFrame | pa.Table | Iterable[Mapping]) -> Counter:
    """Return the rows as a multiset."""
    if isinstance(rows, (DataFrame, pa.Table)):
        rows = to_records(rows)
    return Counter(tuple(sorted(row.items())) for row in rows)
