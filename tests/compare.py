"""Compare results as multisets of rows, with a floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_null_safe_equal(actual[name], expected[name]))
        assert len(mismatches) == 0, (
            f"{name} differs in {len(mismatches)} rows, first in "
            f"{actual.take(mismatches[:1]).to_pylist()} against {expected.take(mismatches[:1]).to_pylist()}"
        )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _null_safe_equal(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    left_null = left.is_null().to_numpy()
    right_null = right.is_null().to_numpy()
    if pa.types.is_floating(left.type):
        is_equal = np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-8, atol=1e-8, equal_nan=True
        )
    else:
        is_equal = left.to_numpy() == right.to_numpy()
    return np.where(left_null | right_null, left_null & right_null, is_equal)
