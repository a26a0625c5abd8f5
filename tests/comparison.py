"""Helpers for comparing a job's output with its DuckDB reference query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tallyglass.catalog import JOBS
from tallyglass.plans.credit import duckdb_sql as credit
from tallyglass.plans.metrics import duckdb_sql as metrics
from tallyglass.plans.orders import duckdb_sql as orders
from tallyglass.plans.telemetry import duckdb_sql as telemetry
from tallyglass.plans.tracing import duckdb_sql as tracing
from tallyglass.schemas import TABLES
from tallyglass.streaming import duckdb_sql as streams

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in (credit, orders, telemetry, tracing, metrics, streams)
    if hasattr(module, name.upper())
}


def run_sql(sql: str, source: Path) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for export in Path(source).glob("*.parquet"):
            if export.stem in TABLES:
                path_glob = export / "*.parquet" if export.is_dir() else export
                conn.execute(f"CREATE VIEW {export.stem} AS FROM '{path_glob}'")
        return conn.sql(sql).to_arrow_table()


def assert_table_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{normalize_type(data_type.value_type)}>"
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "wall time"
        return str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in table.column_names if name not in float_cols]

    def sort_key(row: dict) -> tuple:
        rounded = [
            None if row[name] is None else f"{row[name] + 0.0:.6g}"
            for name in float_cols
        ]
        return [(row[name] is None, str(row[name])) for name in exact_cols], str(
            rounded
        )

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
