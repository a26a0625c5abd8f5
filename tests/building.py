"""Helpers for building small test inputs. Columns omitted from a row default to null."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyglass.clock import EXPORT_TIME
from tallyglass.schemas import TABLES


def ago(**offset: float) -> datetime:
    return EXPORT_TIME - timedelta(**offset)


def to_struct_type(schema: str) -> StructType:
    """Return the schema for a table name or a DDL string."""
    return StructType.fromDDL(TABLES[schema].schema if schema in TABLES else schema)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(to_struct_type(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), to_struct_type(schema))


def write_exports(folder: Path, **tables: Iterable[dict] | pa.Table) -> str:
    """Append a Parquet file to each table's export and return the folder as a source path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    table = df.select(*columns or df.columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its value, or to a tuple for multiple columns. Keys must be unique."""
    rows = values(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key
