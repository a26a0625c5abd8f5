"""Table resolution for jobs. A source is either an export directory or the root of a store."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyglass.schemas import TABLES
from tallyglass.sources.exports import export_path, read_checked, read_table
from tallyglass.sources.files import FileSystemClient
from tallyglass.sources.samples import SAMPLE_TABLES, read_with_bounded_partitions
from tallyglass.sources.store import Store


def read_tables(
    spark: SparkSession, source: str, *names: str, checked: bool = False
) -> list[DataFrame]:
    """Read the named tables from a source. If `checked`, raise on an export schema mismatch.

    Tables missing from a store are read from the exports that the store was seeded from.
    """
    store = Store(spark, source)
    export_dir = store.origin if store.version else source
    read_export = read_checked if checked else read_table

    def load_table(name: str, session: SparkSession = spark) -> DataFrame:
        if export_dir and name not in store.tables:
            return read_export(session, export_dir, name)
        return Store(session, source, version=store.version).read(name)

    return [
        (
            read_with_bounded_partitions(spark, partial(load_table, name))
            if name in SAMPLE_TABLES
            else load_table(name)
        )
        for name in names
    ]


def is_exported(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether `source` contains an export of the table."""
    return FileSystemClient(spark, source).exists(export_path(source, name))


def open_store_from_exports(
    spark: SparkSession, source: str, target: str | None, *names: str
) -> Store:
    """Open the store at `target`, seeding any of the named tables it lacks from `source`."""
    store = Store(spark, target, origin=Store(spark, source).origin or source)
    missing_tables = [name for name in names if name not in store.tables]
    store.opening.update(
        zip(missing_tables, read_tables(spark, source, *missing_tables, checked=True))
    )
    return store


def run_sql(
    spark: SparkSession,
    source: str,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register each source table as a temp view and run Spark SQL, binding `:name` parameters."""
    exported_tables = [name for name in TABLES if is_exported(spark, source, name)]
    names = Store(spark, source).tables or exported_tables
    for name, df in zip(names, read_tables(spark, source, *names)):
        df.createOrReplaceTempView(name)
    return spark.sql(statement, dict(parameters or {}))
