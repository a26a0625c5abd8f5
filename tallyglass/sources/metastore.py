"""Register stored tables in the Spark catalog and compute optimizer statistics."""

from tallyglass.sources.layouts import PARTITION_COLUMN, PARTITION_LAYOUTS
from tallyglass.sources.store import Store


def register_table(store: Store, name: str, database: str) -> None:
    """Register the current snapshot of a stored table as an external table and analyze it.

    The catalog table does not track later changes; compact and re-register it to pick them up.
    """
    spark = store.spark
    table_name = f"{database}.{name}"
    location = store.single_folder(name)
    schema = store.read(name).schema
    if spark.catalog.tableExists(table_name):
        # Dropping a non-external table would delete its data files.
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(f"{table_name} exists and is not an external table")
        spark.sql(f"DROP TABLE {table_name}")

    partition_clause = (
        f"PARTITIONED BY ({PARTITION_COLUMN} STRING)"
        if name in PARTITION_LAYOUTS
        else ""
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION :location",
        {"location": location},
    )
    if partition_clause:
        spark.catalog.recoverPartitions(table_name)
    spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR ALL COLUMNS")
