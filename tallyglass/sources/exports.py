"""Readers for Parquet exports, with one `<table>.parquet` file or subdirectory per table."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyglass.schemas import TABLES
from tallyglass.sources.files import escape_glob


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an export or has a different type."""


def export_path(source: str, name: str) -> str:
    """Return the path of a table's export."""
    return f"{source}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an export with its declared schema. No file is opened until the plan executes."""
    return spark.read.schema(TABLES[name].schema).parquet(export_path(source, name))


def read_checked(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an export and validate its schema, for jobs that persist what they read.

    Spark silently fills missing columns with nulls, so the file schema is first compared with
    the declared schema.
    """
    df = read_table(spark, source, name)
    actual_types = dict(spark.read.parquet(export_path(source, name)).dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in df.dtypes
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{export_path(source, name)}: {'; '.join(mismatches)}"
        )
    return df


def stream_table(
    spark: SparkSession, source: str, name: str, *, batch_bytes: int
) -> DataFrame:
    """Read an export as a file stream, with about `batch_bytes` per micro-batch.

    If the export already contains a file, its schema is validated first.
    """
    try:
        read_checked(spark, source, name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(TABLES[name].schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source only accepts a single file if the path is a glob pattern.
    return reader.parquet(export_path(escape_glob(source), f"{{{name}}}"))
