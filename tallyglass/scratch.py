"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is written there survives the loss of an executor. Returned DataFrames read from it lazily,
so it is left in place, to be expired by the folder's retention policy.
"""

import re
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyglass.session import configured

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's shared scratch directory. Raise on a cluster with none configured.

    Jobs that only need it for large inputs call this up front, to fail fast at any input size.
    """
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_process_temp_dir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to every executor."""
    return f"{get_shared_dir(spark)}/tallyglass/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, *, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, truncating its lineage.

    Unlike `checkpoint()`, Parquet supports column pruning and gives the optimizer an accurate
    size. The upstream shuffle files are never read again, so they are cleaned up immediately
    instead of at a later garbage collection.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, "rows")
    with configured(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _get_process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tallyglass-")
