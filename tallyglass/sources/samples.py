"""Read metric samples with a bounded number of rows per partition.

Spark sizes scan partitions by bytes on disk. Because labels repeat, a sample takes about 6 bytes
on disk but about 300 in a sort or aggregation, so a default-sized split needs gigabytes of memory.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyglass.functions.labels import sorted_label_entries
from tallyglass.functions.times import MINUTE, floor_time

SAMPLE_TABLES = ("metric_samples", "metric_details")
MAX_ROWS_PER_TASK = 1_500_000
SPLIT_BYTES = 4 * 2**20

_FILES_PER_SPLIT = 32
# Co-locate a series' samples per time bucket to allow partial aggregation before the next shuffle.
_TIME_BUCKET_WIDTH = 10 * MINUTE


def read_with_bounded_partitions(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read samples with `read_fn`, using smaller partitions if any exceeds `MAX_ROWS_PER_TASK`.

    Smaller input splits are tried first because they avoid a shuffle. Parquet row groups cannot be
    split, so oversized ones force a repartition. Triggers one or two Spark jobs to count rows.
    """
    samples = read_fn(spark)
    max_rows, total_rows = _count_partition_rows(samples)
    if max_rows <= MAX_ROWS_PER_TASK:
        return samples
    # The union keeps the result in the caller's session, and the optimizer prunes its empty side.
    samples = samples.limit(0).union(read_fn(_new_session_with_small_splits(spark)))
    max_rows, _ = _count_partition_rows(samples)
    if max_rows <= MAX_ROWS_PER_TASK:
        return samples
    partition_keys = (
        "instance",
        "metric",
        sorted_label_entries("labels"),
        floor_time("ts", _TIME_BUCKET_WIDTH),
    )
    return samples.repartition(
        ceil(2 * total_rows / MAX_ROWS_PER_TASK), *partition_keys
    )


def _count_partition_rows(df: DataFrame) -> tuple[int, int]:
    """Return the row count of the largest partition and the total row count."""
    partition_counts = df.select().groupBy(spark_partition_id()).count()
    max_rows, total_rows = partition_counts.agg(F.max("count"), F.sum("count")).first()
    return max_rows or 0, total_rows or 0


def _new_session_with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with a smaller split size, which cannot be set as a read option."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", SPLIT_BYTES // _FILES_PER_SPLIT)
    return session
