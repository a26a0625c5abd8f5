"""Tests that metric samples are read without row loss into partitions with bounded row counts."""

import pytest
from pyspark.sql.functions import (
    col,
    create_map,
    floor,
    lit,
    spark_partition_id,
    timestamp_millis,
    unix_millis,
)

from tallyglass.plans.metrics import reports
from tallyglass.sources.tables import read_tables
from tests.building import ago, values

NUM_ROWS = 1_600_000
NUM_SERVERS = 100
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def dense_export(spark, configure, tmp_path):
    """Return a function that writes the samples to one Parquet file that fits in one input split.

    Each sample's value is its age in tenths of a second.
    """
    configure(
        {"spark.sql.files.openCostInBytes": "128m", MAX_PARTITION_BYTES_KEY: "128m"}
    )

    def write_samples(row_group_bytes: int) -> str:
        age = floor(col("id") / NUM_SERVERS)
        samples_df = spark.range(0, NUM_ROWS, numPartitions=1).select(
            (col("id") % NUM_SERVERS).cast("string").alias("instance"),
            lit("load").alias("metric"),
            create_map(lit("pool"), lit("main")).alias("labels"),
            timestamp_millis(unix_millis(lit(ago())) - age * 100).alias("ts"),
            age.cast("double").alias("value"),
        )
        parquet_options = {
            "parquet.block.size": row_group_bytes,
            "parquet.enable.dictionary": False,
        }
        writer = samples_df.write.options(compression="none", **parquet_options)
        writer.parquet(f"{tmp_path}/metric_samples.parquet")
        return str(tmp_path)

    return write_samples


def count_rows_per_partition(df) -> list[int]:
    return [
        count for (count,) in values(df.groupBy(spark_partition_id()).count(), "count")
    ]


def test_dense_file_is_split_without_shuffle(spark, dense_export, capsys):
    source = dense_export(row_group_bytes=2**20)
    (samples_df,) = read_tables(spark, source, "metric_samples")
    partition_sizes = count_rows_per_partition(samples_df)
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 4
    samples_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert (
        samples_df.sparkSession is spark
        and spark.conf.get(MAX_PARTITION_BYTES_KEY) == "128m"
    )
    legend = values(reports.series_legend(spark, source), "last_value", "max_value")
    assert legend == [(0, NUM_ROWS / NUM_SERVERS - 1)] * NUM_SERVERS


def test_oversized_row_group_is_repartitioned(spark, dense_export, configure, capsys):
    source = dense_export(row_group_bytes=2**27)
    partition_sizes = count_rows_per_partition(
        *read_tables(spark, source, "metric_samples")
    )
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 2
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    aligned_df = reports.aligned_series(spark, source)
    aligned_df.explain()
    assert "LessThanOrEqual(ts," in capsys.readouterr().out
    expected_steps = [
        (ago(seconds=age / 10), age) for age in range(0, NUM_ROWS // NUM_SERVERS, 300)
    ]
    assert sorted(values(aligned_df, "step_ts", "value")) == sorted(
        expected_steps * NUM_SERVERS
    )
