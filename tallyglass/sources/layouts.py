"""Partitioning and sort order of the large stored tables, used for data skipping."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tallyglass.schemas import PROPOSAL_STATUSES

PARTITION_COLUMN = "folder"


@dataclass(frozen=True)
class PartitionLayout:
    """A layout partitioned by `column` and sorted by `order` within each partition.

    Directory names cannot round-trip every string, so only values that match `pattern` get their
    own partition. The rest go to the null partition, and `column` is kept in the data files.
    """

    column: str
    pattern: str
    order: tuple[str, ...]

    def cluster(self, df: DataFrame) -> DataFrame:
        """Range-partition by the layout's columns so that each file covers a narrow key range."""
        return df.repartitionByRange(self.column, *self.order)

    def with_folder(self, df: DataFrame) -> DataFrame:
        """Add the partition column, which is null for values that do not match `pattern`."""
        value = col(self.column)
        return df.withColumn(
            PARTITION_COLUMN, when(value.rlike(rf"\A({self.pattern})\z"), value)
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write a DataFrame to a new directory in this layout.

        Input that already has the partition column (see `with_folder`) and is sorted by it and
        `order` is not sorted again.
        """
        output_df = df if PARTITION_COLUMN in df.columns else self.with_folder(df)
        output_df.sortWithinPartitions(PARTITION_COLUMN, *self.order).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(path)

    def prunable(self, df: DataFrame) -> DataFrame:
        """Return the same rows with a plan that enables partition pruning on `column` filters."""
        non_null_partitions_df = df.filter(col(PARTITION_COLUMN) == col(self.column))
        return non_null_partitions_df.unionByName(df.filter(isnull(PARTITION_COLUMN)))


PARTITION_LAYOUTS = {
    "credit_proposals": PartitionLayout(
        "status", "|".join(PROPOSAL_STATUSES), ("created_at", "proposal_id")
    ),
    "metric_samples": PartitionLayout(
        "metric", r"[A-Za-z]\w{0,200}", ("ts", "instance")
    ),
    "counter_points": PartitionLayout("bucket", r"-?\d+", ("instance", "metric", "ts")),
}
