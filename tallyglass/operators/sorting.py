"""Sort orders with explicit null ordering, and top-k selection based on them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    bitwise_not,
    col,
    dense_rank,
    desc_nulls_first,
    desc_nulls_last,
    isnan,
    row_number,
    unix_micros,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tallyglass.functions.times import wall_time


@dataclass(frozen=True)
class SortKey:
    """One column of a sort order."""

    name: str
    descending: bool
    nulls_first: bool

    def column(self) -> Column:
        """Return the sort expression for `orderBy`."""
        if self.descending:
            return (desc_nulls_first if self.nulls_first else desc_nulls_last)(
                self.name
            )
        return (asc_nulls_first if self.nulls_first else asc_nulls_last)(self.name)

    def comparable(self, value: Column, data_type: DataType) -> list[Column]:
        """Return struct fields whose ordering under `<` matches this key's sort order."""
        fields = [value.isNotNull() if self.nulls_first else value.isNull()]
        if isinstance(data_type, TimestampType):
            value = unix_micros(value)
        elif isinstance(data_type, TimestampNTZType):
            value = value - wall_time(datetime(1970, 1, 1))
        elif self.descending and not isinstance(data_type, NumericType):
            raise TypeError(
                f"cannot reverse {self.name}, which is {data_type.simpleString()}"
            )
        if not self.descending:
            return [*fields, value]
        if isinstance(data_type, IntegralType):
            return [*fields, bitwise_not(value)]
        if isinstance(data_type, DoubleType | FloatType):
            fields.append(~isnan(value))
        return [*fields, -value]


SortOrder = Sequence[SortKey]


def asc(name: str, *, nulls_first: bool = False) -> SortKey:
    """Create an ascending sort key."""
    return SortKey(name, descending=False, nulls_first=nulls_first)


def desc(name: str, *, nulls_first: bool = False) -> SortKey:
    """Create a descending sort key."""
    return SortKey(name, descending=True, nulls_first=nulls_first)


def to_sort_columns(order: SortOrder) -> list[Column]:
    """Convert a sort order to sort expressions for `orderBy`."""
    return [key.column() for key in order]


def sorted_summary(totals: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a low-cardinality aggregate in a single partition.

    One task merges the partial aggregates and sorts them, which avoids the sampling job and the
    shuffle of a distributed sort.
    """
    return totals.coalesce(1).sortWithinPartitions(*order)


def top_k(
    df: DataFrame, order: SortOrder, k: int, *, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows, overall or per group, with a 1-based `rank`.

    Spark keeps only `k` rows per group in each task before the shuffle, so group size does not
    matter. This holds for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    sort_cols = to_sort_columns(order)
    if not per:
        df = df.orderBy(*sort_cols).limit(k)
    rank = row_number().over(Window.partitionBy(*per).orderBy(*sort_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def top_k_distinct(
    df: DataFrame, order: SortOrder, k: int, *, per: Sequence[str]
) -> DataFrame:
    """Return the top `k` distinct rows per group. Only duplicate rows may tie in `order`.

    Duplicates share a dense rank, so they can be dropped after the limit, which avoids a
    deduplication shuffle before it.
    """
    rank = dense_rank().over(Window.partitionBy(*per).orderBy(*to_sort_columns(order)))
    return df.withColumn("rank", rank).filter(col("rank") <= k).distinct()
