"""Join and union helpers that extend Spark's built-in operations."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import MapType, StructType

from tallyglass.functions.labels import sorted_label_entries
from tallyglass.scratch import materialize, get_shared_dir


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join_condition(
    left_alias: str, right_alias: str, key_cols: Sequence[str], schema: StructType
) -> Column:
    """Build a null-safe join condition between two aliases, comparing maps by content."""

    def normalize_key(alias: str, name: str) -> Column:
        column = col(f"{alias}.{name}")
        return (
            sorted_label_entries(column)
            if isinstance(schema[name].dataType, MapType)
            else column
        )

    return reduce(
        and_,
        (
            normalize_key(left_alias, name).eqNullSafe(normalize_key(right_alias, name))
            for name in key_cols
        ),
    )


def left_join_salting_nulls(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Left join without skew when many left rows have a null join key.

    Null keys never match but would all hash to one partition, so they are salted by `spread_by`.
    """
    has_null_key = reduce(or_, map(isnull, on))
    salted_left = left_df.withColumn(
        "_spread", when(has_null_key, F.hash(spread_by)).otherwise(0)
    )
    salted_right = right_df.withColumn("_spread", has_null_key.cast("int"))
    return salted_left.join(salted_right, [*on, "_spread"], "left").drop("_spread")


def prefilter_by_keys(
    large_df: DataFrame, keys_df: DataFrame, key_col: str
) -> DataFrame:
    """Filter a large table to the keys in `keys_df`, ahead of a left or anti join against it.

    Spark cannot broadcast the left side of such a join, so it would shuffle the whole table. The
    keys are materialized first so that Spark can broadcast them if they are small enough.
    """
    distinct_keys = materialize(keys_df.select(key_col).distinct())
    return large_df.filter(min_max_filter(distinct_keys, key_col)).join(
        distinct_keys, key_col, "semi"
    )


def min_max_filter(df: DataFrame, col_name: str) -> Column:
    """Build a predicate that checks whether a column is between its minimum and maximum in `df`.

    Applying it to a large table before joining to `df` lets the scan skip row groups.
    """
    min_value, max_value = (
        df.agg(agg_fn(col_name)).scalar() for agg_fn in (F.min, F.max)
    )
    return col(col_name).between(min_value, max_value)


def split_by_group_size(
    df: DataFrame, group_cols: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups with at most `limit` rows and larger groups (None if there are none).

    The group columns must not be null. This triggers a Spark job to compute group sizes. Only large
    groups need the shared directory, but it is always checked so that a job fails up front rather
    than when a group first exceeds the limit.
    """
    get_shared_dir(df.sparkSession)
    oversized_keys = (
        df.groupBy(*group_cols).count().filter(col("count") > limit).select(*group_cols)
    )
    if oversized_keys.isEmpty():
        return df, None
    oversized_keys = materialize(oversized_keys)
    return df.join(oversized_keys, list(group_cols), "anti"), df.join(
        oversized_keys, list(group_cols), "semi"
    )
