"""Hot key detection and salting to mitigate data skew.

A small sample determines how rows are partitioned. It never affects the results.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    element_at,
    explode,
    floor,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    rand,
    sequence,
    when,
    xxhash64,
)

from tallyglass.functions.constants import typed_literal

# Caps the sample size, and therefore the size of everything planned from the sample.
MAX_SAMPLE_ROWS = 20_000
SAMPLE_ROWS_PER_TASK = 16
SAMPLE_ROWS_PER_SLICE = 3


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Draw a uniform sample of a few rows per shuffle partition in a single pass."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(num_partitions * SAMPLE_ROWS_PER_TASK, MAX_SAMPLE_ROWS)
    return (
        df.withColumn("_lot", rand(0) * sample_size)
        .groupBy(floor("_lot"))
        .agg(*(min_by(name, "_lot").alias(name) for name in df.columns))
        .select(*df.columns)
    )


def is_hot_key(sample_count: int) -> bool:
    """Check whether a key with this many sampled rows would fill more than half a partition."""
    return sample_count > SAMPLE_ROWS_PER_TASK // 2


def salt_bucket_count(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return the number of salt buckets per key, 1 unless the key is hot. Triggers one Spark job."""
    key_hash = xxhash64(*key_cols)
    key_counts = Counter(
        row[0] for row in sample_for_skew(df.select(key_hash.alias("key"))).collect()
    )
    hot_key_buckets = {
        hash_value: -(-n // SAMPLE_ROWS_PER_SLICE)
        for hash_value, n in key_counts.items()
        if is_hot_key(n)
    }
    if not hot_key_buckets:
        return lit(1)
    bucket_count_map = map_from_arrays(
        typed_literal(list(hot_key_buckets), "array<bigint>"),
        typed_literal(list(hot_key_buckets.values()), "array<int>"),
    )
    return when(
        key_hash.isin(list(hot_key_buckets)), element_at(bucket_count_map, key_hash)
    ).otherwise(1)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates any key skew in `left_df`.

    Left rows with a hot key are salted by `spread_by`, and the matching right rows are replicated
    to every salt bucket. Unlike adaptive query execution, this also splits a key that came from a
    single input file. If `left_df` is expensive to compute, pass a cheaper DataFrame with the same
    keys as `spread_like` to sample instead.
    """
    num_buckets = salt_bucket_count(left_df if spread_like is None else spread_like, on)
    salted_left = left_df.withColumn("_salt", pmod(F.hash(spread_by), num_buckets))
    replicated_right = right_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_left.join(replicated_right, [*on, "_salt"], how).drop("_salt")
