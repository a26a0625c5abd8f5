"""Test range-partitioned windows against native Spark windows, using skewed data to force splits."""

import random
from datetime import datetime
from decimal import Decimal
from time import monotonic

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tallyglass.operators import windows
from tallyglass.operators.sorting import SortKey, asc, desc, to_sort_columns, top_k
from tests.building import ago, make_df, values
from tests.comparison import assert_table_equal

SORT_VALUES = {
    "bigint": [-(2**63), 2**63 - 1, *range(40)],
    "double": [float("nan"), float("inf"), -float("inf"), 0.0, -0.0, 1e-300, 2.5],
    "decimal(12,2)": [Decimal(cents).scaleb(-2) for cents in range(-9, 9)],
    "timestamp": [ago(microseconds=offset) for offset in range(30)],
    "timestamp_ntz": [datetime(2023, 3, 12, hour, 30, 0, hour) for hour in range(6)],
}


def make_skewed_df(spark, key_type: str):
    rng = random.Random(key_type)
    key_values = SORT_VALUES[key_type]

    def make_row(row_id: int) -> tuple:
        group = rng.choice(["hot", "hot", None, f"small {rng.randrange(100)}"])
        key = rng.choice(
            [None, key_values[0], rng.choice(key_values), rng.choice(key_values)]
        )
        return row_id, group, key, rng.choice([None, None, rng.randint(-9, 9)])

    return make_df(
        spark,
        f"id bigint, grp string, key {key_type}, value int",
        map(make_row, range(3000)),
    )


@pytest.mark.parametrize("kind", SORT_VALUES)
@pytest.mark.parametrize(
    ("per", "descending", "nulls_first"),
    [
        (["grp"], False, False),
        (["grp"], True, True),
        ([], True, False),
        ([], False, True),
    ],
)
def test_measures_match_native_window_functions(
    spark, kind, per, descending, nulls_first
):
    df = make_skewed_df(spark, kind)
    sort_keys = [SortKey("key", descending, nulls_first), desc("id")]
    group_window = Window.partitionBy(*per)
    ordered_window = group_window.orderBy(*to_sort_columns(sort_keys))
    cases = {
        "position": (
            windows.row_number(),
            row_number().over(ordered_window).cast("bigint"),
        ),
        "from_end": (
            windows.reverse_row_number(),
            count("*").over(group_window) - row_number().over(ordered_window) + 1,
        ),
        "running": (windows.running_sum("value"), F.sum("value").over(ordered_window)),
        "with_ties": (
            windows.running_sum_with_ties("value"),
            coalesce(
                F.sum("value").over(group_window.orderBy(sort_keys[0].column())), lit(0)
            ),
        ),
        "total": (windows.group_sum("value"), F.sum("value").over(group_window)),
        "previous": (windows.lag("value"), lag("value").over(ordered_window)),
    }
    measures = {name: measure for name, (measure, _) in cases.items()}
    actual_df = windows.with_window_measures(df, measures, sort_keys, per=per)
    expected_df = df.withColumns({name: column for name, (_, column) in cases.items()})
    assert_table_equal(actual_df.toArrow(), expected_df.toArrow())


def test_range_boundaries_from_different_distribution_give_same_result(spark):
    df = make_skewed_df(spark, "bigint")
    other_df = spark.range(500).withColumns({"grp": lit("hot"), "key": col("id") % 7})
    measures = {
        "n": windows.row_number(),
        "total": windows.running_sum_with_ties("value"),
    }
    expected_df, actual_df = (
        windows.with_window_measures(
            df, measures, [asc("key"), asc("id")], per=["grp"], spread_like=sample_df
        )
        for sample_df in (None, other_df)
    )
    assert_table_equal(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("per", [["grp"], []])
def test_skewed_group_with_tied_keys_is_split_across_partitions(spark, configure, per):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    group_key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    df = spark.range(60_000).select("id", group_key.alias("grp"), lit(0).alias("key"))
    numbered_df = windows.with_window_measures(
        df, {"n": windows.row_number()}, [asc("key"), asc("id")], per=per
    )
    partition_stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        count("n").alias("rows"), F.max("n")
    )
    assert max(partition_stats_df.toArrow()["rows"].to_pylist()) < 6000


def test_row_number_plans_quickly_with_thousands_of_shuffle_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "4000"})
    spark.range(50_000).write.parquet(str(tmp_path / "ids"))
    df = spark.read.parquet(str(tmp_path / "ids"))
    start_time = monotonic()
    numbered_df = windows.with_window_measures(
        df, {"n": windows.row_number()}, [desc("id")]
    )
    assert numbered_df.filter(col("id") + col("n") == 50_000).count() == 50_000
    assert monotonic() - start_time < 90


def test_top_k_respects_null_ordering(spark):
    df = make_df(spark, "id int, key int", [(1, 5), (2, None), (3, 5), (4, 1)])
    assert values(top_k(df, [desc("key"), desc("id")], 2), "rank", "id") == [
        (1, 3),
        (2, 1),
    ]
    assert values(top_k(df, [desc("key", nulls_first=True), asc("id")], 1), "id") == [
        (2,)
    ]
