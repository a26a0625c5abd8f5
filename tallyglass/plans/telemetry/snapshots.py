"""Shared helpers for snapshot reports.

A snapshot is one export from one server. Exporters can send duplicate rows, so each report
selects its key and output columns and then deduplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from tallyglass.operators.sorting import SortOrder, top_k_distinct
from tallyglass.operators.windows import with_window_measures, row_number

SNAPSHOT_KEY = ("instance", "snapshot_ts")


def filter_postgres(df: DataFrame) -> DataFrame:
    """Return the rows from PostgreSQL servers."""
    return df.filter(col("engine") == "postgres")


def filter_sqlserver(df: DataFrame) -> DataFrame:
    """Return the rows from SQL Server instances."""
    return df.filter(col("engine") == "sqlserver")


def top_k_per_snapshot(df: DataFrame, sort_order: SortOrder, k: int) -> DataFrame:
    """Return the top `k` distinct rows of each snapshot, with a `rank` column."""
    return top_k_distinct(df, sort_order, k, per=SNAPSHOT_KEY)


def rank_within_snapshot(
    df: DataFrame,
    key_cols: Sequence[str],
    sort_order: SortOrder,
    *,
    per: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Deduplicate and rank rows within each snapshot, placing `rank` right after `key_cols`."""
    ranked_df = with_window_measures(
        df.distinct(),
        {"rank": row_number()},
        sort_order,
        per=per,
        spread_like=df,
        compute_once=True,
    )
    leading_cols = (*SNAPSHOT_KEY, *key_cols)
    remaining_cols = [name for name in df.columns if name not in leading_cols]
    return ranked_df.select(*leading_cols, col("rank").cast("int"), *remaining_cols)


def with_database_name(df: DataFrame, servers: DataFrame, *, default: str) -> DataFrame:
    """Add `db_name` by looking up `database_id` in the same snapshot, falling back to `default`."""
    db_names_df = servers.select(
        *SNAPSHOT_KEY, inline("database_names").alias("database_id", "db_name")
    )
    joined_df = df.join(db_names_df.distinct(), [*SNAPSHOT_KEY, "database_id"], "left")
    return joined_df.fillna({"db_name": default})
