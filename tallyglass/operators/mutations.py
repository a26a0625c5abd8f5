"""Building blocks for INSERT and UPDATE, as transformations that return the rows to write."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tallyglass.functions.numbers import null_to_zero
from tallyglass.functions.times import instant
from tallyglass.operators.joins import null_safe_join_condition
from tallyglass.operators.sorting import SortOrder
from tallyglass.operators.windows import with_window_measures, running_sum
from tallyglass.schemas import TABLES

_AUDIT_TIMESTAMP_COLUMNS = ("created_at", "updated_at", "last_updated")


def conform_to_schema(
    df: DataFrame, table_name: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Select and cast columns to match a table's schema exactly.

    Missing audit timestamp columns are set to `as_of`, if given. Any other missing column takes
    its declared default, or null.
    """
    defaults = {name: lit(value) for name, value in TABLES[table_name].defaults.items()}
    if as_of is not None:
        defaults |= dict.fromkeys(_AUDIT_TIMESTAMP_COLUMNS, instant(as_of))
    values = defaults | {name: col(name) for name in df.columns}
    columns = [
        values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(TABLES[table_name].schema)
    ]
    return df.select(columns)


def last_id(df: DataFrame, id_col: str) -> Column:
    """Return a scalar subquery for the maximum id in a table, or 0 if it is empty."""
    return df.agg(null_to_zero(F.max(id_col))).scalar()


def assign_ids(
    df: DataFrame,
    id_col: str,
    order: SortOrder,
    *,
    after: Column | int = 0,
    where: Column | bool = True,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive ids starting at `after + 1`, following `order`, which must have no ties.

    Rows that do not satisfy `where` are kept with a null id.
    """
    needs_id = lit(where)
    running_count = running_sum(when(needs_id, 1))
    numbered_df = with_window_measures(
        df, {id_col: running_count}, order, spread_like=spread_like
    )
    return numbered_df.withColumn(id_col, when(needs_id, col(id_col) + after))


def filter_new_rows(
    incoming_df: DataFrame, target_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not already in the target table."""
    existing_keys = target_df.select(*key_cols).alias("stored")
    return incoming_df.alias("new").join(
        existing_keys,
        null_safe_join_condition("new", "stored", key_cols, existing_keys.schema),
        "anti",
    )


def compute_updated_rows(
    target_df: DataFrame,
    updates_df: DataFrame,
    key_col: str,
    *,
    guard: Column | bool = True,
) -> DataFrame:
    """Return the matched target rows with every column of `updates_df` applied, including nulls.

    `updates_df` must have one row per key. Unmatched keys and target rows that do not satisfy
    `guard` are excluded.
    """
    update_cols = [name for name in updates_df.columns if name != key_col]
    return (
        target_df.filter(lit(guard))
        .drop(*update_cols)
        .join(updates_df, key_col)
        .select(*target_df.columns)
    )
