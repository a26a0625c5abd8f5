"""Table validation and profiling, since Parquet enforces no constraints and stores few statistics."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    map_from_arrays,
    sort_array,
    struct,
)

from tallyglass.functions.numbers import null_to_zero
from tallyglass.operators.joins import union_all
from tallyglass.schemas import TABLES, Table


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of rows checked and violations found for each table and declared rule.

    A foreign key is checked only if its parent table is in `tables`.
    """
    return union_all(_check_table(name, tables) for name in tables)


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Compute the row count, null count, approximate distinct count, min and max of each column.

    Min and max are null for string columns, to keep names and tax ids out of the statistics.
    """
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            approx_count_distinct(name, 0.1).alias("distinct_estimate"),
            (lit(None) if dtype == "string" else F.min(name))
            .cast("string")
            .alias("min_value"),
            (lit(None) if dtype == "string" else F.max(name))
            .cast("string")
            .alias("max_value"),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def exceeds_max_length(table: str, columns: Iterable[str] | None = None) -> Column:
    """Check whether any of `columns` (default: all with a limit) exceeds its max length in code points."""
    limits = TABLES[table].max_lengths
    return _any_true(length(name) > limits[name] for name in columns or limits)


def _check_table(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    df, table = tables[name], TABLES[name]
    counts = {
        rule: count_if(is_violated)
        for rule, is_violated in _build_row_rules(name, table).items()
    }
    row_checks_df = df.agg(
        count("*").alias("rows_checked"),
        map_from_arrays(lit(list(counts)), array(*counts.values())).alias("counts"),
    ).select("rows_checked", explode("counts").alias("rule", "violations"))

    # Pre-aggregate counts per value to avoid skew: a hot key is then a single row in every shuffle.
    def count_violations(rule: str, value_counts_df: DataFrame) -> DataFrame:
        return value_counts_df.agg(
            null_to_zero(F.sum("count")).alias("violations")
        ).withColumns({"rule": lit(rule), "rows_checked": lit(0)})

    def find_duplicates(column: str) -> DataFrame:
        return df.dropna(subset=column).groupBy(column).count().filter(col("count") > 1)

    def find_orphans(column: str, parent: str) -> DataFrame:
        parent_keys_df = (
            tables[parent].select(col(TABLES[parent].key).alias(column)).distinct()
        )
        return df.groupBy(column).count().join(parent_keys_df, column, "anti")

    results = [row_checks_df]
    results += (
        [count_violations("primary_key", find_duplicates(table.key))]
        if table.key
        else []
    )
    results += [
        count_violations("unique", find_duplicates(column)) for column in table.unique
    ]
    results += [
        count_violations("foreign_key", find_orphans(column, parent))
        for column, parent in table.parents.items()
        if parent in tables
    ]
    return (
        union_all(results)
        .agg(
            F.max("rows_checked").alias("rows_checked"),
            sort_array(collect_list(struct("rule", "violations"))).alias("rules"),
        )
        .select(lit(name).alias("table_name"), "rows_checked", inline("rules"))
        .select("table_name", "rule", "rows_checked", "violations")
    )


def _build_row_rules(name: str, table: Table) -> dict[str, Column]:
    rules = {"not_null": _any_true(map(isnull, table.required))}
    if table.max_lengths:
        rules["length"] = exceeds_max_length(name)
    if table.listed_values:
        allowed_values = table.listed_values.items()
        rules["listed_value"] = _any_true(
            ~col(column).isin(*values) for column, values in allowed_values
        )
    return rules


def _any_true(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False)).eqNullSafe(True)
