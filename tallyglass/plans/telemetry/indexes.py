"""Reports on missing, unused and fragmented indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    inline,
    isnotnull,
    lit,
    md5,
    replace,
    substring,
    upper,
    when,
)

from tallyglass.functions.numbers import null_to_zero, widen_to_decimal
from tallyglass.functions.text import format_bytes
from tallyglass.operators.sorting import SortKey, asc, desc
from tallyglass.plans.telemetry.snapshots import (
    SNAPSHOT_KEY,
    filter_postgres,
    rank_within_snapshot,
    filter_sqlserver,
    top_k_per_snapshot,
    with_database_name,
)
from tallyglass.plans.telemetry.tables import TABLE_KEY, full_name

_INDEX_KEY = (*TABLE_KEY, "index_id")
_SUGGESTION_KEY = (*TABLE_KEY, "index_handle")
_READ_COUNTERS = ("user_seeks", "user_scans", "user_lookups")


def find_unscanned_indexes(tables: DataFrame) -> DataFrame:
    """Find PostgreSQL indexes with no scans, excluding primary keys, ranked largest first."""
    unscanned_df = (
        filter_postgres(tables)
        .select(*SNAPSHOT_KEY, *TABLE_KEY, full_name(), inline("index_list"))
        .filter((col("idx_scan") == 0) & ~col("name").contains("pkey"))
        .select(
            *SNAPSHOT_KEY,
            *_INDEX_KEY,
            "full_name",
            col("name").alias("index_name"),
            "index_bytes",
        )
    )
    ranked_df = rank_within_snapshot(
        unscanned_df,
        _INDEX_KEY,
        [desc("index_bytes", nulls_first=True), *map(asc, _INDEX_KEY)],
    )
    return ranked_df.withColumn("index_size", format_bytes("index_bytes")).drop(
        "index_bytes"
    )


def find_unused_indexes(tables: DataFrame) -> DataFrame:
    """Find indexes on SQL Server user tables with no reads, ranked by update count descending."""
    matching_usage = F.filter(
        "index_usage", lambda usage: usage["index_id"] == col("index_id")
    )
    indexes_df = (
        filter_sqlserver(tables)
        .filter("is_user_table")
        .select(
            *SNAPSHOT_KEY, *TABLE_KEY, "table_name", "index_usage", inline("index_list")
        )
        .filter(upper("type_desc") != "HEAP")
        .withColumn("usage", get(matching_usage, 0))
        .select(
            *_index_columns(),
            *(f"usage.{name}" for name in _READ_COUNTERS),
            "usage.user_updates",
        )
    )
    for name in _READ_COUNTERS:
        indexes_df = indexes_df.filter(null_to_zero(name) == 0)
    return _rank_in_database(indexes_df, _INDEX_KEY, desc("user_updates"))


def find_fragmented_indexes(
    tables: DataFrame, *, percent_above: float = 10, pages_above: int = 1000
) -> DataFrame:
    """Find SQL Server indexes above the page and fragmentation thresholds, most fragmented first."""
    fragmentation_col = "avg_fragmentation_in_percent"
    fragmented_df = (
        filter_sqlserver(tables)
        .select(*SNAPSHOT_KEY, *TABLE_KEY, "table_name", inline("index_list"))
        .filter(
            (col(fragmentation_col) > percent_above) & (col("page_count") > pages_above)
        )
        .select(*_index_columns(), fragmentation_col, "page_count")
    )
    return _rank_in_database(fragmented_df, _INDEX_KEY, desc(fragmentation_col))


def missing_index_advice(tables: DataFrame) -> DataFrame:
    """Rank SQL Server's missing index suggestions by expected gain and propose a name for each.

    `index_name` is the prefix of a CREATE INDEX statement and retains the closing brackets from
    the column list. `clean_name` is the index name alone, with those brackets removed.
    """
    column_suffix = _replace(
        _replace(coalesce("equality_columns", lit("")), ", ", "_"), "[", ""
    )
    proposed_name = concat(lit("IX_"), "table_name", lit("_"), column_suffix)
    suggestions_df = explode_index_suggestions(tables).select(
        *SNAPSHOT_KEY,
        *_SUGGESTION_KEY,
        expected_gain().alias("improvement"),
        concat(lit("CREATE INDEX "), proposed_name).alias("index_name"),
        _replace(proposed_name, "]", "").alias("clean_name"),
        "equality_columns",
        "inequality_columns",
        "included_columns",
        "user_seeks",
        "user_scans",
        "avg_total_user_cost",
        "avg_user_impact",
    )
    return _rank_in_database(suggestions_df, _SUGGESTION_KEY, desc("improvement"))


def missing_index_impact(
    tables: DataFrame, servers: DataFrame, *, k: int = 10
) -> DataFrame:
    """Return the top `k` index suggestions per snapshot by estimated impact, across databases."""
    candidates_df = (
        explode_index_suggestions(tables)
        .filter(col("avg_user_impact") > 0)
        .select(
            *SNAPSHOT_KEY,
            *_SUGGESTION_KEY,
            "table_name",
            "avg_user_impact",
            "user_seeks",
        )
    )
    top_k_df = top_k_per_snapshot(
        candidates_df, [desc("avg_user_impact"), *map(asc, _SUGGESTION_KEY)], k
    )
    return with_database_name(top_k_df, servers, default="unknown").select(
        *SNAPSHOT_KEY,
        "rank",
        "index_handle",
        "db_name",
        coalesce("table_name", lit("unknown")).alias("table_name"),
        col("avg_user_impact").try_cast("bigint").alias("avg_user_impact"),
        "user_seeks",
    )


def build_index_recommendations(tables: DataFrame, servers: DataFrame) -> DataFrame:
    """Build a CREATE INDEX statement for each currently suggested index, with its target database.

    Suggestions are cumulative, so only each server's latest snapshot is used. Tables absent from
    that snapshot get no recommendations. Suggestions for the same index are aggregated into one
    row, with their expected gains summed.
    """
    latest_snapshots_df = tables.groupBy("instance").agg(
        F.max("snapshot_ts").alias("snapshot_ts")
    )
    recommendations_df = (
        explode_index_suggestions(
            tables.join(latest_snapshots_df, list(SNAPSHOT_KEY), "semi")
        )
        .distinct()
        .withColumn("statement", _create_index_ddl())
        .filter(isnotnull("statement"))
        .groupBy(*SNAPSHOT_KEY, "database_id", "schema_name", "table_name", "statement")
        .agg(
            F.sum(expected_gain()).alias("improvement"),
            F.max("avg_user_impact").alias("max_impact_pct"),
        )
    )
    database_key = [*SNAPSHOT_KEY, "database_id"]
    enriched_df = with_database_name(recommendations_df, servers, default="unknown")
    return enriched_df.select(
        *database_key, "db_name", *recommendations_df.drop(*database_key).columns
    )


def explode_index_suggestions(tables: DataFrame) -> DataFrame:
    """Return one row per SQL Server missing index suggestion, with its table's key and name."""
    name_cols = ("schema_name", "table_name")
    return filter_sqlserver(tables).select(
        *SNAPSHOT_KEY, *TABLE_KEY, *name_cols, inline("missing_indexes")
    )


def expected_gain() -> Column:
    """Estimate an index's benefit as average query cost * average impact * (seeks + scans)."""
    usage_count = (
        widen_to_decimal("user_seeks") + widen_to_decimal("user_scans")
    ).cast("double")
    return col("avg_total_user_cost") * col("avg_user_impact") * usage_count


def _create_index_ddl() -> Column:
    """Build the T-SQL DDL for a suggestion, or null if it lacks a schema, table or key columns.

    The index name ends in a hash of the definition, which keeps it short and distinguishes
    indexes on different columns.
    """

    def null_if_empty(name: str) -> Column:
        return when(col(name) != "", col(name))

    key_columns = concat_ws(
        ", ", null_if_empty("equality_columns"), null_if_empty("inequality_columns")
    )
    include_clause = concat(
        lit("INCLUDE ("), null_if_empty("included_columns"), lit(")")
    )
    definition = concat_ws(" ", concat(lit("("), key_columns, lit(")")), include_clause)
    schema, table = (
        _replace(col(name), "]", "]]") for name in ("schema_name", "table_name")
    )
    statement = format_string(
        "CREATE NONCLUSTERED INDEX [IX_%s_%s] ON [%s].[%s] %s",
        table,
        substring(md5(definition), 1, 8),
        schema,
        table,
        definition,
    )
    return when((key_columns != "") & schema.isNotNull() & table.isNotNull(), statement)


def _index_columns() -> list[Column | str]:
    return [
        *SNAPSHOT_KEY,
        *_INDEX_KEY,
        "table_name",
        col("name").alias("index_name"),
        "type_desc",
    ]


def _rank_in_database(
    df: DataFrame, key_cols: tuple[str, ...], sort_key: SortKey
) -> DataFrame:
    database_col, *tiebreaker_cols = key_cols
    return rank_within_snapshot(
        df,
        key_cols,
        [sort_key, *map(asc, tiebreaker_cols)],
        per=[*SNAPSHOT_KEY, database_col],
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
