"""Link slow SQL Server statements to their query plans, scanned tables and index suggestions."""

import sys
from collections import Counter
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, inline_outer, isnotnull
from pyspark.sql.pandas.types import from_arrow_type

from tallyglass.functions.numbers import null_to_zero, truncated_ratio
from tallyglass.operators.skew import salted_join
from tallyglass.operators.sorting import asc, desc, top_k
from tallyglass.plans.telemetry.indexes import expected_gain, explode_index_suggestions
from tallyglass.plans.telemetry.snapshots import (
    SNAPSHOT_KEY,
    rank_within_snapshot,
    filter_sqlserver,
)
from tallyglass.scratch import materialize

_SCANS_ARROW_TYPE = pa.list_(
    pa.struct({"table_name": pa.string(), "scans": pa.int32()})
)
_SUGGESTION_COLUMNS = (
    "index_handle",
    "equality_columns",
    "inequality_columns",
    "included_columns",
)

# Pickle this module by value so executors can parse plans without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def diagnose_statements(
    statements: DataFrame, servers: DataFrame, tables: DataFrame
) -> DataFrame:
    """Rank executed statements by mean time and return one row per statement and scanned table.

    Each row includes the index suggestion with the highest expected gain for that table in the
    statement's database. A statement with no scans or no parsable plan gets one row with a null
    table name.
    """
    executed = filter_sqlserver(statements).where(col("execution_count") > 0)
    mean_time = truncated_ratio("total_elapsed_time", "execution_count").alias("avg_us")
    timings = executed.select(
        *SNAPSHOT_KEY, "query_id", mean_time, "plan_handle", "database_id"
    )
    ranked = rank_within_snapshot(
        timings, ["query_id"], [desc("avg_us"), asc("query_id")]
    )

    plan_key = [*SNAPSHOT_KEY, "plan_handle"]
    statement_scans = materialize(
        salted_join(
            ranked,
            _parse_cached_plans(servers),
            plan_key,
            "left",
            spread_by="query_id",
            spread_like=timings,
        )
        .select("*", isnotnull("scanned").alias("has_plan"), inline_outer("scanned"))
        .drop("plan_handle", "scanned")
    )

    table_key = [*SNAPSHOT_KEY, "database_id", "table_name"]
    suggestions = explode_index_suggestions(tables).withColumn(
        "improvement", expected_gain()
    )
    top_suggestions = top_k(
        suggestions,
        [desc("improvement"), asc("object_id"), asc("index_handle")],
        1,
        per=table_key,
    )
    return salted_join(
        statement_scans,
        top_suggestions.drop("rank"),
        table_key,
        "left",
        spread_by="query_id",
    ).select(
        *SNAPSHOT_KEY,
        *("query_id", "rank", "avg_us", "has_plan", "table_name"),
        null_to_zero("scans").alias("scans"),
        *_SUGGESTION_COLUMNS,
        "improvement",
    )


def parse_scanned_tables(plan_xml: str | None) -> list[tuple[str, int]] | None:
    """Return a plan's (table name, scan count) pairs, or None if its XML is missing or invalid."""

    def get_local_name(element: ElementTree.Element) -> str:
        return element.tag.rpartition("}")[2].lower()

    try:
        root = ElementTree.fromstring(plan_xml or "")
    except ElementTree.ParseError:
        return None
    scans = (
        element
        for element in root.iter()
        if get_local_name(element) in ("tablescan", "indexscan")
    )
    tables = (
        next(
            (child.get("Table") for child in scan if get_local_name(child) == "object"),
            None,
        )
        for scan in scans
    )
    unquoted_names = (
        t[1:-1] if t[:1] + t[-1:] == "[]" else t for t in tables if t is not None
    )
    return list(Counter(unquoted_names).items())


def _parse_cached_plans(servers: DataFrame) -> DataFrame:
    """Parse each cached plan into a `scanned` column of per-table scan counts.

    Parsing happens in the scan stage, so the XML is never shuffled.
    """

    @arrow_udf(from_arrow_type(_SCANS_ARROW_TYPE))
    def parse_plans(plans: pa.Array) -> pa.Array:
        return pa.array(
            [parse_scanned_tables(plan.as_py()) for plan in plans], _SCANS_ARROW_TYPE
        )

    cached_plans = servers.select(*SNAPSHOT_KEY, inline("cached_plans"))
    return cached_plans.select(
        *SNAPSHOT_KEY, "plan_handle", parse_plans("query_plan").alias("scanned")
    ).distinct()
