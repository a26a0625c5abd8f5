"""Correlate database executions with application trace spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    substr,
    when,
)

from tallyglass.functions.numbers import null_to_zero, ratio
from tallyglass.functions.sql_text import (
    extract_statement,
    parse_comment_tags,
    get_tag_value,
)
from tallyglass.operators.hierarchy import MAX_NODES_PER_ROW, fold_ancestors
from tallyglass.operators.joins import left_join_salting_nulls

SPAN_KEY = ("trace_id", "span_id")


def with_tags(samples: DataFrame) -> DataFrame:
    """Add caller and trace context columns parsed from each statement's leading comment.

    Trace and span IDs come from `ddtid` and `ddsid` when both are present, falling back to the two
    middle fields of a W3C `traceparent`. Values are not decoded or normalized.
    """

    def get_tag(name: str) -> Column:
        return get_tag_value("tags", name)

    def resolve_id(tag_name: str, traceparent_index: int) -> Column:
        parts = split(get_tag("traceparent"), "-")
        return when(
            get_tag("ddtid").isNotNull() & get_tag("ddsid").isNotNull(),
            get_tag(tag_name),
        ).when(array_size(parts) == 4, get(parts, traceparent_index))

    fallback_env = when(
        get_tag("ddtag").startswith("env:"), substr(get_tag("ddtag"), lit(5))
    )
    tag_cols = {
        "db_service": get_tag("dddbs"),
        "service": get_tag("ddps"),
        "env": coalesce(get_tag("dde"), fallback_env),
        "version": get_tag("ddpv"),
        "trace_id": resolve_id("ddtid", 1),
        "span_id": resolve_id("ddsid", 2),
    }
    return (
        samples.withColumn("tags", parse_comment_tags("sql_text"))
        .withColumns(tag_cols)
        .drop("tags")
    )


def extract_query_tags(samples: DataFrame) -> DataFrame:
    """Return each execution's caller tags, trace IDs and statement without its leading comment."""
    statement = extract_statement("sql_text").alias("statement")
    tagged = with_tags(samples)
    return tagged.select(
        "sample_id", "db_service", "service", "env", "version", *SPAN_KEY, statement
    ).distinct()


def correlate_with_spans(samples: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join each execution to its span and that span's parent, keeping unmatched executions."""
    executions = with_tags(samples).select(
        "sample_id",
        *SPAN_KEY,
        col("duration_ms").alias("db_ms"),
        "wait_type",
        "wait_ms",
    )
    execution_spans = spans.select(
        *SPAN_KEY,
        "parent_span_id",
        col("duration_ms").alias("span_ms"),
        lit(True).alias("found"),
    )
    parent_spans = spans.select(
        "trace_id",
        col("span_id").alias("parent_span_id"),
        "service",
        "resource",
        col("duration_ms").alias("app_ms"),
    )
    joined = left_join_salting_nulls(
        executions.distinct(),
        execution_spans.distinct(),
        SPAN_KEY,
        spread_by="sample_id",
    )
    return left_join_salting_nulls(
        joined,
        parent_spans.distinct(),
        ["trace_id", "parent_span_id"],
        spread_by="sample_id",
    ).select(
        "sample_id",
        *SPAN_KEY,
        isnotnull("found").alias("matched"),
        "service",
        "resource",
        "app_ms",
        "span_ms",
        "db_ms",
        "wait_type",
        "wait_ms",
    )


def get_endpoint_times(
    samples: DataFrame, spans: DataFrame, *, in_row: int = MAX_NODES_PER_ROW
) -> DataFrame:
    """Aggregate application, database and wait time per endpoint.

    A request is a root span, and its service and resource identify the endpoint. Each execution is
    attributed to the root ancestor of its span, at any depth. Executions with no root span are
    grouped under a null endpoint.
    """
    endpoint_key = ("service", "resource")
    nodes = spans.select(
        "trace_id",
        col("span_id").alias("node"),
        col("parent_span_id").alias("parent"),
        struct(*endpoint_key).alias("value"),
    )
    span_endpoints = (
        fold_ancestors(nodes, ["trace_id"], lambda ancestor, _: ancestor, in_row=in_row)
        .filter(isnull("parent"))
        .select("trace_id", col("node").alias("span_id"), "value.*")
    )
    db_stats_by_span = (
        with_tags(samples)
        .select("sample_id", *SPAN_KEY, "duration_ms", "wait_ms")
        .distinct()
        .groupBy(*SPAN_KEY)
        .agg(
            count("*").alias("db_calls"),
            F.sum("duration_ms").alias("db_ms"),
            F.sum("wait_ms").alias("wait_ms"),
        )
        .join(span_endpoints, list(SPAN_KEY), "left")
    )
    requests = (
        spans.filter(isnull("parent_span_id"))
        .select(*SPAN_KEY, *endpoint_key, col("duration_ms").alias("app_ms"))
        .distinct()
    )
    return (
        requests.unionByName(db_stats_by_span, allowMissingColumns=True)
        .groupBy(*endpoint_key)
        .agg(
            count_if(isnull("db_calls")).alias("requests"),
            F.sum("app_ms").alias("app_ms"),
            null_to_zero(F.sum("db_calls")).alias("db_calls"),
            F.sum("db_ms").alias("db_ms"),
            F.sum("wait_ms").alias("wait_ms"),
        )
        .withColumn("db_pct", ratio(col("db_ms").cast("double") * 100, "app_ms"))
    )


def build_call_paths(spans: DataFrame, *, in_row: int = MAX_NODES_PER_ROW) -> DataFrame:
    """Return span count, trace count and total duration for each service call path.

    A path lists the services from a span's topmost ancestor down to the span itself. `rooted` is
    false if that ancestor references a missing parent span.
    """
    nodes = spans.select(
        "trace_id",
        col("span_id").alias("node"),
        col("parent_span_id").alias("parent"),
        col("service").alias("value"),
        "duration_ms",
    )
    paths = fold_ancestors(
        nodes,
        ["trace_id"],
        lambda prefix, suffix: concat(prefix, lit(">"), suffix),
        in_row=in_row,
    )
    return (
        paths.withColumns({"call_path": col("value"), "rooted": isnull("parent")})
        .groupBy("trace_id", "call_path", "rooted")
        .agg(count("*").alias("spans"), F.sum("duration_ms").alias("duration_ms"))
        .groupBy("call_path", "rooted")
        .agg(
            F.sum("spans").alias("span_count"),
            count("*").alias("trace_count"),
            F.sum("duration_ms").alias("total_ms"),
        )
    )
