"""Streaming correlation of query executions with trace spans.

Either side can arrive arbitrarily late, so a stream-stream join could never evict its state.
Instead, spans and executions still waiting for their span are persisted in state tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tallyglass.functions.constants import empty_df_like
from tallyglass.operators.joins import prefilter_by_keys
from tallyglass.operators.mutations import filter_new_rows
from tallyglass.operators.skew import salted_join
from tallyglass.plans.tracing.reports import SAMPLES, SPANS
from tallyglass.plans.tracing.traces import SPAN_KEY, with_tags
from tallyglass.scratch import materialize
from tallyglass.sources.store import Change, Store
from tallyglass.streaming.runner import TriggerConfig, write_stream_to_store

MATCHES = "trace_matches"
SEEN_SPANS = "seen_spans"
EARLY_EXECUTIONS = "early_executions"


def stream_trace_correlation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Append each execution to the matches table once it and its span have arrived, in any order."""
    executions = with_tags(pace.read(spark, source, SAMPLES)).select(
        "sample_id",
        *SPAN_KEY,
        "instance",
        "wait_type",
        col("duration_ms").alias("db_ms")
    )
    spans = pace.read(spark, source, SPANS).select(
        *SPAN_KEY, col("duration_ms").alias("span_ms")
    )
    arrivals = executions.unionByName(spans, allowMissingColumns=True)

    store = Store(spark, target)
    write_stream_to_store(store, MATCHES, arrivals, _join_executions_and_spans, pace)
    if MATCHES not in store.tables:
        return _with_client_time(empty_df_like(arrivals))
    return store.read(MATCHES)


def _join_executions_and_spans(change: Change, arrivals: DataFrame) -> None:
    """Join a micro-batch's new executions to all spans, and its new spans to pending executions."""
    store = change.store

    def read_state(
        table: str, keys_df: DataFrame, key: str, like: DataFrame
    ) -> DataFrame:
        state_df = store.read(table, like=like)
        return (
            prefilter_by_keys(state_df, keys_df, key)
            if table in store.tables
            else state_df
        )

    arrivals = materialize(arrivals.distinct()).dropna(subset=list(SPAN_KEY))
    executions = arrivals.filter(isnotnull("sample_id")).drop("span_ms")
    for table in (MATCHES, EARLY_EXECUTIONS):
        seen_executions = read_state(table, arrivals, "sample_id", like=executions)
        executions = filter_new_rows(executions, seen_executions, ["sample_id"])
    executions = materialize(executions)

    spans = arrivals.filter(isnull("sample_id")).select(*SPAN_KEY, "span_ms")
    seen_spans = materialize(read_state(SEEN_SPANS, arrivals, "span_id", like=spans))
    new_spans = change.append(
        SEEN_SPANS, filter_new_rows(spans, seen_spans, SPAN_KEY)
    ).result()
    # A span is new in only one batch, so early executions that reference it are still unmatched.
    pending = read_state(EARLY_EXECUTIONS, new_spans, "span_id", like=executions)
    candidates = executions.unionByName(pending.join(new_spans, list(SPAN_KEY), "semi"))

    known_spans = new_spans.unionByName(seen_spans).withColumn("found", lit(True))
    joined = materialize(
        salted_join(candidates, known_spans, SPAN_KEY, "left", spread_by="sample_id")
    )
    change.append(
        MATCHES, _with_client_time(joined.filter("found").select(arrivals.columns))
    )
    change.append(
        EARLY_EXECUTIONS, joined.filter(isnull("found")).select(executions.columns)
    )


def _with_client_time(matches: DataFrame) -> DataFrame:
    """Add `client_ms`, the time the span spent outside the database."""
    return matches.withColumn("client_ms", col("span_ms") - col("db_ms"))
