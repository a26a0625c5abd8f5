"""Streaming versions of the credit services and reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, stack, window

from tallyglass.clock import EXPORT_TIME
from tallyglass.functions.constants import empty_df_like
from tallyglass.functions.numbers import null_to_zero
from tallyglass.functions.times import DAY, HOUR, to_interval_string
from tallyglass.operators.joins import prefilter_by_keys, union_all
from tallyglass.plans.credit import decisions, intake, portfolio, services, updates
from tallyglass.plans.credit.services import (
    ANALYSES,
    AUDIT_LOG,
    CUSTOMERS,
    INTAKE_LOG,
    PROPOSALS,
)
from tallyglass.plans.credit.terms import has_status
from tallyglass.plans.requests import filter_by_operation
from tallyglass.scratch import materialize
from tallyglass.sources.exports import read_checked
from tallyglass.sources.store import Change, Store
from tallyglass.sources.tables import is_exported, open_store_from_exports
from tallyglass.streaming.runner import (
    TriggerConfig,
    upsert_stream_aggregates,
    write_stream_to_store,
)

DECISIONS = "proposal_decisions"
BOARD = "status_board"
BOARD_UPDATES = "status_board_updates"


def stream_intake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest a stream of credit requests and return the accepted ones with their audit row count.

    Requests are deduplicated against the store's request log rather than streaming state, so this
    job and the batch job can alternate on the same store.
    """
    store = open_store_from_exports(spark, source, target, CUSTOMERS, PROPOSALS)

    def ingest_batch(change: Change, batch_df: DataFrame) -> None:
        applicants = prefilter_by_keys(store.read(CUSTOMERS), batch_df, "customer_id")
        services.ingest_proposals(change, batch_df, applicants)

    requests = filter_by_operation(
        pace.read(spark, source, "service_requests"), "proposal.create"
    )
    write_stream_to_store(store, "intake", requests, ingest_batch, pace)

    if INTAKE_LOG not in store.tables:
        with store.change() as change:
            ingest_batch(change, empty_df_like(requests))
    audit_counts = (
        store.read(AUDIT_LOG)
        .filter(intake.is_creation_entry())
        .groupBy(col("entity_id").alias("proposal_id"))
        .count()
    )
    created_df = store.read(INTAKE_LOG).filter(col("outcome") == "created")
    output_columns = created_df.drop("outcome", "amount_as_typed").columns
    return created_df.join(audit_counts, "proposal_id", "left").select(
        *output_columns, null_to_zero("count").alias("audit_rows")
    )


def stream_decisions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Decide pending proposals by credit score as they arrive, and record an analysis for each.

    New analyses are appended to the exported ones, if any. The incoming proposals themselves are
    not stored or updated.
    """
    seed_tables = (
        [CUSTOMERS, ANALYSES] if is_exported(spark, source, ANALYSES) else [CUSTOMERS]
    )
    store = open_store_from_exports(spark, source, target, *seed_tables)

    def compute_decisions(batch_df: DataFrame) -> DataFrame:
        applicants = prefilter_by_keys(store.read(CUSTOMERS), batch_df, "customer_id")
        return decisions.decide_by_credit_score(batch_df, applicants, as_of=as_of)

    def write_decisions(change: Change, batch_df: DataFrame) -> None:
        decisions_df = change.append(DECISIONS, compute_decisions(batch_df)).result()
        decisions_with_ids = decisions.with_analysis_ids(
            decisions_df, change.last_id(ANALYSES)
        )
        change.append(ANALYSES, decisions.build_analysis_rows(decisions_with_ids))

    pending_df = pace.read(spark, source, PROPOSALS).filter(has_status("PENDING"))
    write_stream_to_store(store, "decisions", pending_df, write_decisions, pace)
    decisions_df = (
        store.read(DECISIONS)
        if DECISIONS in store.tables
        else compute_decisions(empty_df_like(pending_df))
    )
    return decisions_df.select(
        "proposal_id",
        "score",
        "status",
        "approved_amount",
        "risk_level",
        "recommendation",
    )


def stream_status_board(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally maintain proposal counts per status as updates arrive.

    A late update can change which subsequent updates apply, so each affected proposal's history
    is replayed with and without the micro-batch, and the counts are adjusted by the difference.
    """
    proposals = read_checked(spark, source, PROPOSALS)
    initial_counts = proposals.groupBy("status").agg(
        count("*").alias("opening_count"), count("*").alias("current_count")
    )
    store = Store(spark, target, opening={BOARD: initial_counts})

    def update_status_counts(change: Change, batch_df: DataFrame) -> None:
        affected_proposals = prefilter_by_keys(proposals, batch_df, "proposal_id")
        updates_df = services.log_updates(
            change, batch_df, affected_proposals, BOARD_UPDATES
        )
        count_dfs = [store.read(BOARD)]
        if BOARD_UPDATES in store.tables:
            history_df = materialize(
                prefilter_by_keys(store.read(BOARD_UPDATES), updates_df, "proposal_id")
            )
            count_dfs.append(_compute_status_deltas(history_df, -1))
            updates_df = updates_df.unionByName(history_df)
        grouped_by_status = union_all(
            [*count_dfs, _compute_status_deltas(updates_df, 1)]
        ).groupBy("status")
        status_counts = grouped_by_status.agg(
            *(F.sum(name).alias(name) for name in initial_counts.columns[1:])
        )
        change.replace(
            BOARD, status_counts.filter("opening_count > 0 OR current_count > 0")
        )

    requests = filter_by_operation(
        pace.read(spark, source, "service_requests"), "proposal.update"
    )
    write_stream_to_store(store, BOARD, requests, update_status_counts, pace)
    return store.read(BOARD)


def stream_rolling_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    slide: timedelta = HOUR,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the daily report over 24-hour sliding windows that start every `slide`."""
    proposals = pace.read(spark, source, PROPOSALS).filter(isnotnull("created_at"))
    sliding_window = window(
        "created_at", to_interval_string(DAY), to_interval_string(slide)
    )
    report = (
        proposals.groupBy(sliding_window, "proposal_type", "status")
        .agg(*portfolio.volume_aggregates())
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "proposal_type",
            "status",
            "total",
            "avg_amount",
        )
    )
    key_columns = ["window_start", "proposal_type", "status"]
    return upsert_stream_aggregates(
        Store(spark, target), "rolling_report", report, key_columns, pace
    )


def _compute_status_deltas(checked: DataFrame, sign: int) -> DataFrame:
    """Compute status count deltas from full update histories. A `sign` of -1 retracts them."""
    deltas = stack(lit(2), "stored_status", lit(-sign), "status", lit(sign))
    net_changes = updates.compute_net_changes(checked)
    return net_changes.select(
        lit(0).alias("opening_count"), deltas.alias("status", "current_count")
    )
