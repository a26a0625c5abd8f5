"""Job entry points that initialize and update the credit tables.

Each job reads the exports in the `source` directory and writes to the store at `target`, which
defaults to a new temporary directory. Tables missing from the store are initialized from their
exports.
"""

from dataclasses import replace
from datetime import datetime
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tallyglass.clock import EXPORT_TIME
from tallyglass.functions.times import DAY, instant
from tallyglass.operators.joins import union_all
from tallyglass.operators.mutations import filter_new_rows
from tallyglass.plans.credit import (
    day_replay,
    decisions,
    intake,
    model,
    portfolio,
    seeds,
    services,
)
from tallyglass.plans.credit.services import ANALYSES, CUSTOMERS, INTAKE_LOG, PROPOSALS
from tallyglass.plans.credit.terms import has_status
from tallyglass.plans.requests import read_requests
from tallyglass.schemas import TABLES
from tallyglass.sources import jdbc
from tallyglass.sources.exports import read_checked
from tallyglass.sources.metastore import register_table
from tallyglass.sources.store import Store
from tallyglass.sources.tables import read_tables, open_store_from_exports


def credit_database_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Load the credit tables from their exports and return loaded and rejected row counts.

    Foreign keys are enforced: a row is rejected if its parent was not loaded. If `database` is
    set, the tables are also registered and analyzed in that Spark catalog database.
    """
    tables = (CUSTOMERS, PROPOSALS, ANALYSES)
    store = Store(spark, target, origin=source)
    with store.change() as txn:
        services.load(txn, *(read_checked(spark, source, name) for name in tables))
    if database:
        for name in tables:
            register_table(store, name, database)
    rejected_counts = (
        store.read(name).agg(lit(name).alias("metric"), F.count("*").alias("value"))
        for name in ("refused_proposals", "refused_analyses")
    )
    return union_all(
        [portfolio.portfolio_summary(*map(store.read, tables)), *rejected_counts]
    )


def seed_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    count: int | None = None,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Insert synthetic customers, skipping existing ones. `count` defaults to the export size."""
    customers = seeds.generate_customers(
        spark, _resolve_row_count(spark, source, CUSTOMERS, count), as_of=as_of
    )
    store = Store(spark, target)
    new_customers = filter_new_rows(
        customers, store.read(CUSTOMERS, like=customers), ["customer_id"]
    )
    with store.change() as txn:
        txn.append_new(CUSTOMERS, new_customers, ["cpf"])
    return store.read(CUSTOMERS)


def seed_proposals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    count: int | None = None,
    customer_count: int | None = None,
    as_of: datetime = EXPORT_TIME,
    engine: str = "postgres",
) -> DataFrame:
    """Overwrite the proposals with synthetic data. Both counts default to the export sizes."""
    proposals = seeds.generate_proposals(
        spark,
        _resolve_row_count(spark, source, PROPOSALS, count),
        _resolve_row_count(spark, source, CUSTOMERS, customer_count),
        as_of=as_of,
        engine=engine,
    )
    with Store(spark, target).change() as txn:
        txn.drop(*services.PROPOSAL_HISTORY_TABLES)
        stored_proposals = txn.replace(PROPOSALS, proposals).result()
    return stored_proposals.drop(
        "updated_at", "analyzed_at", "analyzed_by", "service_id", "risk_score"
    )


def seed_analyses(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Overwrite the analyses with one synthetic row per proposal that is no longer pending."""
    store = open_store_from_exports(spark, source, target, PROPOSALS)
    analyses = store.publish(
        ANALYSES, seeds.generate_analyses(store.read(PROPOSALS), as_of=as_of)
    )
    return analyses.select(
        "proposal_id", *analyses.drop("proposal_id", "observations").columns
    )


def customer_registration(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert new customers, skipping existing or duplicate tax IDs, and return the outcomes."""
    store = open_store_from_exports(spark, source, target, CUSTOMERS)
    existing_customers = store.read(CUSTOMERS)
    validated_requests = intake.validate_registrations(
        read_requests(spark, source, "customer.create")
    )
    with store.change() as txn:
        new_registrations = services.register_customers(txn, validated_requests)
    return intake.get_registration_outcomes(
        validated_requests, new_registrations, existing_customers
    )


def proposal_intake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    service: str = intake.INTAKE_SERVICE,
) -> DataFrame:
    """Create pending proposals and audit rows from credit requests, and return the outcomes."""
    store = open_store_from_exports(spark, source, target, CUSTOMERS, PROPOSALS)
    requests = read_requests(spark, source, "proposal.create")
    with store.change() as txn:
        services.ingest_proposals(txn, requests, service=service)
    return store.read(INTAKE_LOG).drop("amount_as_typed")


def proposal_decisions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    policy: decisions.DecisionPolicy = decisions.CREDIT_SCORE_POLICY,
) -> DataFrame:
    """Approve or reject pending proposals by credit score, and return this run's decisions."""
    store = open_store_from_exports(
        spark, source, target, CUSTOMERS, PROPOSALS, ANALYSES
    )
    with store.change() as txn:
        recorded_decisions = services.decide_pending_proposals(
            txn, as_of=as_of, policy=policy
        )
    store.fold_large_upserts()
    return recorded_decisions.select(
        "proposal_id",
        "score",
        "status",
        "approved_amount",
        "analyzed_at",
        "analyzed_by",
        "analysis_id",
        "risk_level",
        "recommendation",
        "processing_time_ms",
    )


def proposal_scoring(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    score: Column | str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each pending proposal a random or supplied score, a risk level and a decision."""
    store = open_store_from_exports(
        spark, source, target, CUSTOMERS, PROPOSALS, ANALYSES
    )
    new_decisions = decisions.decide_by_analysis_score(
        store.read(PROPOSALS),
        store.read(CUSTOMERS),
        as_of=as_of,
        score=score,
        seed=seed,
    )
    with store.change() as txn:
        recorded_decisions = services.record_decisions(
            txn, new_decisions, ("status", "analyzed_at")
        )
    store.fold_large_upserts()
    return recorded_decisions.drop("created_at", "analysis_id")


def risk_score_decisions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    policy: decisions.DecisionPolicy = decisions.RISK_SCORE_POLICY,
) -> DataFrame:
    """Approve or reject pending proposals by risk score, and return the state of all proposals."""
    store = open_store_from_exports(spark, source, target, PROPOSALS)
    updated_proposals = decisions.decide_by_risk_score(
        store.read(PROPOSALS), as_of=as_of, policy=policy
    )
    with store.change() as txn:
        upsert_future = txn.upsert(PROPOSALS, updated_proposals, ["proposal_id"])
    store.fold_large_upserts()
    decided_ids = upsert_future.result().select(
        "proposal_id", lit(True).alias("decided")
    )
    return (
        store.read(PROPOSALS)
        .select("proposal_id", "status", "approved_amount", "analyzed_at")
        .join(decided_ids, "proposal_id", "left")
        .fillna({"decided": False})
    )


def proposal_update_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply conditional updates in order, and return all proposals with cumulative update counts.

    The result matches a single run regardless of how the feed is batched, even with late-arriving
    requests.
    """
    store = open_store_from_exports(spark, source, target, PROPOSALS)
    with store.change() as txn:
        services.merge_updates(txn, read_requests(spark, source, "proposal.update"))
    store.fold_large_upserts()
    applied_counts = store.read(services.UPDATE_HISTORIES).select(
        "proposal_id", "applied"
    )
    return (
        store.read(PROPOSALS)
        .select("proposal_id", "status", "approved_amount", "updated_at")
        .join(applied_counts, "proposal_id", "left")
        .fillna({"applied": 0})
    )


def credit_service_cycle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Run the daily pipeline: ingest requests, decide pending proposals and report on risk.

    Each stage commits separately. On a rerun after an interruption, completed stages are no-ops.
    """
    store = open_store_from_exports(
        spark, source, target, CUSTOMERS, PROPOSALS, ANALYSES
    )
    with store.change() as txn:
        services.ingest_proposals(txn, read_requests(spark, source, "proposal.create"))
    with store.change() as txn:
        services.decide_pending_proposals(txn, as_of=as_of)
    store.fold_large_upserts()
    report = portfolio.risk_distribution(
        store.read(PROPOSALS), store.read(ANALYSES), as_of=as_of
    )
    return store.publish("risk_distribution", report)


def service_day_replay(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay a day's requests in order, and return the point-in-time result of each lookup.

    The end-of-day tables are committed in one transaction. To query them for other tax IDs, run
    `customer_credit_summary` on the target with `cpfs`.
    """
    store = open_store_from_exports(spark, source, target, CUSTOMERS, PROPOSALS)
    with store.change() as txn:
        day_replay.replay_requests(txn, read_checked(spark, source, "service_requests"))
    store.fold_large_upserts()
    return store.read(services.LOOKUP_LOG).filter(isnotnull("customer_id"))


def database_round_trip(
    spark: SparkSession,
    source: str,
    *,
    database: jdbc.Database = jdbc.Database(),
    table: str = PROPOSALS,
) -> DataFrame:
    """Write the proposals to a database over JDBC and read them back with a partitioned read.

    If no URL is set, an embedded in-process database is used, which only works in local mode.
    """
    database = replace(database, url=database.url or jdbc.embedded_url(spark))
    jdbc.load(
        read_checked(spark, source, PROPOSALS), database, table, TABLES[PROPOSALS]
    )
    return jdbc.extract(spark, database, table, "proposal_id")


def approval_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    held_out_days: int = 14,
) -> DataFrame:
    """Train an approval probability model, and score the pending and holdout proposals.

    The model is saved under `<target>/_models`. The `approval_model_quality` table records its
    path and compares it with a credit-score-only baseline on the holdout set.
    """
    store = open_store_from_exports(spark, source, target, CUSTOMERS, PROPOSALS)
    model_inputs = model.build_model_inputs(
        store.read(PROPOSALS), store.read(CUSTOMERS)
    )
    is_labeled = isnotnull("label")
    in_holdout_period = col("created_at") >= instant(as_of - held_out_days * DAY)

    model_path = f"{store.root}/_models/approval-{uuid4().hex}"
    model.fit(model_inputs.filter(is_labeled & ~in_holdout_period)).save(model_path)
    scoring_inputs = model_inputs.filter(
        has_status("PENDING") | (is_labeled & in_holdout_period)
    )
    predictions = model.predict(PipelineModel.load(model_path), scoring_inputs)
    with store.change() as txn:
        predictions = txn.replace("approval_predictions", predictions).result()
        metrics = model.evaluate_predictions(predictions).withColumn(
            "model", lit(model_path)
        )
        txn.replace("approval_model_quality", metrics)
    return predictions.drop("score")


def _resolve_row_count(
    spark: SparkSession, source: str, table: str, given: int | None
) -> int:
    return read_tables(spark, source, table)[0].count() if given is None else given
