"""Tests for the physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    lpad,
    sequence,
    spark_partition_id,
    when,
)

from tallyglass.catalog import JOBS
from tallyglass.clock import EXPORT_TIME
from tallyglass.operators.joins import prefilter_by_keys
from tallyglass.operators.skew import salted_join
from tallyglass.plans.credit import (
    customers,
    decisions,
    intake,
    listings,
    model,
    seeds,
    services,
    updates,
)
from tallyglass.plans.credit.jobs import credit_database_load
from tallyglass.plans.telemetry import locks
from tallyglass.plans.tracing import traces
from tests.building import ago, make_df, values

REPORTS = [name for name, job in JOBS.items() if job.__module__.endswith(".reports")]
GRAPH_SEARCH_JOBS = {"blocking_chains", "deadlock_cycles"}
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def capture_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_only_graph_searches_use_python_udfs(
    spark, awkward, plan_of, name
):
    plan = plan_of(JOBS[name](spark, awkward))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|ExistingRDD", plan
    )
    assert plan.count("ArrowEvalPython") == (name in GRAPH_SEARCH_JOBS)


@pytest.mark.parametrize(
    ("name", "pushed", "not_read"),
    [
        ("risk_distribution", "GreaterThanOrEqual(created_at,", "observations"),
        ("revenue_by_status", "GreaterThan(o_orderdate,", "l_partkey"),
        ("top_statements", "EqualTo(engine,postgres)", "plan_handle"),
        ("counter_rate", "StringEndsWith(metric,_total)", None),
        ("topk_series", "LessThanOrEqual(ts,", None),
        ("slow_query_log", "GreaterThanOrEqual(duration_ms,100)", "wait_ms"),
        ("blocking_chains", "IsNotNull(session_id)", "resource_address"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, awkward, plan_of, name, pushed, not_read
):
    plan = plan_of(JOBS[name](spark, awkward))
    assert pushed in plan
    assert not_read is None or not_read not in plan


def test_status_filter_prunes_stored_proposal_partitions(
    spark, awkward, target, plan_of
):
    credit_database_load(spark, awkward, target)
    plan = plan_of(JOBS["large_approved"](spark, target))
    assert re.search(r"PartitionFilters: \[[^\]]*folder#\d+ = APPROVED", plan)


@pytest.mark.parametrize(
    "name", ["top_statements", "proposals_by_status", "topk_rates"]
)
def test_top_k_limit_is_applied_before_shuffle(spark, awkward, plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(JOBS[name](spark, awkward)))


@pytest.mark.parametrize(
    "name",
    [
        "top_statements",
        "slowest_by_total",
        "slowest_by_mean",
        "heaviest_io",
        "statement_metrics",
        "missing_index_impact",
    ],
)
def test_no_shuffle_between_scan_and_first_limit(spark, awkward, plan_of, name):
    below_limit = re.search(
        r"(?s)WindowGroupLimit [^\n]*Partial(.*?)FileScan",
        plan_of(JOBS[name](spark, awkward)),
    )
    assert "Exchange" not in below_limit[1]


@pytest.mark.parametrize(
    ("name", "table"),
    [("workload_profile", "query_samples"), ("user_sessions", "session_stats")],
)
def test_sliced_window_input_is_not_recomputed(spark, awkward, plan_of, name, table):
    plan = plan_of(JOBS[name](spark, awkward))
    assert "_slice" in plan and f"{table}.parquet" not in plan


@pytest.mark.parametrize(
    ("name", "keys", "pushed"),
    [
        ("customer_credit_summary", "cpfs", ["In(cpf,", "In(customer_id,"]),
        ("customer_history", "cpfs", ["In(cpf,", "In(customer_id,"]),
        ("customer_orders", "customer_ids", ["In(o_custkey,"]),
    ],
)
def test_key_filters_are_pushed_down_to_scans(
    spark, awkward, awkward_rows, plan_of, name, keys, pushed
):
    selected_customers = [
        row
        for row in awkward_rows["credit_customers"].to_pylist()
        if row["customer_id"] in (1, 2)
    ]
    key_values = [row[keys.removesuffix("s")] for row in selected_customers]
    report_df = JOBS[name](spark, awkward, **{keys: key_values})
    assert all(condition in plan_of(report_df) for condition in pushed)
    expected_df = JOBS[name](spark, awkward).filter("customer_id IN (1, 2)")
    assert set(values(report_df)) == set(values(expected_df)) != set()
    assert JOBS[name](spark, awkward, **{keys: []}).isEmpty()


def test_prefilter_by_keys_uses_broadcast_join(spark, plan_of):
    filtered_df = prefilter_by_keys(spark.range(10**10), spark.range(3), "id")
    assert re.findall(r"\w+Join", plan_of(filtered_df)) == ["BroadcastHashJoin"]


@pytest.mark.parametrize(
    "report",
    [
        "decisions",
        "scoring",
        "model",
        "load",
        "queue",
        "by_status",
        "lookup",
        "intake",
        "registration",
        "updates",
    ],
)
def test_aqe_splits_joins_skewed_on_customer_or_proposal(
    spark, configure, plan_of, report
):
    configure(
        AGGRESSIVE_SKEW_JOIN_CONF
        | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    )
    customers_df = seeds.generate_customers(spark, 1000, as_of=EXPORT_TIME)
    skewed_customer_id = when(col("proposal_id") % 7 > 0, 1).otherwise(
        col("customer_id")
    )
    proposals_df = seeds.generate_proposals(spark, 100_000, 1000, as_of=EXPORT_TIME)
    proposals_df = proposals_df.withColumn("customer_id", skewed_customer_id)
    lookups_df = proposals_df.select(
        col("proposal_id").alias("request_id"),
        col("created_at").alias("requested_at"),
        lit("customer.lookup").alias("operation"),
        lpad("customer_id", 11, "0").alias("cpf"),
    )
    requests_df = lookups_df.withColumns(
        dict.fromkeys(
            ("customer_id", "proposal_id", "installment_count"),
            col("cpf").cast("bigint"),
        )
        | dict.fromkeys(("amount", "proposal_type", "new_status"), lit("1"))
        | {"valid": lit(True)}
    )
    result_df = {
        "scoring": lambda: decisions.decide_by_analysis_score(
            proposals_df, customers_df, as_of=EXPORT_TIME
        ),
        "model": lambda: model.build_model_inputs(proposals_df, customers_df),
        "load": lambda: services.split_orphans(
            proposals_df, customers_df, "customer_id"
        )[0],
        "intake": lambda: intake.get_intake_outcomes(requests_df, customers_df, lit(0)),
        "registration": lambda: intake.get_registration_outcomes(
            requests_df, requests_df.limit(0), customers_df
        ),
        "updates": lambda: updates.validate_updates(requests_df, proposals_df),
        "decisions": lambda: decisions.decide_by_credit_score(
            proposals_df, customers_df, as_of=EXPORT_TIME
        ),
        "queue": lambda: listings.list_pending_queue(proposals_df, customers_df),
        "by_status": lambda: listings.by_status(proposals_df, customers_df),
        "lookup": lambda: customers.lookup_credit_summaries(
            lookups_df, customers_df, proposals_df
        ),
    }[report]()
    result_df.toArrow()
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize("report", ["correlation", "blocked_sessions"])
def test_aqe_splits_joins_skewed_on_span_or_lock_address(
    spark, configure, plan_of, report
):
    def replicate_row(table: str, id_column: str, row: dict) -> DataFrame:
        ids = explode(sequence(lit(1).cast("bigint"), lit(50_000)))
        return make_df(spark, table, [row | {"instance": "a"}]).withColumn(
            id_column, ids
        )

    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    if report == "correlation":
        samples_df = replicate_row(
            "query_samples", "sample_id", {"sql_text": "/*ddtid='1',ddsid='2'*/"}
        )
        result_df = traces.correlate_with_spans(
            samples_df, make_df(spark, "trace_spans", [("2", "1")])
        )
    else:
        session = {
            "snapshot_ts": ago(),
            "engine": "sqlserver",
            "lock_requests": [{"lock_owner_address": "x"}],
        }
        waiter = session | {
            "instance": "a",
            "session_id": 0,
            "waiting_tasks": [("x", 1, None)],
        }
        sessions_df = replicate_row("session_stats", "session_id", session)
        result_df = locks.blocked_sessions(
            sessions_df.union(make_df(spark, "session_stats", [waiter]))
        )
    assert result_df.toArrow().num_rows >= 50_000
    assert "skew=true" in plan_of(result_df)


def test_salted_join_distributes_hot_key_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(0, 40_000, 1, 1).withColumn(
        "key", expr("if(id % 4 > 0, 1, id)")
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "left", spread_by="id")
    assert sorted(values(joined_df)) == sorted(
        values(skewed_df.join(lookup_df, "key", "left"))
    )
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < (
        12_000,
    )


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("risk_distribution", "proposal_type NULLS LAST, status"),
        ("product_performance", "approval_rate DESC"),
        ("daily_report_detailed", "total DESC"),
        ("status_distribution", "total DESC"),
        ("approval_by_type", "total DESC"),
        ("analysis_times", "total DESC"),
        ("hourly_volume", "hour_of_day"),
        ("customer_proposal_stats", "total_proposals DESC"),
        ("risk_by_service", "service_id NULLS FIRST, status"),
        ("service_catalog_performance", "approval_rate DESC"),
        ("low_stock", "stock, product_id"),
    ],
)
def test_sorted_reports_have_expected_order(spark, awkward, name, order):
    report_df = JOBS[name](spark, awkward)
    sort_columns = [sort_key.split()[0] for sort_key in order.split(", ")]
    expected_df = spark.sql(
        "SELECT * FROM {report} ORDER BY " + order, report=report_df
    )
    assert values(report_df, *sort_columns) == values(expected_df, *sort_columns)
