"""Tests for the tables the credit jobs write, including after reruns and interruptions.

Names and tax ids are synthetic.
"""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tallyglass.clock import EXPORT_TIME
from tallyglass.plans.credit import jobs, reports, services
from tallyglass.plans.requests import filter_by_operation
from tallyglass.sources.store import Store
from tallyglass.sources.tables import open_store_from_exports
from tests.building import ago, collect_by_key, write_exports, make_df, values
from tests.comparison import REFERENCE_SQL, assert_table_equal, run_sql


def customer(number: int, score: int | None = 650) -> dict:
    return {
        "customer_id": number,
        "cpf": str(number),
        "full_name": "Ana",
        "credit_score": score,
    }


def proposal(
    number: int, customer_id: int = 1, status: str = "PENDING", **overrides
) -> dict:
    base_fields = {"proposal_id": number, "customer_id": customer_id, "status": status}
    return base_fields | {"requested_amount": Decimal("100.01")} | overrides


def request(number: int, operation: str, minutes_ago: int = 0, **overrides) -> dict:
    requested_at = ago(minutes=minutes_ago)
    return {
        "request_id": number,
        "operation": operation,
        "requested_at": requested_at,
    } | overrides


def update(
    number: int,
    minutes_ago: int,
    expected_status: str | None,
    status: str | None,
    **overrides,
) -> dict:
    fields = {
        "proposal_id": 1,
        "expected_status": expected_status,
        "new_status": status,
    } | overrides
    return request(number, "proposal.update", minutes_ago, **fields)


def read_stored_tables(spark, root: str) -> dict:
    store = Store(spark, root)
    return {name: store.read(name).toArrow() for name in store.tables}


def assert_tables_equal(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    for name in expected:
        assert_table_equal(actual[name], expected[name])


@pytest.mark.parametrize(
    "job",
    [
        jobs.credit_database_load,
        jobs.seed_customers,
        jobs.customer_registration,
        jobs.proposal_intake,
        jobs.proposal_decisions,
        jobs.proposal_scoring,
        jobs.risk_score_decisions,
        jobs.proposal_update_merge,
        jobs.service_day_replay,
    ],
)
def test_job_is_atomic_and_idempotent(spark, awkward, target, stopped, job):
    with stopped(version=1):
        job(spark, awkward, target)
    assert Store(spark, target).tables == []

    job(spark, awkward, target)
    first_run_tables = read_stored_tables(spark, target)
    job(spark, awkward, target)
    assert_tables_equal(read_stored_tables(spark, target), first_run_tables)


def test_cycle_interrupted_after_each_stage_matches_uninterrupted_run(
    spark, awkward, tmp_path, stopped
):
    baseline_root = str(tmp_path / "unbroken")
    interrupted_root = str(tmp_path / "broken")
    jobs.credit_service_cycle(spark, awkward, baseline_root)
    for version in (1, 3):
        with stopped(version=version, published=True):
            jobs.credit_service_cycle(spark, awkward, interrupted_root)
    jobs.credit_service_cycle(spark, awkward, interrupted_root)
    assert_tables_equal(
        read_stored_tables(spark, interrupted_root),
        read_stored_tables(spark, baseline_root),
    )


def test_load_cascades_rejections_to_child_rows(spark, tmp_path, target):
    source = write_exports(
        tmp_path,
        credit_customers=[customer(1)],
        credit_proposals=[proposal(10), proposal(11, customer_id=2)],
        credit_analysis=[(1, 10), (2, 11), (3, 12)],
    )
    jobs.credit_database_load(spark, source, target)

    store = Store(spark, target)
    assert values(store.read("refused_proposals"), "proposal_id", "reason") == [
        (11, "unknown customer_id")
    ]
    assert collect_by_key(
        store.read("refused_analyses"), "analysis_id", "proposal_id"
    ) == {2: 11, 3: 12}
    statistics = store.read("table_statistics").filter(
        "table_name = 'credit_proposals'"
    )
    profile = collect_by_key(
        statistics, "column_name", "row_count", "null_count", "max_value"
    )
    assert (profile["proposal_id"], profile["risk_score"]) == (
        (1, 0, "10"),
        (1, 1, None),
    )
    assert (
        reports.constraint_violations(spark, target).filter("violations > 0").isEmpty()
    )


def test_load_registers_catalog_tables_with_statistics(
    spark, awkward, tmp_path, target
):
    spark.sql(f"CREATE DATABASE lending LOCATION '{tmp_path / 'lending'}'")
    for _ in range(2):
        jobs.credit_database_load(spark, awkward, target, database="lending")

    stored = Store(spark, target, version=1).read("credit_proposals").toArrow()
    assert_table_equal(
        spark.table("lending.credit_proposals").drop("folder").toArrow(), stored
    )
    description_df = spark.sql("DESCRIBE EXTENDED lending.credit_proposals")
    details = dict(values(description_df, "col_name", "data_type"))
    assert details["Statistics"].endswith(f" {stored.num_rows} rows")


def test_registration_inserts_earliest_valid_request_per_tax_id(
    spark, tmp_path, target
):
    source = write_exports(
        tmp_path,
        credit_customers=[customer(7)],
        service_requests=[
            request(1, "customer.create", 1, cpf="a", full_name="Late"),
            request(
                2,
                "customer.create",
                5,
                cpf="a",
                full_name="Early",
                email="e@example.com",
            ),
            request(3, "customer.create", 9, cpf="a"),
            request(4, "customer.create", 9, cpf="7", full_name="Stored"),
        ],
    )
    outcomes = jobs.customer_registration(spark, source, target)

    assert collect_by_key(outcomes, "request_id", "outcome", "customer_id") == {
        1: ("repeat", 8),
        2: ("inserted", 8),
        3: ("invalid", None),
        4: ("exists", 7),
    }
    store = Store(spark, target)
    columns = ("full_name", "email", "credit_score", "created_at", "updated_at")
    assert collect_by_key(store.read("credit_customers"), "customer_id", *columns) == {
        7: ("Ana", None, 650, None, None),
        8: ("Early", "e@example.com", None, ago(minutes=5), ago(minutes=5)),
    }
    assert values(store.read("refused_customer_requests"), "request_id") == [(3,)]


def test_intake_continues_id_sequence_and_audit_log_across_batches(
    spark, tmp_path, target
):
    def make_proposal_request(number: int, minutes_ago: int, amount: str = "5") -> dict:
        return request(
            number, "proposal.create", minutes_ago, customer_id=1, amount=amount
        )

    write_exports(
        tmp_path, credit_customers=[customer(1)], credit_proposals=[proposal(40)]
    )
    for batch in (
        [
            make_proposal_request(1, 1),
            make_proposal_request(2, 2),
            make_proposal_request(3, 3, "n/a"),
        ],
        [make_proposal_request(1, 1), make_proposal_request(4, 9)],
    ):
        outcomes = jobs.proposal_intake(
            spark, write_exports(tmp_path, service_requests=batch), target
        )

    assert collect_by_key(outcomes, "request_id", "proposal_id") == {
        2: 41,
        1: 42,
        3: None,
        4: 43,
    }
    store = Store(spark, target)
    proposals = collect_by_key(
        store.read("credit_proposals"), "proposal_id", "status", "updated_at"
    )
    assert (len(proposals), proposals[43]) == (4, ("PENDING", ago(minutes=9)))
    audit_columns = ("entity_type", "entity_id", "action", "user_service")
    assert collect_by_key(store.read("audit_log"), "log_id", *audit_columns) == {
        log_id: ("PROPOSAL", 40 + log_id, "CREATE", "proposal-service")
        for log_id in (1, 2, 3)
    }
    rejected_df = store.read("refused_proposal_requests")
    assert values(rejected_df, "request_id", "outcome", "amount_as_typed") == [
        (3, "bad_amount", "n/a")
    ]


def test_intake_preserves_additional_proposal_columns(spark, tmp_path, target):
    source = write_exports(
        tmp_path, credit_customers=[customer(1)], credit_proposals=[]
    )
    requests_df = make_df(
        spark,
        "service_requests",
        [request(1, "proposal.create", customer_id=1, amount="5")],
    )
    enriched_df = requests_df.withColumn("interest_rate", lit(2.5))
    store = open_store_from_exports(
        spark, source, target, "credit_customers", "credit_proposals"
    )
    with store.change() as transaction:
        services.ingest_proposals(
            transaction,
            filter_by_operation(enriched_df, "proposal.create"),
            service="branch",
        )
    assert values(store.read("audit_log"), "user_service") == [("branch",)]
    assert values(store.read("credit_proposals"), "proposal_id", "interest_rate") == [
        (1, 2.5)
    ]


def test_requests_are_reingested_after_reload(spark, tmp_path, target):
    source = write_exports(
        tmp_path,
        credit_customers=[customer(1)],
        credit_proposals=[],
        credit_analysis=[],
        service_requests=[request(1, "proposal.create", customer_id=1, amount="5")],
    )
    for job in (jobs.proposal_intake, jobs.credit_database_load, jobs.proposal_intake):
        job(spark, source, target)
    store = Store(spark, target)
    assert (
        store.read("credit_proposals").count() == store.read("audit_log").count() == 1
    )


def test_decisions_at_credit_score_boundaries(spark, tmp_path, target):
    scores = (399, 400, 500, 501, 599, 600, 700, 701)
    source = write_exports(
        tmp_path,
        credit_customers=[
            customer(1, None),
            *(customer(score, score) for score in scores),
        ],
        credit_proposals=[
            *(proposal(number, number) for number in (1, 2, *scores)),
            proposal(3, 701, "ANALYZING"),
        ],
        credit_analysis=[(9, 3)],
    )
    jobs.proposal_decisions(spark, source, target)

    store = Store(spark, target)
    partial_approval, full_approval = (
        ("APPROVED", Decimal(amount), EXPORT_TIME) for amount in ("80.01", "100.01")
    )
    columns = ("status", "approved_amount", "updated_at")
    assert collect_by_key(store.read("credit_proposals"), "proposal_id", *columns) == {
        1: ("PENDING", None, None),
        3: ("ANALYZING", None, None),
        399: ("REJECTED", None, EXPORT_TIME),
        **dict.fromkeys((2, 400, 500, 501, 599), partial_approval),
        **dict.fromkeys((600, 700, 701), full_approval),
    }
    analyses = store.read("credit_analysis").filter("analysis_type = 'AUTO'")
    risk_levels = ["HIGH"] * 4 + ["MEDIUM"] * 4 + ["LOW"]
    assert collect_by_key(analyses, "analysis_id", "score", "risk_level") == dict(
        enumerate(zip((500, *scores), risk_levels), 10)
    )
    assert jobs.proposal_decisions(spark, source, target).isEmpty()


def test_scoring_accepts_custom_score_column(spark, tmp_path, target):
    scores = (500, 501, 600, 601, 650, 651)
    source = write_exports(
        tmp_path,
        credit_customers=[customer(1)],
        credit_proposals=[
            proposal(1),
            *(proposal(score, risk_score=score) for score in scores),
        ],
        credit_analysis=[],
    )
    scored_df = jobs.proposal_scoring(spark, source, target, score="risk_score")

    assert collect_by_key(scored_df, "score", "risk_level", "recommendation") == {
        500: ("HIGH", "REJECT"),
        **dict.fromkeys((501, 600), ("MEDIUM", "REJECT")),
        **dict.fromkeys((601, 650), ("MEDIUM", "APPROVE")),
        651: ("LOW", "APPROVE"),
    }
    store = Store(spark, target)
    stored = collect_by_key(
        store.read("credit_proposals"), "proposal_id", "status", "approved_amount"
    )
    assert (stored[1], stored[601]) == (("PENDING", None), ("APPROVED", None))
    assert store.read("credit_analysis").count() == len(scores)


def test_updates_apply_in_time_order_only_when_expected_status_matches(
    spark, tmp_path, target
):
    source = write_exports(
        tmp_path,
        credit_proposals=[
            proposal(1, approved_amount=Decimal(1), risk_score=5),
            proposal(2),
        ],
        service_requests=[
            update(1, 1, "APPROVED", "DISBURSED"),
            update(2, 2, "PENDING", "REJECTED"),
            update(3, 3, "PENDING", "APPROVED", amount="50"),
            update(4, 0, None, "REJECTED", amount="fifty"),
            update(5, 0, None, None),
            update(6, 0, None, "REJECTED", proposal_id=99),
        ],
    )
    merged = jobs.proposal_update_merge(spark, source, target)

    assert collect_by_key(merged, "proposal_id", "applied") == {1: 2, 2: 0}
    store = Store(spark, target)
    columns = ("status", "approved_amount", "updated_at", "risk_score")
    stored = collect_by_key(store.read("credit_proposals"), "proposal_id", *columns)
    assert stored[1] == ("DISBURSED", None, ago(minutes=1), 5)
    assert collect_by_key(
        store.read("refused_proposal_updates"), "request_id", "reason"
    ) == {
        4: "bad_amount",
        5: "no_new_status",
        6: "unknown_proposal",
    }


def test_late_arriving_update_is_applied_in_event_time_order(spark, tmp_path, target):
    write_exports(tmp_path, credit_proposals=[proposal(1)])
    for update_request in (
        update(1, 10, None, "APPROVED"),
        update(2, 30, None, "ANALYZING"),
    ):
        merged = jobs.proposal_update_merge(
            spark, write_exports(tmp_path, service_requests=[update_request]), target
        )
    assert values(merged) == [(1, "APPROVED", None, ago(minutes=10), 2)]


def test_incremental_merge_matches_single_batch(spark, awkward_rows, tmp_path, target):
    source = write_exports(tmp_path, credit_proposals=awkward_rows["credit_proposals"])
    for batch_index in range(3):
        write_exports(
            tmp_path, service_requests=awkward_rows["service_requests"][batch_index::3]
        )
        merged = jobs.proposal_update_merge(spark, source, target)
    assert_table_equal(
        merged.toArrow(), run_sql(REFERENCE_SQL["proposal_update_merge"], source)
    )


def test_updates_after_decision_start_from_decided_status(spark, tmp_path, target):
    source = write_exports(
        tmp_path,
        credit_proposals=[proposal(1, risk_score=900)],
        service_requests=[
            update(1, 9, "APPROVED", "REJECTED"),
            update(2, 8, None, "PENDING"),
        ],
    )
    jobs.proposal_update_merge(spark, source, target)
    jobs.risk_score_decisions(spark, source, target)
    write_exports(tmp_path, service_requests=[update(3, 1, "APPROVED", "DISBURSED")])
    merged = jobs.proposal_update_merge(spark, source, target)
    assert values(merged, "status", "applied") == [("DISBURSED", 2)]


def test_store_lookup_reflects_service_writes(spark, tmp_path, target):
    source = write_exports(
        tmp_path,
        credit_customers=[customer(1), customer(2)],
        credit_proposals=[],
        credit_analysis=[],
        service_requests=[
            request(1, "proposal.create", customer_id=1, amount="70"),
            request(2, "customer.lookup", cpf="1"),
        ],
    )
    columns = ("request_id", "total_proposals", "approved_count", "total_credit")
    jobs.credit_database_load(spark, source, target)
    assert values(reports.customer_credit_lookup(spark, target), *columns) == [
        (2, 0, 0, 0)
    ]
    jobs.credit_service_cycle(spark, source, target)
    assert values(reports.customer_credit_lookup(spark, target), *columns) == [
        (2, 1, 1, 70)
    ]
