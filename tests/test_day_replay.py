"""Compare the day replay job with sequential processing. Names and tax ids are synthetic."""

import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow.parquet as pq
import pytest

from tallyglass.plans.credit import jobs, reports
from tallyglass.sources.store import Store
from tests.building import collect_by_key, write_exports, values
from tests.test_credit_services import customer, proposal, request, update

TOTAL_COLUMNS = ("total_proposals", "approved_count", "total_credit")


def parse_amount(raw_amount: str | None) -> Decimal | None:
    if not re.fullmatch(r" *-?[0-9]+(\.[0-9]+)? *", raw_amount or ""):
        return None
    amount = Decimal(raw_amount).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(prec=200)
    )
    return amount if abs(amount) < 10**10 else None


def replay_sequentially(source: str) -> tuple[dict, dict, dict]:
    """Return lookup responses by request id, customer ids by tax id, and proposals by id."""
    stored_customers, stored_proposals, requests = (
        pq.read_table(f"{source}/{name}.parquet").to_pylist()
        for name in ("credit_customers", "credit_proposals", "service_requests")
    )
    customer_columns = ("customer_id", "full_name", "cpf", "email", "credit_score")
    customers = {
        row["cpf"]: tuple(map(row.get, customer_columns)) for row in stored_customers
    }
    proposal_columns = ("customer_id", "status", "approved_amount", "updated_at")
    proposals = {
        row["proposal_id"]: tuple(map(row.get, proposal_columns))
        for row in stored_proposals
    }

    responses = {}
    for (requested_at, request_id), req in sorted(
        {(r["requested_at"], r["request_id"]): r for r in requests}.items()
    ):
        cpf, amount = req["cpf"], parse_amount(req["amount"])
        customer_ids = {row[0] for row in customers.values()}
        max_lengths = {"cpf": 11, "full_name": 200, "email": 100}
        lengths_valid = all(
            len(req[name] or "") <= limit for name, limit in max_lengths.items()
        )
        match req["operation"]:
            case "customer.create" if lengths_valid and None not in (
                cpf,
                req["full_name"],
            ):
                new_customer = (
                    max(customer_ids, default=0) + 1,
                    req["full_name"],
                    cpf,
                    req["email"],
                    None,
                )
                customers.setdefault(cpf, new_customer)
            case "proposal.create" if (
                amount is not None and req["customer_id"] in customer_ids
            ):
                if len(req["proposal_type"] or "") <= 50:
                    proposals[max(proposals, default=0) + 1] = (
                        req["customer_id"],
                        "PENDING",
                        None,
                        requested_at,
                    )
            case "proposal.update" if req["new_status"] is None:
                continue
            case "proposal.update" if req["proposal_id"] in proposals:
                customer_id, status, *_ = proposals[req["proposal_id"]]
                if req["expected_status"] in (None, status) and (amount is None) == (
                    req["amount"] is None
                ):
                    proposals[req["proposal_id"]] = (
                        customer_id,
                        req["new_status"],
                        amount,
                        requested_at,
                    )
            case "customer.lookup" if cpf in customers:
                customer_proposals = [
                    row for row in proposals.values() if row[0] == customers[cpf][0]
                ]
                approved_amounts = [
                    row[2] or 0 for row in customer_proposals if row[1] == "APPROVED"
                ]
                responses[request_id] = (
                    requested_at,
                    *customers[cpf],
                    len(customer_proposals),
                    len(approved_amounts),
                    sum(approved_amounts),
                )
    return responses, {cpf: row[0] for cpf, row in customers.items()}, proposals


@pytest.mark.parametrize("tables", ["awkward", "exports"])
def test_responses_and_final_tables_match_sequential_replay(
    spark, awkward, data_dir, target, tables
):
    source = awkward if tables == "awkward" else str(data_dir / "sf0.01")
    responses_df = jobs.service_day_replay(spark, source, target)
    store = Store(spark, target)
    proposal_columns = (
        "proposal_id",
        "customer_id",
        "status",
        "approved_amount",
        "updated_at",
    )
    assert (
        collect_by_key(responses_df, *responses_df.columns),
        collect_by_key(store.read("credit_customers"), "cpf", "customer_id"),
        collect_by_key(store.read("credit_proposals"), *proposal_columns),
    ) == replay_sequentially(source)


def test_requests_use_point_in_time_state(spark, tmp_path, target):
    requests = [
        request(1, "customer.lookup", 9, cpf="new"),
        request(2, "proposal.create", 9, customer_id=2, amount="1"),
        request(3, "customer.create", 8, cpf="new", full_name="Bia"),
        request(4, "customer.lookup", 8, cpf="new"),
        update(5, 7, None, "REJECTED", proposal_id=8),
        request(6, "proposal.create", 6, customer_id=2, amount="90"),
        update(7, 5, "PENDING", "APPROVED", proposal_id=8, amount="80"),
        request(8, "customer.lookup", 4, cpf="new"),
        update(9, 3, "APPROVED", "DISBURSED", proposal_id=8, amount="80"),
    ]
    source = write_exports(
        tmp_path,
        credit_customers=[customer(1)],
        credit_proposals=[proposal(7)],
        service_requests=requests,
    )
    responses_df = jobs.service_day_replay(spark, source, target)

    assert collect_by_key(responses_df, "request_id", *TOTAL_COLUMNS) == {
        4: (0, 0, 0),
        8: (1, 1, 80),
    }
    assert values(
        reports.customer_credit_summary(spark, target, cpfs=["new"]), *TOTAL_COLUMNS
    ) == [(1, 0, 0)]
    store = Store(spark, target)
    assert values(store.read("audit_log"), "entity_id") == [(8,)]
    assert values(store.read("refused_proposal_requests"), "request_id", "outcome") == [
        (2, "unknown_customer")
    ]
    assert values(store.read("refused_proposal_updates"), "request_id", "reason") == [
        (5, "unknown_proposal")
    ]
