"""Tests for the tables written by the order and inventory jobs, and the reports built on them."""

from tallyglass.clock import EXPORT_TIME
from tallyglass.plans.credit.reports import constraint_violations
from tallyglass.plans.orders import jobs, reports
from tests.building import ago, collect_by_key, write_exports, values


def make_inventory_update(
    request_id: int, product_id: int, quantity: int | None, minutes_ago: int
) -> dict:
    return {
        "request_id": request_id,
        "operation": "inventory.update",
        "requested_at": ago(minutes=minutes_ago),
        "product_id": product_id,
        "quantity": quantity,
    }


def test_inventory_updates_apply_exactly_once_across_runs(
    spark, tmp_path, target, stopped
):
    first_batch = [
        make_inventory_update(1, 1, 4, 5),
        make_inventory_update(2, 2, None, 5),
        make_inventory_update(3, 9, 1, 5),
    ]
    source = write_exports(
        tmp_path,
        inventory=[(1, 3, ago()), (2, 200, ago())],
        service_requests=first_batch,
    )
    jobs.inventory_adjustment(spark, source, target)

    write_exports(
        tmp_path, service_requests=[first_batch[0], make_inventory_update(4, 1, -10, 9)]
    )
    with stopped(version=2):
        jobs.inventory_adjustment(spark, source, target)
    assert values(reports.low_stock(spark, target)) == [(1, -1, ago(minutes=5))]
    assert (
        reports.low_stock(spark, target).dtypes
        == reports.low_stock(spark, source).dtypes
    )

    stock_df = jobs.inventory_adjustment(spark, source, target)
    assert collect_by_key(
        stock_df, "product_id", "stock", "movements", "last_updated"
    ) == {
        1: (9, 2, ago(minutes=5)),
        2: (200, 0, ago()),
    }


def test_seeding_overwrites_existing_tables_and_supports_reports(spark, target):
    jobs.seed_order_tables(spark, target, target, products=70, seed=1)
    line_items = values(
        jobs.seed_order_tables(spark, target, target, products=50), "price", "quantity"
    )

    tables = ("sales_orders", "order_items", "inventory")
    checks_df = constraint_violations(spark, target, tables=tables).distinct()
    assert set(values(checks_df, "table_name", "rows_checked", "violations")) == {
        ("sales_orders", 250, 0),
        ("order_items", 1000, 0),
        ("inventory", 50, 0),
    }
    revenue = values(
        reports.revenue_by_status(spark, target, as_of=EXPORT_TIME), "total_value"
    )
    assert sum(value for (value,) in revenue) == sum(
        price * quantity for price, quantity in line_items
    )
    assert (
        reports.customer_running_value(spark, target, amount_above=None, k=1000).count()
        == 1000
    )


def test_running_value_handles_large_refunds_and_unknown_products(spark, tmp_path):
    # (customer, product, price): customers 1 and 2 have the largest absolute prices, but a
    # refund and an unknown product do not increase the running total.
    line_items = [
        (1, 1, -900),
        (2, 99, 800),
        (3, 1, 5),
        (3, 1, 2),
        (None, 1, 6.004),
        (5, 1, 1),
    ]
    source = write_exports(
        tmp_path,
        orders=[
            (order_id, customer, "O", 60.0)
            for order_id, (customer, *_) in enumerate(line_items)
        ],
        lineitem=[
            (order_id, product, 1, 1.0, price)
            for order_id, (_, product, price) in enumerate(line_items)
        ],
        part=[(1, 10)],
    )
    top_df = reports.customer_running_value(spark, source, k=2)
    assert collect_by_key(top_df, "rank", "customer_id", "running_total") == {
        1: (3, 7),
        2: (None, 6),
    }


def run_running_value_report(spark, tmp_path, line_items: list[tuple]):
    """Run the running value report on single-item orders and return order IDs by rank.

    Each line item is a (customer, product, price) tuple. Order IDs start at 1.
    """
    source = write_exports(
        tmp_path,
        orders=[
            (order_id, customer, "O", 60.0)
            for order_id, (customer, *_) in enumerate(line_items, 1)
        ],
        lineitem=[
            (order_id, product, 1, 1.0, price)
            for order_id, (_, product, price) in enumerate(line_items, 1)
        ],
        part=[(1, 10)],
    )
    return collect_by_key(
        reports.customer_running_value(spark, source), "rank", "order_id"
    )


def test_null_price_line_items_are_ranked_by_order_id(spark, tmp_path):
    line_items = [(151 - order_id, 1, None) for order_id in range(1, 151)]
    assert run_running_value_report(spark, tmp_path, line_items) == {
        order_id: order_id for order_id in range(1, 101)
    }


def test_null_price_line_items_fill_remaining_ranks(spark, tmp_path):
    product_prices = [(1, 5.0)] * 5 + [(99, 900.0)] * 95 + [(1, None)] * 10
    actual = run_running_value_report(
        spark, tmp_path, [(n, *pair) for n, pair in enumerate(product_prices)]
    )
    assert actual == dict(enumerate([*range(1, 6), *range(101, 111)], 1))
