"""Reports on orders and line items. A line item's value is its price times its quantity."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, when
from pyspark.sql.types import TimestampType

from tallyglass.functions.numbers import null_to_zero
from tallyglass.functions.times import DAY, instant, wall_time
from tallyglass.operators.joins import prefilter_by_keys
from tallyglass.operators.skew import sample_for_skew
from tallyglass.operators.sorting import asc, desc, top_k
from tallyglass.operators.windows import with_window_measures, row_number, running_sum

_LINE_ORDER = tuple(
    asc(name, nulls_first=True)
    for name in (
        "created_at",
        "order_id",
        "line_number",
        "product_id",
        "value",
        "item_id",
    )
)


def customer_orders(
    orders: DataFrame, items: DataFrame, *, customer_ids: Collection[int] | None = None
) -> DataFrame:
    """Return each order with its line item count and value, ranked newest first per customer.

    If `customer_ids` is given, only those customers' orders and line items are read.
    """
    if customer_ids is not None:
        orders = orders.filter(col("customer_id").isin(*customer_ids))
        items = prefilter_by_keys(items, orders, "order_id")
    order_totals = orders.join(_aggregate_lines_by_order(items), "order_id", "left")
    newest_first = [desc("created_at"), desc("order_id")]
    return with_window_measures(
        order_totals,
        {"rank": row_number()},
        newest_first,
        per=["customer_id"],
        spread_like=orders,
    ).select(
        "order_id",
        "customer_id",
        "rank",
        "amount",
        "status",
        "created_at",
        null_to_zero("item_count").alias("item_count"),
        "total_value",
    )


def get_top_running_values(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    *,
    amount_above: float | None = 50,
    k: int = 100,
    newest_wins_ties: bool = False,
) -> DataFrame:
    """Return the `k` line items with the highest per-customer running total.

    Includes only orders above `amount_above`, if set, and line items with a matching product.
    Prices and quantities are rounded to two decimal places first, so the running sums are exact.
    """
    if amount_above is not None:
        orders = orders.filter(col("amount") > amount_above)
    price, quantity = (
        col(name).try_cast("decimal(18,2)") for name in ("price", "quantity")
    )
    # Rounding is expensive, so do it after the shuffle, where parallelism is high even with few
    # input files.
    line_items = (
        items.join(orders.hint("merge"), "order_id")
        .join(products, "product_id")
        .withColumn("value", price * quantity)
        .select("customer_id", "amount", "stock", *(key.name for key in _LINE_ORDER))
    )
    # Sample line items rather than orders to also detect skew caused by a single large order.
    sampled_items = broadcast(sample_for_skew(items.sample(0.05, seed=0)))
    running_totals = with_window_measures(
        line_items,
        {"running_total": running_sum("value")},
        _LINE_ORDER,
        per=["customer_id"],
        spread_like=orders.join(sampled_items, "order_id").withColumn(
            "value", price * quantity
        ),
        compute_once=True,
    )
    tiebreakers = [desc("created_at")] if newest_wins_ties else []
    sort_keys = [
        desc("running_total"),
        *tiebreakers,
        asc("order_id"),
        asc("product_id"),
    ]
    total = col("running_total").cast("decimal(38,4)")
    return top_k(running_totals, sort_keys, k).select(
        "rank", "order_id", "customer_id", "amount", "product_id", "stock", total
    )


def compute_scan_totals(
    orders: DataFrame,
    items: DataFrame,
    *,
    amount_above: float = 250_000,
    price_above: float = 50_000,
) -> DataFrame:
    """Return a single row with the count and total value of valid line items.

    The row also counts orders above `amount_above` and line items above `price_above`.
    """
    is_valid = (col("order_id") > 0) & (col("product_id") > 0) & (col("price") > 0)
    large_order_count = (
        orders.filter(col("amount") > amount_above).agg(count("*")).scalar()
    )
    return items.agg(
        count_if(is_valid).alias("line_count"),
        F.sum(when(is_valid, _line_value())).alias("line_value"),
        count_if(col("price") > price_above).alias("lines_above"),
    ).select(
        "line_count",
        "line_value",
        large_order_count.alias("orders_above"),
        "lines_above",
    )


def revenue_by_status(
    orders: DataFrame, items: DataFrame, *, as_of: datetime, days: int = 365
) -> DataFrame:
    """Return the line item count and value of recent orders, grouped by order status."""
    is_tz_aware = orders.schema["created_at"].dataType == TimestampType()
    cutoff = (instant if is_tz_aware else wall_time)(as_of - days * DAY)
    return (
        orders.filter(col("created_at") > cutoff)
        .join(_aggregate_lines_by_order(items), "order_id")
        .groupBy("status")
        .agg(
            F.sum("item_count").alias("line_count"),
            F.sum("total_value").alias("total_value"),
        )
    )


def _aggregate_lines_by_order(items: DataFrame) -> DataFrame:
    """Aggregate line items per order so that joins to orders are one-to-one."""
    return items.groupBy("order_id").agg(
        count("*").alias("item_count"), F.sum(_line_value()).alias("total_value")
    )


def _line_value() -> Column:
    return col("price") * col("quantity")
