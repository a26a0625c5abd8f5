"""Read-only entry points that report on the orders and stock in `source`.

Extra keyword options are forwarded to the function that builds the report and documented there.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyglass.clock import ORDERS_AS_OF_TIME
from tallyglass.plans.orders import sales, stock
from tallyglass.plans.orders.order_book import OrderTables
from tallyglass.sources.tables import read_tables


def customer_orders(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return orders with line totals, ranked newest first, for all customers or `customer_ids`."""
    tables = OrderTables(spark, source)
    return sales.customer_orders(tables.orders(), tables.items(), **options)


def customer_running_value(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return the 100 line items with the highest per-customer running total."""
    tables = OrderTables(spark, source)
    return sales.get_top_running_values(
        tables.orders(), tables.items(), tables.products(), **options
    )


def order_scan_totals(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return the total line item value and counts of orders and line items above a threshold."""
    tables = OrderTables(spark, source)
    return sales.compute_scan_totals(tables.orders(), tables.items(), **options)


def revenue_by_status(
    spark: SparkSession, source: str, *, as_of: datetime = ORDERS_AS_OF_TIME, **options
) -> DataFrame:
    """Aggregate the past year's line items by order status."""
    tables = OrderTables(spark, source)
    return sales.revenue_by_status(
        tables.orders(), tables.items(), as_of=as_of, **options
    )


def low_stock(spark: SparkSession, source: str, **options) -> DataFrame:
    """Return products with stock below a threshold, lowest first."""
    return stock.low_stock(*read_tables(spark, source, "inventory"), **options)
