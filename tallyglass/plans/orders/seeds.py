"""Deterministic generators for synthetic order tables of any size."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyglass.functions.draws import seeded_choice, seeded_randint
from tallyglass.operators.mutations import conform_to_schema
from tallyglass.schemas import ORDER_STATUSES

# Seed data sizing: the number of orders, line items and initial stock units per product.
ORDERS_PER_PRODUCT = 5
LINES_PER_PRODUCT = 20
INITIAL_STOCK = 100


def generate_inventory(
    spark: SparkSession, num_products: int, *, as_of: datetime
) -> DataFrame:
    """Generate products 1 to `num_products`, all with the same initial stock."""
    df = spark.range(1, num_products + 1).select(
        col("id").alias("product_id"), lit(INITIAL_STOCK).alias("stock")
    )
    return conform_to_schema(df, "inventory", as_of=as_of)


def orders(
    spark: SparkSession, num_products: int, *, seed: int, as_of: datetime
) -> DataFrame:
    """Generate orders with amounts up to 99.99 and customer IDs from 1 to `num_products`."""
    df = spark.range(1, num_products * ORDERS_PER_PRODUCT + 1).select(
        col("id").alias("order_id"),
        _random_positive_int(num_products, "customer_id", seed),
        _random_amount(9999, "amount", seed),
        seeded_choice("id", ORDER_STATUSES, name="status", seed=seed).alias("status"),
    )
    return conform_to_schema(df, "sales_orders", as_of=as_of)


def items(spark: SparkSession, num_products: int, *, seed: int) -> DataFrame:
    """Generate line items with quantities up to 10 and unit prices up to 49.99."""
    df = spark.range(1, num_products * LINES_PER_PRODUCT + 1).select(
        col("id").alias("item_id"),
        _random_positive_int(num_products * ORDERS_PER_PRODUCT, "order_id", seed),
        _random_positive_int(num_products, "product_id", seed),
        _random_positive_int(10, "quantity", seed),
        _random_amount(4999, "price", seed),
    )
    return conform_to_schema(df, "order_items")


def _random_positive_int(max_value: int, name: str, seed: int) -> Column:
    return seeded_randint("id", 1, max_value, name=name, seed=seed).alias(name)


def _random_amount(max_cents: int, name: str, seed: int) -> Column:
    return (
        seeded_randint("id", 0, max_cents, name=name, seed=seed) * lit(Decimal("0.01"))
    ).alias(name)
