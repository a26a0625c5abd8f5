"""Stock levels and the movements that change them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from tallyglass.functions.numbers import null_to_zero
from tallyglass.operators.joins import prefilter_by_keys
from tallyglass.operators.mutations import conform_to_schema
from tallyglass.plans.requests import filter_by_operation, select_unprocessed
from tallyglass.sources.store import Change, Store

INVENTORY = "inventory"
MOVED_STOCK = "moved_stock"
MOVEMENT_LOG = "stock_movements"
LOW_STOCK_THRESHOLD = 100


def is_low_stock(level: int) -> Column:
    """Return whether a product's stock is below `level`."""
    return col("stock") < level


def low_stock(inventory: DataFrame, *, level: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Return products with stock below `level`, lowest first."""
    low_stock = inventory.filter(is_low_stock(level)).select(
        "product_id", "stock", "last_updated"
    )
    return low_stock.orderBy("stock", "product_id")


def get_stock_levels(store: Store, of: DataFrame | None = None) -> DataFrame:
    """Return the exact `stock` and `movements` count for all products, or for those in `of`."""
    inventory = store.read(INVENTORY)
    moved_stock = store.read(
        MOVED_STOCK, like=inventory.withColumn("movements", lit(0))
    )
    if of is not None:
        inventory, moved_stock = (
            prefilter_by_keys(df, of, "product_id") for df in (inventory, moved_stock)
        )
    moved_stock = moved_stock.select(
        "product_id", col("stock").alias("exact_stock"), "movements"
    )
    return inventory.join(moved_stock, "product_id", "left").select(
        "product_id",
        coalesce("exact_stock", "stock").cast("bigint").alias("stock"),
        null_to_zero("movements").cast("bigint").alias("movements"),
        "last_updated",
    )


def select_stock_movements(requests: DataFrame) -> DataFrame:
    """Select requests that deduct a quantity from a product's stock. Duplicates are not removed."""
    updates = filter_by_operation(requests, "inventory.update")
    return updates.filter(isnotnull("product_id") & isnotnull("quantity"))


def apply_movements(change: Change, requested: DataFrame) -> None:
    """Log unprocessed movements and upsert the new stock levels of the affected products.

    The inventory schema declares stock as a 32-bit integer, so values are clamped to that range.
    The exact level of every product with movements is stored separately in `MOVED_STOCK`.
    """
    new_movements = change.append(
        MOVEMENT_LOG, select_unprocessed(requested, change.store, MOVEMENT_LOG)
    ).result()
    totals = new_movements.groupBy("product_id").agg(
        F.sum("quantity").alias("taken"),
        count("*").alias("moves"),
        F.max("requested_at").alias("moved_at"),
    )
    new_levels = _compute_updated_levels(
        get_stock_levels(change.store, of=new_movements), totals
    )
    new_levels = change.upsert(MOVED_STOCK, new_levels, ["product_id"]).result()
    clamped_stock = least(greatest("stock", lit(-(2**31))), lit(2**31 - 1))
    inventory_updates = conform_to_schema(
        new_levels.withColumn("stock", clamped_stock), INVENTORY
    )
    change.upsert(INVENTORY, inventory_updates, ["product_id"])


def _compute_updated_levels(current_levels: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute new stock levels for known products with movements. Stock may go negative."""
    last_moved_at = when(col("movements") > 0, col("last_updated"))
    return current_levels.join(totals, "product_id").select(
        "product_id",
        (col("stock") - col("taken")).alias("stock"),
        (col("movements") + col("moves")).alias("movements"),
        greatest("moved_at", last_moved_at).alias("last_updated"),
    )
