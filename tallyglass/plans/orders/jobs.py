"""Entry points that seed and update the order tables in the store at `target`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyglass.clock import EXPORT_TIME
from tallyglass.plans.orders import seeds, stock
from tallyglass.plans.orders.stock import INVENTORY, MOVED_STOCK, MOVEMENT_LOG
from tallyglass.sources.exports import read_checked, read_table
from tallyglass.sources.store import Store
from tallyglass.sources.tables import open_store_from_exports


def seed_order_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    products: int | None = None,
    seed: int = 0,
    as_of: datetime = EXPORT_TIME,
) -> DataFrame:
    """Overwrite the order, line item and inventory tables with synthetic data.

    Returns each line item joined to its order and its product's stock. The number of products
    defaults to the row count of the exported inventory.
    """
    if products is None:
        products = read_table(spark, source, INVENTORY).count()
    with Store(spark, target).change() as change:
        change.drop(MOVED_STOCK, MOVEMENT_LOG)
        items = change.replace("order_items", seeds.items(spark, products, seed=seed))
        orders = change.replace(
            "sales_orders", seeds.orders(spark, products, seed=seed, as_of=as_of)
        )
        inventory = change.replace(
            INVENTORY, seeds.generate_inventory(spark, products, as_of=as_of)
        )
    line_items = items.result()
    return (
        line_items.join(orders.result(), "order_id")
        .join(inventory.result(), "product_id")
        .select(*line_items.columns, "customer_id", "amount", "status", "stock")
    )


def inventory_adjustment(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply unprocessed stock movements and return the stock level of every product."""
    store = open_store_from_exports(spark, source, target, INVENTORY)
    movements = stock.select_stock_movements(
        read_checked(spark, source, "service_requests")
    )
    with store.change() as change:
        stock.apply_movements(change, movements)
    store.fold_large_upserts()
    return stock.get_stock_levels(store)
