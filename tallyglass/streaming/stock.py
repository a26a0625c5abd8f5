"""Streaming inventory updates."""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.plans.orders import stock
from tallyglass.sources.tables import open_store_from_exports
from tallyglass.streaming.runner import TriggerConfig, write_stream_to_store


def stream_inventory(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    level: int = stock.LOW_STOCK_THRESHOLD,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Apply streaming stock movements to the inventory and flag products with low stock.

    Each micro-batch joins and writes only the affected products. Deduplication uses the store's
    log rather than streaming state, so this job and the batch job can alternate on the same store.
    """
    store = open_store_from_exports(spark, source, target, stock.INVENTORY)
    movements = stock.select_stock_movements(
        pace.read(spark, source, "service_requests")
    )
    write_stream_to_store(
        store, stock.INVENTORY, movements, stock.apply_movements, pace
    )
    return stock.get_stock_levels(store).withColumn("is_low", stock.is_low_stock(level))
