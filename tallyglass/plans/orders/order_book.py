"""Readers for the order, line item and product tables in a source."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyglass.sources.exports import read_table
from tallyglass.sources.store import Store


class OrderTables(NamedTuple):
    """Reads order tables from a store, or from TPC-H exports mapped to the same column names."""

    spark: SparkSession
    source: str

    def orders(self) -> DataFrame:
        """Return one row per order."""
        return self._read(
            "sales_orders",
            "orders",
            order_id="o_orderkey",
            customer_id="o_custkey",
            amount="o_totalprice",
            status="o_orderstatus",
            created_at="o_orderdate",
        )

    def items(self) -> DataFrame:
        """Return one row per line item.

        Exported rows have no key, so a surrogate key is derived from the file path and row index.
        """
        items = self._read(
            "order_items",
            "lineitem",
            item_id="xxhash64(_metadata.file_path) ^ _metadata.row_index",
            order_id="l_orderkey",
            line_number="l_linenumber",
            product_id="l_partkey",
            quantity="l_quantity",
            price="l_extendedprice",
        )
        if "line_number" in items.columns:
            return items
        return items.withColumn("line_number", col("item_id"))

    def products(self) -> DataFrame:
        """Return one row per orderable product, with its stock."""
        products = self._read(
            "inventory", "part", product_id="p_partkey", stock="p_size"
        )
        return products.select("product_id", "stock")

    def _read(
        self, store_table: str, export_table: str, **column_exprs: str
    ) -> DataFrame:
        store = Store(self.spark, self.source)
        if store_table in store.tables:
            return store.read(store_table)
        aliased_cols = [F.expr(expr).alias(name) for name, expr in column_exprs.items()]
        return read_table(self.spark, self.source, export_table).select(aliased_cols)
