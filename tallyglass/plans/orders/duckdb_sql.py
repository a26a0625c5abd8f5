"""DuckDB reference queries for the order and stock jobs with their default options."""

from tallyglass.plans.duckdb_sql import random_integer_sql, distinct_requests_sql

SEED_ORDER_TABLES = f"""
WITH lines AS (
    SELECT item_id, p, {random_integer_sql("item_id", 1, "5 * p", "order_id")} AS order_id
    FROM (SELECT unnest(range(1, 20 * count(*) + 1)) AS item_id, count(*) AS p FROM inventory))
SELECT item_id, order_id, {random_integer_sql("item_id", 1, "p", "product_id")} AS product_id,
       {random_integer_sql("item_id", 1, 10, "quantity")}::INT AS quantity,
       ({random_integer_sql("item_id", 0, 4999, "price")} * 0.01)::DECIMAL(10, 2) AS price,
       {random_integer_sql("order_id", 1, "p", "customer_id")} AS customer_id,
       ({random_integer_sql("order_id", 0, 9999, "amount")} * 0.01)::DECIMAL(10, 2) AS amount,
       ['pending', 'completed', 'cancelled'][{random_integer_sql("order_id", 1, 3, "status")}] AS status,
       100 AS stock
FROM lines
"""

INVENTORY_ADJUSTMENT = f"""
SELECT product_id, (i.stock - coalesce(sum(quantity), 0))::BIGINT AS stock,
       count(quantity) AS movements, coalesce(max(requested_at), i.last_updated) AS last_updated
FROM inventory i
LEFT JOIN (FROM {distinct_requests_sql("inventory.update")} WHERE quantity IS NOT NULL) USING (product_id)
GROUP BY product_id, i.stock, i.last_updated
"""

LOW_STOCK = "FROM inventory WHERE stock < 100"

CUSTOMER_ORDERS = """
SELECT o_orderkey AS order_id, o_custkey AS customer_id,
       row_number() OVER (PARTITION BY o_custkey
                          ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC) AS rank,
       o_totalprice AS amount, o_orderstatus AS status, o_orderdate AS created_at,
       (SELECT count(*) FROM lineitem WHERE l_orderkey = o_orderkey) AS item_count,
       (SELECT sum(l_extendedprice * l_quantity) FROM lineitem WHERE l_orderkey = o_orderkey)
           AS total_value
FROM orders
"""

CUSTOMER_RUNNING_VALUE = """
WITH lines AS (
    SELECT *,
           l_extendedprice::VARCHAR::DECIMAL(19, 2) * l_quantity::VARCHAR::DECIMAL(19, 2) AS value
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
    WHERE o_totalprice > 50),
running AS (
    SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_totalprice AS amount,
           l_partkey AS product_id, p_size AS stock,
           sum(value) OVER (PARTITION BY o_custkey
                            ORDER BY o_orderdate NULLS FIRST, o_orderkey, l_linenumber NULLS FIRST,
                                     l_partkey, value NULLS FIRST
                            ROWS UNBOUNDED PRECEDING) AS running_total
    FROM lines)
SELECT (row_number() OVER (ORDER BY running_total DESC NULLS LAST, order_id, product_id))::INT
           AS rank, *
FROM running QUALIFY rank <= 100
"""

ORDER_SCAN_TOTALS = """
SELECT count(*) AS line_count, sum(l_extendedprice * l_quantity) AS line_value,
       (SELECT count(*) FROM orders WHERE o_totalprice > 250000) AS orders_above,
       (SELECT count(*) FROM lineitem WHERE l_extendedprice > 50000) AS lines_above
FROM lineitem WHERE l_orderkey > 0 AND l_partkey > 0 AND l_extendedprice > 0
"""

REVENUE_BY_STATUS = """
SELECT o_orderstatus AS status, count(*) AS line_count,
       sum(l_extendedprice * l_quantity) AS total_value
FROM orders JOIN lineitem ON l_orderkey = o_orderkey
WHERE o_orderdate > TIMESTAMP '2000-08-02' GROUP BY ALL
"""
