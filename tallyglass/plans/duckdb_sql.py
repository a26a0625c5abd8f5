"""SQL fragments shared by the DuckDB reference queries for job results.

The queries favour obvious correctness over performance: they materialize the pairs, fan-outs and
transitive closures that the Spark plans avoid. They expect one view per export, named after its
table.
"""

NOW = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
SNAPSHOT_KEY = "instance, snapshot_ts"


def rounded_ratio_sql(numerator: str, denominator: str, places: int) -> str:
    """Return SQL that divides integers and rounds half away from zero using integer arithmetic."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    scaled_quotient = (
        f"(2 * abs({dividend}) * {10**places} + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"((sign({dividend}) * sign({divisor}) * ({scaled_quotient}))::DECIMAL(30, 0) * {10**-places})"


def random_integer_sql(key: str, low: int | str, high: int | str, salt: str) -> str:
    """Return SQL for the deterministic random integer of `functions.draws` with seed 0."""
    return f"({low} + ('0x' || left(md5('0:{salt}:' || {key}), 15))::BIGINT % ({high} - {low} + 1))"


def distinct_requests_sql(operation: str) -> str:
    """Return a subquery that selects the deduplicated requests for an operation."""
    return f"(SELECT DISTINCT * FROM service_requests WHERE operation = '{operation}')"


def rank_sql(order_by: str, partition_by: str = SNAPSHOT_KEY) -> str:
    """Return SQL for a `rank` column holding the row number within each partition."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT AS rank"
