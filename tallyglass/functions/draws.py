"""Deterministic pseudo-random values.

Each value is a hash of the seed, a name and the row key. Unlike `rand`, it does not depend on
partitioning or row order, so a retried task produces the same values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, get, lit, md5, pmod, substring

from tallyglass.functions import ColumnOrName, to_column


def seeded_randint(
    key: ColumnOrName, low: int, high: int, *, name: str, seed: int
) -> Column:
    """Return a uniform integer in [`low`, `high`]. Different names give independent values."""
    digest = md5(concat(lit(f"{seed}:{name}:"), to_column(key).cast("string")))
    hash_60bit = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
    return hash_60bit % (high - low + 1) + low


def seeded_choice(
    key: ColumnOrName, choices: Sequence[str], *, name: str, seed: int
) -> Column:
    """Pick one of `choices` with uniform probability."""
    return round_robin_value(
        choices, seeded_randint(key, 0, len(choices) - 1, name=name, seed=seed)
    )


def round_robin_value(values: Sequence[str], index: ColumnOrName) -> Column:
    """Return the value at `index` modulo the number of values."""
    return get(lit(list(values)), pmod(index, len(values)).cast("int"))
