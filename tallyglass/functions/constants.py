"""Embed small lookup tables (catalogs, rules, panels) in the query plan as literals."""

import json
from collections.abc import Iterable
from dataclasses import asdict
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a literal of type `data_type` from nested lists, dicts and dataclasses."""
    return from_json(
        lit(json.dumps(value, default=asdict)), data_type, {"mode": "FAILFAST"}
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Any], schema: str
) -> DataFrame:
    """Build a DataFrame from dicts or dataclasses, avoiding `createDataFrame`'s Python worker."""
    rows = typed_literal(list(records), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(rows))


def empty_df_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same columns as a batch or streaming DataFrame."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
    return df.sparkSession.range(1).select(columns).limit(0)
