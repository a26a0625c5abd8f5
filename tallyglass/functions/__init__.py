"""Column expressions shared by the jobs. All of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def to_column(value: ColumnOrName | int | float) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    return col(value) if isinstance(value, str) else lit(value)
