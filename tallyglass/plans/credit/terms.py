"""Proposal status definitions and helpers shared by the credit reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

# Statuses of proposals that are still being processed or have just been decided.
WORKING_STATUSES = ("PENDING", "ANALYZING", "APPROVED", "REJECTED")


def has_status(status: str) -> Column:
    """Return an exact-match status predicate. A DISBURSED proposal does not match APPROVED."""
    return col("status") == status


def count_status(status: str) -> Column:
    """Return an aggregate expression that counts proposals with the given status."""
    return count_if(has_status(status))
