"""Fixed as-of timestamps for jobs.

Jobs never read the system clock. The current time is always passed in, so reruns are deterministic.
"""

from datetime import datetime, timezone

# Snapshot time of the credit and telemetry exports.
EXPORT_TIME = datetime(2024, 1, 31, tzinfo=timezone.utc)

# Cutoff date of the orders data. Order timestamps are timezone-naive.
ORDERS_AS_OF_TIME = datetime(2001, 8, 2)
