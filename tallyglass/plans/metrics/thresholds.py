"""Thresholds for gauge colours and alert rules."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class ColourScale:
    """A base colour and `(threshold, colour)` steps in ascending threshold order."""

    base: str
    steps: tuple[tuple[float, str], ...]
    low_is_bad: bool = False

    def colour(self, value: Column) -> Column:
        """Return the colour of the highest threshold that `value` reaches, or the base colour."""
        colour = lit(self.base)
        for threshold, step_colour in self.steps:
            colour = when(value >= threshold, step_colour).otherwise(colour)
        return colour


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires when a value is above the threshold, or below it if `low_is_bad`."""

    rule: str
    metric: str
    threshold: float
    low_is_bad: bool = False


# Colour thresholds for the overview gauges.
BLOCKED_PROCESSES_SCALE = ColourScale("green", ((1, "yellow"), (5, "red")))
DEADLOCK_RATE_SCALE = ColourScale("green", ((0.1, "red"),))
PAGE_LIFE_SCALE = ColourScale("red", ((300, "yellow"), (600, "green")), low_is_bad=True)
OPEN_TRANSACTIONS_SCALE = ColourScale("green", ((10, "yellow"), (50, "red")))
PENDING_GRANTS_SCALE = ColourScale("green", ((1, "red"),))
GAUGE_SCALES = {
    "sqlserver_processes_blocked": BLOCKED_PROCESSES_SCALE,
    "sqlserver_deadlock_rate_per_s": DEADLOCK_RATE_SCALE,
    "sqlserver_page_life_expectancy_seconds": PAGE_LIFE_SCALE,
    "sqlserver_sessions_open_transactions": OPEN_TRANSACTIONS_SCALE,
    "sqlserver_memory_grants_pending_count": PENDING_GRANTS_SCALE,
}

# Default alert rules.
ALERT_RULES = (
    AlertRule(
        "cache_hit",
        "sqlserver_page_buffer_cache_hit_ratio_percent",
        90,
        low_is_bad=True,
    ),
    AlertRule(
        "page_life", "sqlserver_page_life_expectancy_seconds", 300, low_is_bad=True
    ),
    AlertRule("lock_waits", "sqlserver_lock_wait_rate_per_second", 100),
    AlertRule("slow_query", "sqlserver_query_avg_elapsed_time_us", 1_000_000),
)
