"""Registry of job entry points, keyed by name."""

import inspect
from collections.abc import Callable, Mapping
from types import ModuleType

from pyspark.sql import DataFrame

from tallyglass.plans.credit import jobs as credit_jobs
from tallyglass.plans.credit import reports as credit_reports
from tallyglass.plans.metrics import jobs as metric_jobs
from tallyglass.plans.metrics import reports as metric_reports
from tallyglass.plans.orders import jobs as order_jobs
from tallyglass.plans.orders import reports as order_reports
from tallyglass.plans.telemetry import jobs as telemetry_jobs
from tallyglass.plans.telemetry import reports as telemetry_reports
from tallyglass.plans.tracing import reports as tracing_reports
from tallyglass.streaming import credit as credit_streams
from tallyglass.streaming import metrics as metric_streams
from tallyglass.streaming import stock as stock_streams
from tallyglass.streaming import traces as trace_streams

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in `modules` that take `spark` and `source` first."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }


JOBS = discover_jobs(
    credit_jobs,
    credit_reports,
    order_jobs,
    order_reports,
    telemetry_jobs,
    telemetry_reports,
    tracing_reports,
    metric_jobs,
    metric_reports,
    credit_streams,
    stock_streams,
    metric_streams,
    trace_streams,
)
