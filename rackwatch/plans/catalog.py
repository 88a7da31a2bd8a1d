"""Registry of built-in jobs, keyed by their CLI name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rackwatch.plans import (
    alert_tuning,
    alerting,
    data_quality,
    fleet,
    incident_history,
    ingestion,
    models,
    sensor_health,
    windows,
)

_MODULES = (
    ingestion,
    windows,
    alerting,
    alert_tuning,
    data_quality,
    fleet,
    sensor_health,
    incident_history,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
