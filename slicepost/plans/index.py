"""Registry of all built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from slicepost.plans import (
    audit,
    bursts,
    compliance,
    documents,
    loading,
    management,
    monitoring,
    predictions,
    quality,
    recipients,
    reports,
    runs,
    streams,
)

_MODULES = (
    loading,
    reports,
    bursts,
    documents,
    runs,
    recipients,
    audit,
    monitoring,
    compliance,
    quality,
    management,
    streams,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
