"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from taktline.plans import (
    analytics,
    audits,
    facts,
    history,
    intake,
    models,
    publishing,
    reports,
    steps,
    streams,
)

JOB_MODULES = (
    publishing,
    reports,
    facts,
    intake,
    history,
    streams,
    audits,
    analytics,
    models,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
