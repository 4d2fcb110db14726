"""Discovery and lookup of built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wellmart.jobs import (
    analytics,
    exploration,
    forecasting,
    ingestion,
    marts,
    profiling,
    quality,
    revisions,
    streams,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    profiling,
    ingestion,
    marts,
    quality,
    revisions,
    streams,
    exploration,
    analytics,
    forecasting,
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions of all job modules, keyed by name and in pipeline order."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
