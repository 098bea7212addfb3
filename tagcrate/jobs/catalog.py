"""Registry of jobs by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tagcrate.jobs import (
    changes,
    entry_points,
    learning,
    loading,
    nested,
    quality,
    reports,
    scraping,
    star,
    streams,
)

Job = Callable[..., DataFrame]

# Listed in pipeline order.
JOB_MODULES = (
    scraping,
    loading,
    entry_points,
    star,
    reports,
    quality,
    nested,
    changes,
    streams,
    learning,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find the public functions defined in a module that are annotated to return a DataFrame."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def summary(job_or_module: Job | ModuleType) -> str:
    """Return the first line of a job's or module's docstring."""
    return inspect.getdoc(job_or_module).splitlines()[0]


def writes_output(job: Job) -> bool:
    """Check whether the job takes an `output` path for writing its own tables or files."""
    return "output" in inspect.signature(job).parameters


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
