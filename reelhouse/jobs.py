"""Registry of the reports, checks and exports that can be run by name.

A job is a public function that takes ``spark`` and a data ``folder`` and returns a DataFrame. The first
line of its docstring is its description.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from reelhouse.mining import (
    companies,
    duplicates,
    genre_model,
    genre_sets,
    networks,
    plausibility,
    revenue_model,
)
from reelhouse.plans import (
    daily_run,
    drills,
    exports,
    ingest,
    load_jobs,
    refine,
    repair,
)
from reelhouse.quality import (
    audits,
    cleaning_checks,
    delivery_checks,
    raw_checks,
    suggestion,
)
from reelhouse.reports import (
    catalogue,
    changes,
    dashboard,
    estimates,
    list_fields,
    profile,
)
from reelhouse.sources import deliveries

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


JOBS_BY_TOPIC = {
    "Deliveries": _discover_jobs(deliveries, delivery_checks),
    "Raw layer": _discover_jobs(ingest, raw_checks, suggestion, cleaning_checks),
    "Silver layer": _discover_jobs(refine, profile, estimates, list_fields, changes),
    "Loading": _discover_jobs(load_jobs, daily_run, drills, audits, repair),
    "Reports": _discover_jobs(dashboard, catalogue),
    "Exports": _discover_jobs(exports),
    "Mining": _discover_jobs(
        duplicates,
        companies,
        networks,
        genre_sets,
        genre_model,
        revenue_model,
        plausibility,
    ),
}
JOBS = {name: job for jobs in JOBS_BY_TOPIC.values() for name, job in jobs.items()}


def get_job_description(job: Job) -> str:
    """Return a job's one-line description from its docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def writes_files(job: Job) -> bool:
    """Check whether a job accepts an ``output`` folder."""
    return "output" in inspect.signature(job).parameters
