"""Look up built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from curbline.plans import (
    audits,
    bookings,
    dispatch,
    feeds,
    matching,
    models,
    pool,
    reports,
    search,
    streams,
)

JOB_MODULES = (
    dispatch,
    bookings,
    feeds,
    search,
    matching,
    pool,
    streams,
    audits,
    reports,
    models,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the job's DuckDB reference query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
