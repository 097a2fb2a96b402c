"""Named jobs over the workload's tables, each a function of (spark, folder of the tables)."""

from __future__ import annotations

from collections.abc import Callable


def catalog() -> dict[str, Callable]:
    """Every job by name: the public functions each plan module lists in ``JOBS``."""
    from tablesmith.plans import credit, housing, invoices, loans, passengers, streams, survival, trending

    jobs: dict[str, Callable] = {}
    for module in (trending, invoices, loans, passengers, survival, housing, credit, streams):
        for name in module.JOBS:
            jobs[name] = getattr(module, name)
    return jobs
