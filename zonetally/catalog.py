"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from zonetally.plans import (
    access,
    allocation,
    answers,
    audits,
    contiguity,
    downscaling,
    located,
    models,
    overlays,
    previews,
    reconciliation,
    runs,
    series,
    sittings,
    staging,
    summaries,
    tagging,
    updates,
    weights,
    worklists,
)
from zonetally.streaming import (
    gq_progress,
    new_units,
    parcel_tagging,
    parcel_units,
    zone_population,
)

_JOB_MODULES = (
    *(staging, updates, tagging, overlays, audits, weights, worklists),
    *(allocation, sittings, answers, runs, series, located, downscaling, access),
    *(reconciliation, summaries, contiguity, previews, models),
    *(parcel_tagging, parcel_units, new_units, gq_progress, zone_population),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
