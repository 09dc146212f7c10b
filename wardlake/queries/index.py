"""Registry of all built-in queries, keyed by name."""

from __future__ import annotations

import inspect

from wardlake.queries import (
    access,
    consent,
    deidentification,
    ingestion,
    lakehouse,
    predictions,
    privacy,
    profiling,
    quality,
    readmissions,
    streams,
    versions,
)

_MODULES = (
    lakehouse,
    ingestion,
    deidentification,
    privacy,
    quality,
    profiling,
    versions,
    consent,
    readmissions,
    access,
    streams,
    predictions,
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
