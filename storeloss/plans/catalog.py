"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from storeloss.plans import (
    features,
    forecasts,
    items,
    lagging,
    preparation,
    quality,
    retraining,
    segmentation,
    selection,
    streams,
)

_MODULES = (
    preparation,
    quality,
    lagging,
    features,
    segmentation,
    items,
    selection,
    forecasts,
    retraining,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all loss analysis jobs by name, in pipeline order."""
    return discover_jobs(*_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions defined in ``modules`` that take ``spark`` and ``data_dir`` first."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
