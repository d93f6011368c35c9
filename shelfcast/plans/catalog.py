"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.plans import (
    baseline_forecasts,
    exploration,
    feature_tables,
    filed_forecasts,
    live_tables,
    model_search,
    order_intake,
    other_steps,
    sku_models,
    time_frames,
    warehouse_models,
)

Job = Callable[..., DataFrame]

MODULES = (
    order_intake,
    exploration,
    feature_tables,
    time_frames,
    baseline_forecasts,
    model_search,
    warehouse_models,
    other_steps,
    sku_models,
    filed_forecasts,
    live_tables,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
