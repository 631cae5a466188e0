"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.plans import (
    access,
    actions,
    app,
    delivery,
    derived,
    forecasts,
    loading,
    nightly,
    promotions,
    quality,
    stock,
    streams,
    training,
    trials,
)

JOB_MODULES = (
    loading,
    derived,
    promotions,
    delivery,
    stock,
    training,
    forecasts,
    actions,
    app,
    access,
    trials,
    quality,
    streams,
    nightly,
)

# A job is a public function defined in one of these modules whose first two parameters are `spark` and `source`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
