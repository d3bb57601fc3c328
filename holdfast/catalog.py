"""Registry of the reports, jobs and streams that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast.jobs import (
    diagnostics,
    exploration,
    ingest,
    model_tables,
    new_users,
    retention_campaigns,
    scoring,
    training,
    user_table,
)
from holdfast.plans import (
    evaluation,
    features,
    modelling,
    profile,
    retention,
    targeting,
)
from holdfast.streaming import live_scores, sessions

EntryPoint = Callable[..., DataFrame]


def _discover_entry_points(*modules: ModuleType) -> dict[str, EntryPoint]:
    """Return the public functions defined in `modules` that take `(spark, data_dir, ...)`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


REPORTS = _discover_entry_points(
    profile, retention, features, modelling, evaluation, targeting
)
JOBS = _discover_entry_points(
    ingest,
    user_table,
    exploration,
    model_tables,
    training,
    diagnostics,
    scoring,
    new_users,
    retention_campaigns,
)
STREAMS = _discover_entry_points(sessions, live_scores)
