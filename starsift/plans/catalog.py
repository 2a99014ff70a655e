"""Look up predefined jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starsift.plans import (
    corpus,
    dashboards,
    evaluation,
    history,
    learning,
    preparation,
    resilience,
    retraining,
    scoring,
    stores,
    streams,
    upkeep,
)

_JOB_MODULES = (
    preparation,
    scoring,
    resilience,
    streams,
    stores,
    upkeep,
    dashboards,
    history,
    corpus,
    evaluation,
    learning,
    retraining,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the plan modules' public `(spark, data_dir) -> DataFrame` functions, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if not name.startswith("_") and inspect.isfunction(member) and _is_job(member)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
