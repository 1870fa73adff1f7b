"""Registry of the queries that run on a dataset directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from isotherm.analytics import queries as analytics
from isotherm.audits import queries as audits
from isotherm.models import queries as models
from isotherm.plans import queries as plans
from isotherm.serving import queries as serving
from isotherm.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions of `module` in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES: dict[str, Query] = {
    name: query
    for module in (plans, streaming, serving, audits, analytics, models)
    for name, query in get_public_functions(module).items()
}
