"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from airledger.queries import (
    capture,
    changelog,
    dashboard,
    estimates,
    ingestion,
    layers,
    live,
    places,
    series,
    sync,
)

MODULES = (
    ingestion,
    capture,
    layers,
    changelog,
    dashboard,
    sync,
    series,
    places,
    estimates,
    live,
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in MODULES
    for name, query in get_public_functions(module).items()
}
