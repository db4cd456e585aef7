"""Run small queries concurrently, since a single query leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_concurrently(
    request: pytest.FixtureRequest, run_query: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `run_query` for each distinct `name` parameter in the module's selected tests. Use in a module-scoped fixture."""
    names = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_query, name) for name in dict.fromkeys(names)}
        pool.shutdown(cancel_futures=True)
