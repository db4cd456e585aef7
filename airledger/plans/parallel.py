"""Run independent writes concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(actions: Mapping[str, Callable[[], object]]) -> dict:
    """Run actions as concurrent Spark jobs and return their results by name. Waits for all before raising any error."""
    with_job_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(with_job_properties(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
