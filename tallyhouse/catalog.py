"""Discover the library's jobs and index them by name.

Jobs are public functions in the job packages, identified by signature:
``(spark, source, ...) -> DataFrame`` for batch jobs, ``(store, ...) -> DataFrame`` for routines
and ``(streams, store, ...) -> StreamingQuery`` for streaming jobs. Matching functions are
automatically listed here and exposed on the command line.
"""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BATCH_PACKAGES = ("plans", "expenses", "camp", "quality", "changes", "learning")


def discover_batch_jobs(
    packages: Sequence[str] = BATCH_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    return _discover_jobs(packages, ["spark", "source"], DataFrame)


def discover_routines() -> dict[str, Callable[..., DataFrame]]:
    return _discover_jobs(BATCH_PACKAGES, ["store"], DataFrame)


def discover_stream_jobs() -> dict[str, Callable[..., StreamingQuery]]:
    return _discover_jobs(("streaming",), ["streams", "store"], StreamingQuery)


def _discover_jobs(
    packages: Sequence[str], leading_params: list[str], return_type: type
) -> dict:
    jobs = {}
    for package in (import_module(f"tallyhouse.{name}") for name in packages):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and list(signature.parameters)[: len(leading_params)]
                    == leading_params
                    and signature.return_annotation is return_type
                ):
                    jobs[name] = function
    return jobs
