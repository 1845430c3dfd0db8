"""Job registry that exposes every job by name as an attribute of this module.

A job is a public function in a subpackage of ``plans``, or in ``streaming``, that takes a
Spark session and a data directory and returns a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame


def _iter_submodules(package: str) -> Iterator[pkgutil.ModuleInfo]:
    return pkgutil.iter_modules(import_module(package).__path__, f"{package}.")


def _discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    plan_packages = [
        module.name for module in _iter_submodules("afterdesk.plans") if module.ispkg
    ]
    return {
        name: func
        for package in [*plan_packages, "afterdesk.streaming"]
        for module in _iter_submodules(package)
        for name, func in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if func.__module__ == module.name
        and not name.startswith("_")
        and "spark" in inspect.signature(func).parameters
    }


_JOBS = _discover_jobs()
__all__ = list(_JOBS)


def __getattr__(name: str) -> Callable[..., DataFrame]:
    if name not in _JOBS:
        raise AttributeError(f"there is no job {name!r}")
    return _JOBS[name]
