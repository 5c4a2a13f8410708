"""Discover jobs that can be run by name. Functions in ``queries`` modules need no registration."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from signyard import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions of all ``queries`` modules."""
    packages = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, "signyard.plans.")
    ]
    jobs = {}
    for package in [*packages, "signyard.streaming"]:
        jobs |= inspect.getmembers(
            importlib.import_module(f"{package}.queries"), _is_job
        )
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
