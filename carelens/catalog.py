"""Job discovery. A job is a function that takes `(spark, data_dir)` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from carelens import models, plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all jobs by name, in module order. Jobs may take extra optional arguments."""
    jobs_by_name = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs_by_name |= {
                name: member for name, member in vars(module).items() if _is_job(member)
            }
    return jobs_by_name


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    params = inspect.signature(member).parameters.values()
    return [param.name for param in params if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
