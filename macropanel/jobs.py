"""Job discovery."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from macropanel import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions taking ``(spark, input_dir)``, except ``read_*``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                is_local_function = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if is_local_function and _is_job(name, member):
                    jobs[name] = member
    return dict(sorted(jobs.items()))


def _is_job(name: str, function: Job) -> bool:
    first_parameters = list(inspect.signature(function).parameters)[:2]
    return first_parameters == ["spark", "input_dir"] and not name.startswith(
        ("_", "read_")
    )
