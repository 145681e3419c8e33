"""Job discovery by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from fundtally import models, plans, streaming


def _is_job(name: str, function: Callable, module_name: str) -> bool:
    parameters = inspect.signature(function).parameters.values()
    has_job_signature = [
        param.name for param in parameters if param.default is param.empty
    ] == ["spark", "data_dir"]
    return (
        has_job_signature
        and function.__module__ == module_name
        and not name.startswith("_")
    )


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions in the job packages that require only ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name: function
                for name, function in functions
                if _is_job(name, function, module_info.name)
            }
    return jobs
