"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from filingscope import learning, plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the functions in the job packages whose first parameters are ``spark, data_dir``."""
    jobs = {}
    for package in (plans, learning, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))
