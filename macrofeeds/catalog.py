"""Registry of all jobs, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from macrofeeds import models, plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the jobs listed in `JOBS` by the modules under `plans`, `streaming` and `models`."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def get_job_summary(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB query for each job that has a `.sql` file next to its code."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
