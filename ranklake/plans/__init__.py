"""Ready-to-run jobs.

Each public function in this package's modules takes a SparkSession and an input folder, and
returns its result as a DataFrame. Jobs that write output also take ``out_dir``, which defaults
to a new folder under ``spark.checkpoint.dir``.

``sql/`` contains DuckDB reference queries that the tests use to verify many of the jobs' results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import datetime
from importlib.resources import files

from pyspark.sql import DataFrame

# Default ``cutoff`` between historical and new data, chosen to suit the sample tables.
CUTOFF = datetime(2025, 1, 6)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return self-contained DuckDB queries that reproduce job results from the input tables, keyed by job name."""
    queries = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in (files(__name__) / "sql").iterdir()
    }
    shared_sql = queries.pop("shared_terms")
    return {
        name: f"{shared_sql}\nSELECT * FROM (\n{query})"
        for name, query in sorted(queries.items())
    }
