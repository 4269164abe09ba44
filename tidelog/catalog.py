"""Job discovery and the reference SQL queries that define each job's expected output."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from pkgutil import iter_modules
from typing import NamedTuple

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("tidelog.plans", "tidelog.streaming", "tidelog.models")


def discover_jobs() -> dict[str, Job]:
    """Find the functions in the job packages whose first parameters are `spark` and `input_dir`."""
    modules = [
        import_module(module_info.name)
        for package in _PACKAGES
        for module_info in iter_modules(import_module(package).__path__, f"{package}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


class ReferenceQuery(NamedTuple):
    """A DuckDB query over the input tables, and the output columns that SQL can't express."""

    sql: str
    leaves_out: list[str]


def with_shared_definitions(sql: str) -> str:
    """Prepend the shared definitions in `terms.sql` to a DuckDB query."""
    definitions = resources.files("tidelog.plans").joinpath("sql/terms.sql").read_text()
    return f"{definitions}SELECT * FROM (\n{sql})"


def load_reference_queries() -> dict[str, ReferenceQuery]:
    """Load the available reference queries from the job packages' `sql/` directories.

    Each query defines a job's expected output with default parameters, which the tests verify.
    """
    queries = {}
    for package in ("tidelog.plans", "tidelog.streaming"):
        for file in resources.files(package).joinpath("sql").iterdir():
            sql = file.read_text()
            omitted = re.match(r"-- Leaves out: (.+)", sql)
            columns = omitted[1].split(", ") if omitted else []
            queries[file.name.removesuffix(".sql")] = ReferenceQuery(
                with_shared_definitions(sql), columns
            )
    del queries["terms"]
    return queries
