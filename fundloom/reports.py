"""The ready-made reports by name. Each is a function of a session and the folder of the books."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

REPORT_DOMAINS = ("funds", "ledger", "instruments", "feeds", "monitoring", "streaming")


def get_domain_reports(area: str) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of an area's `queries` and `views` modules."""
    names = [f"fundloom.{area}.{kind}" for kind in ("queries", "views")]
    modules = [import_module(name) for name in names if find_spec(name)]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_reports() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: report
        for area in REPORT_DOMAINS
        for name, report in get_domain_reports(area).items()
    }
