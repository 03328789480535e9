"""Registry of queries by name. Each query takes a session and an input directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stallwise.churn import queries as churn
from stallwise.cleaning import queries as cleaning
from stallwise.forecast import queries as forecast
from stallwise.plans import queries as plans
from stallwise.quality import queries as quality
from stallwise.reports import queries as reports

Query = Callable[..., DataFrame]


def get_public_functions(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES: dict[str, Query] = {
    name: query
    for module in (cleaning, quality, reports, churn, forecast, plans)
    for name, query in get_public_functions(module).items()
}
