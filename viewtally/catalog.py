"""Registry of the library's queries and analyses, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from viewtally.analytics import (
    anomalies,
    correlation,
    sketches,
    titles,
    top_lists,
    traffic,
    variants,
)
from viewtally.analytics import queries as analytics
from viewtally.jobs import queries as jobs
from viewtally.models import (
    blacklist_scores,
    forecasts,
    imputation,
    popularity,
    rhythms,
    robots,
)
from viewtally.models import queries as models
from viewtally.operators import queries as operators
from viewtally.plans import queries as plans


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions keyed by name, excluding imported ones."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = get_public_functions(operators, plans, jobs, analytics, models)
"""Functions that take a SparkSession and a snapshot folder."""

ANALYSES = {
    **get_public_functions(
        top_lists, traffic, anomalies, titles, variants, correlation, sketches
    ),
    **get_public_functions(
        forecasts, imputation, popularity, rhythms, blacklist_scores, robots
    ),
}
"""Functions that take the ``fact`` DataFrame and, where needed, ``ledger`` and ``blacklist``."""
