"""Query registry: the public functions of the subpackages' ``queries`` modules, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from duebook.ledger import queries as ledger
from duebook.models import queries as models
from duebook.monitoring import queries as monitoring
from duebook.plans import queries as plans
from duebook.rating import queries as rating


def collect_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = collect_queries(rating, plans, ledger, monitoring, models)
