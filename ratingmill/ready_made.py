"""Registry of built-in queries: functions that run one job given a session and a data directory.

A query that can be expressed in SQL has a reference statement of the same name in the adjacent
`sql` directory. These target DuckDB and are not tuned for scale. The tests compare the two results.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from ratingmill.models import queries as model_queries
from ratingmill.plans import queries as plan_queries
from ratingmill.reports import queries as report_queries

Query = Callable[..., DataFrame]

# All public functions defined in the three query modules, keyed by name.
QUERIES: dict[str, Query] = {
    name: function
    for module in (plan_queries, report_queries, model_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def plain_sql(query: Query) -> str | None:
    """Return the reference SQL for a query with its default arguments, or None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
