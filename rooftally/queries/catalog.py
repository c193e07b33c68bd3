"""Discovery of named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from rooftally.queries import (
    approximate,
    history,
    ingest,
    market,
    models,
    outliers,
    participants,
    quality,
    segments,
    spatial,
    stages,
    streams,
)

_QUERY_MODULES = (
    *(stages, ingest, history, quality, outliers, segments),
    *(spatial, market, participants, streams, approximate, models),
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def names_with_sql() -> list[str]:
    """Return the names of queries that have a reference SQL file."""
    return [
        name
        for name in named_queries()
        if files(__package__).joinpath(f"sql/{name}.sql").is_file()
    ]


def equivalent_sql(name: str) -> str:
    """Return a DuckDB statement that computes the query's result by brute force over views of the landed tables."""
    shared_sql, query_sql = (
        files(__package__).joinpath(f"sql/{stem}.sql").read_text()
        for stem in ("shared_views", name)
    )
    return f"{shared_sql}\nSELECT * FROM (\n{query_sql})"
