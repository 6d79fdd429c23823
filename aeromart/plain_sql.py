"""Reference implementations of the queries in plain DuckDB SQL over the source tables.

The statements are stored next to the Spark code, in each package's ``sql`` folder. They favor clarity over
performance: they document the expected results, and the tests compare every query with its reference SQL.
"""

from importlib.resources import files


def statement(package: str, name: str) -> str:
    """Return the complete SQL for query ``name`` in ``package``, e.g. ``("reports", "route_summary")``."""
    return with_shared_ctes(_read_sql(package, name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``loaded_flight``, to ``query``."""
    return f"{_read_sql('star', 'shared_relations')}\nSELECT * FROM (\n{query})"


def _read_sql(package: str, name: str) -> str:
    return (files("aeromart") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
