"""Reference DuckDB SQL for some of the queries. The tests compare each query's output against its reference."""

from importlib.resources import files


def statement(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
