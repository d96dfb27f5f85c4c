"""DuckDB SQL reference implementations of the exact corpus queries, used by the tests to verify results."""

from __future__ import annotations

from importlib.resources import files


def get_definition_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
