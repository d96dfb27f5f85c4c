"""Reference implementations of the jobs in DuckDB SQL, which tests run on the input tables to verify job output.

Each ``sql`` directory is located next to the jobs it describes. A file can declare dependencies on its first
line as ``-- uses: a, b``; these are included as common table expressions (CTEs). An entry ``a=b`` substitutes
``b`` for ``a`` throughout, so the same report can be defined over a different store or range.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = (
        files("keyturn") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for d in sql_dirs
        for file in d.iterdir()
    }


def _get_dependencies(name: str) -> list[str]:
    first_line = _load_sql_files()[name].partition("\n")[0]
    return (
        first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )


def list_definition_names() -> set[str]:
    return set(_load_sql_files())


def get_definition_sql(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies included as CTEs."""
    overrides = dict(
        entry.split("=") for entry in _get_dependencies(name) if "=" in entry
    )
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        source = overrides.get(cte_name, cte_name)
        for dependency in _get_dependencies(source):
            if "=" not in dependency and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[source]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
