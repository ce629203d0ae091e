"""Plain SQL statements of what some queries compute, for cross-checking.

Each `.sql` file beside an operator module states one query's result over
the input tables (registered as views under their table names) in portable
SQL.  Tests run them on an independent engine and compare with the Spark
result.
"""

from __future__ import annotations

from importlib import resources


def sql_for(name: str) -> str:
    """The SQL text for `name`, from the first operator folder that has it."""
    for package in ("quarterline.operators.sql",):
        f = resources.files(package).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    raise KeyError(name)


def available() -> list[str]:
    """Names of all queries that have a SQL statement."""
    root = resources.files("quarterline.operators.sql")
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))
