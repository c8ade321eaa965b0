"""Reference DuckDB SQL that defines the exact result of each query over the input tables.

The statements are written for clarity rather than speed, and the tests validate the queries against them.
`$name` in a statement is a placeholder for the subquery in `shared/<name>.sql`. Dates and limits match the
queries' defaults.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL statement with its shared subqueries expanded."""
    return expand_subqueries(
        _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(sql: str) -> str:
    """Replace each `$name` placeholder with its shared subquery."""
    return re.sub(
        r"\$([a-z_]+)", lambda match: load_statement(f"shared/{match[1]}"), sql
    )
