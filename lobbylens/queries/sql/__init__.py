"""DuckDB SQL reference implementations of the queries, used to cross-check results in tests.

The statements favour clarity over speed, using whole-feed windows, all-pairs joins and recursion.
They expect the four input tables as views and may use the CTEs in ``common/steps.sql``.
"""

from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    file_names = [file.name for file in _SQL_DIR.iterdir()]
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def with_common_ctes(query: str) -> str:
    """Wrap ``query`` in a statement that defines the shared CTEs."""
    ctes = _SQL_DIR.joinpath("common", "steps.sql").read_text(encoding="utf-8")
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"


def load_statement(name: str) -> str:
    """Load the SQL statement for the named query, including the shared CTEs."""
    return with_common_ctes(
        _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
