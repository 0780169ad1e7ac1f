"""Reference implementations of each query in plain DuckDB SQL, used as test oracles.

The statements favour readability over performance: they compare all pairs and sort whole tables.
They expect the input tables to be registered as views. A directive such as
``-- uses: merge_reviews`` declares other SQL files in this package that the statement reads as
tables.
"""

from importlib import resources

USES_DIRECTIVE = "-- uses:"


def names() -> set[str]:
    """Return the names of all SQL statements in this package."""
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }


def statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    directives = (
        line.removeprefix(USES_DIRECTIVE)
        for line in sql.splitlines()
        if line.startswith(USES_DIRECTIVE)
    )
    dependencies = " ".join(directives).split()
    return {
        cte_name: cte_sql
        for dep in dependencies
        for cte_name, cte_sql in _load_with_dependencies(dep).items()
    } | {name: sql}
