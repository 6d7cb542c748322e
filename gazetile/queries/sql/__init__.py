"""DuckDB SQL reference implementations of some built-in queries, written against the input tables."""

from importlib.resources import files

_SHARED_CTES = ("place_boxes", "covering_places")


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text()


def load_sql_query(name: str) -> str:
    """Load the query in `<name>.sql` and prepend the shared CTEs."""
    ctes = ", ".join(
        f"{cte_name} AS (\n{_read_sql_file(cte_name)})" for cte_name in _SHARED_CTES
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql_file(name)})"
