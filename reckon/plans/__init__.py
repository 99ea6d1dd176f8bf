"""End-to-end jobs over a table folder, and the SQL that states what they return."""

from importlib import resources


def result_sql(name: str) -> str:
    """SQL (DuckDB dialect, tables as views under their own names) stating a query's result."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir() if p.name.endswith(".sql"))
