"""DuckDB reference queries for jobs whose entire output can be expressed in SQL."""

from importlib.resources import files


def spec_sql(job: str) -> str:
    """Load the reference query for ``job``. The query reads from views named after the input tables."""
    return (files(__package__) / "sql" / f"{job}.sql").read_text("utf-8")
