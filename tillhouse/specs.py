"""Reference SQL specs that define each job's expected output, in the DuckDB dialect.

Each package stores its specs in its ``sql`` folder, one file per job. They are written for clarity, not
for scale, and the tests compare every job's output with its spec.
"""

from importlib.resources import files


def with_shared_ctes(query: str) -> str:
    """Make ``query`` runnable by prepending the CTEs shared by all specs."""
    return f"{(files(__package__) / 'shared_terms.sql').read_text('utf-8')}SELECT * FROM (\n{query})"


def list_jobs_with_specs(package: str) -> list[str]:
    """List the jobs in ``package`` that have a SQL spec."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in (files(__package__) / package / "sql").iterdir()
    )


def load_spec_sql(package: str, job: str) -> str:
    """Load the SQL spec for ``job`` in ``package``. It expects views named after the shop's tables."""
    return with_shared_ctes(
        (files(__package__) / package / "sql" / f"{job}.sql").read_text("utf-8")
    )
