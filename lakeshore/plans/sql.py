"""Plain SQL kept beside the jobs.

Some jobs have a plain-SQL statement of their result, written for DuckDB over
the raw tables registered as views under their table names.  They document
what a job computes and let tests check the Spark plan against an independent
engine.  Each statement is a ``.sql`` file in the job's package.
"""

from __future__ import annotations

from importlib import resources


def plain_sql(package: str, name: str) -> str:
    """The text of ``<name>.sql`` in ``package`` (e.g. ``lakeshore.plans.flights``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
