"""Reference SQL for the reports, in DuckDB's dialect.

Each ``<report>.sql`` file states what the report of the same name returns,
as one query over the raw tables registered as views under their own names.
The SQL is written directly from each report's definition rather than from
the Spark code, so running both and comparing the results checks the Spark
plan against an independent formulation.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
