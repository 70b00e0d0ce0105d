"""End-to-end jobs. Each public job takes ``(spark, tables_dir, ...)`` and returns a DataFrame.

Next to the job modules, ``<query>.sql`` files state in plain SQL what a job returns
where that is fully determined (no arbitrary tie choices); they read the tables as views
named after them and serve as reference results in tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
