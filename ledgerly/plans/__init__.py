"""Ready-made jobs per business area.

Each job is a pure function from DataFrames to a DataFrame, plus a
``*_job(spark, tables_dir, ...)`` wrapper that reads the tables it needs with
their declared schemas.  Where a job's answer can be stated in SQL, the SQL
sits beside the job as a ``.sql`` file of the same name; it is written for
DuckDB over the same tables and serves as an independent check.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """The text of ``<package>/<name>.sql``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names(package: str) -> list[str]:
    """Names of all ``.sql`` files of a package."""
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
