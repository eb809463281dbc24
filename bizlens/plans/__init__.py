"""Jobs, one module per business domain.

Every job has the signature ``job(spark, data_dir, **parameters) -> DataFrame``:
it reads the raw tables it needs from ``data_dir`` (one Parquet table per
name), and returns a lazy DataFrame whose columns are documented on the job.
Beside each job lives a ``<job>.sql`` file: the same result written as plain
SQL over the raw tables (DuckDB dialect), used by the tests as an independent
statement of what the job computes.
"""

from __future__ import annotations

from importlib import resources


def job_sql(package: str, job: str) -> str:
    """The SQL statement of ``job``, stored as ``<job>.sql`` beside the jobs of ``package``."""
    return resources.files(package).joinpath(f"{job}.sql").read_text()
