"""Ready-made jobs: each reads the tables of one folder and returns a lazy result.

A job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the tables as
``<name>.parquet``. Jobs that write (snapshots, quarantines, streams) put
their output under the session's shared checkpoint folder, see
:func:`sitecensus.session.shared_dir`.

Where a job's result can be stated in plain SQL, a file ``sql/<job>.sql``
holds that statement over the same tables (registered as views under their
table names); the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The plain-SQL statement of job ``name``, or None if it has none."""
    f = resources.files("sitecensus.plans").joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def sql_names() -> list[str]:
    d = resources.files("sitecensus.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
