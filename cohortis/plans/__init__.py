"""Named jobs: each reads the tables under a root folder and returns a DataFrame.

A job function takes ``(spark, root)`` plus keyword parameters with defaults,
so it can be scheduled as-is or called with explicit parameters.  Reference
SQL for a job, where its result can be stated in SQL, sits beside it as a
``.sql`` file and serves as an independent test of the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL stored beside the jobs as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
