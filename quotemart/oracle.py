"""Reference SQL of the jobs, for DuckDB over the input tables.

Each plan module keeps, beside its code, top-level constants ``<JOB>_SQL``
stating in plain SQL what the job of that name returns, over views named
after the input tables. The test suite runs them in DuckDB and compares the
results with the Spark jobs.
"""

from __future__ import annotations

from quotemart.plans import analytics, archive, checks, landing, monitoring, pulls, reports, risk, staging, star

_MODULES = (staging, star, analytics, landing, archive, monitoring, checks, reports, risk, pulls)


def load_oracle_sql() -> dict[str, str]:
    """Job name to reference SQL, from every ``<JOB>_SQL`` constant of the plans."""
    found = {}
    for module in _MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                found[attr[: -len("_SQL")].lower()] = value
    return found


ORACLE_SQL = load_oracle_sql()
