"""SQL statements of what the ready-made jobs return, for testing them.

Each ``<job>.sql`` file beside a job's module states the job's result in
plain SQL (DuckDB dialect) over the raw tables registered as views under
their file names.  Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("catseek.plans", "catseek.sources", "catseek.streaming")


def reference_queries() -> dict[str, str]:
    """Map of job name to the SQL text stating its result."""
    out: dict[str, str] = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
