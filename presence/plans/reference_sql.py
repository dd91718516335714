"""Plain SQL statements of what some jobs compute, for checking them.

Each ``<job>.sql`` file beside a job's module states the job's result over the
input tables registered as views under their own names.  They are written
for DuckDB, as an independent second implementation used by the tests.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("presence.plans", "presence.streaming")


def _files() -> dict[str, object]:
    found = {}
    for package in PACKAGES:
        for p in resources.files(package).iterdir():
            if p.name.endswith(".sql"):
                found[p.name[:-4]] = p
    return found


def available() -> list[str]:
    """Names of jobs that have a reference statement."""
    return sorted(_files())


def statement(name: str) -> str:
    return _files()[name].read_text()
