"""The named jobs.  Each module groups the jobs of one business area.

Several jobs carry a reference query in standard SQL beside their code
(``<job>.sql`` in this folder).  It states the same result over the same
tables and is used by the tests to check the Spark plan.
"""

from __future__ import annotations

from importlib import resources


# Packages whose folders hold reference SQL files beside the job code.
SQL_PACKAGES = ("tideline.plans", "tideline.streaming")


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    for package in SQL_PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Jobs that have a reference SQL file."""
    return sorted(p.name[:-4] for package in SQL_PACKAGES for p in resources.files(package).iterdir()
                  if p.name.endswith(".sql"))
