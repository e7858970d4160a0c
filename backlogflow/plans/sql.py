"""DuckDB statements stating what a job returns, kept beside the jobs as tests.

Each ``<job>.sql`` file in this folder is a stand-alone query over the backlog
tables registered as views under their table names.  They are written
independently of the Spark code (literal set differences, recursive walks) so
that agreement means something.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    folder = resources.files("backlogflow.plans")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The DuckDB statement for job ``name``."""
    return resources.files("backlogflow.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
