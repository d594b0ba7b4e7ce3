"""Reference SQL for the jobs whose result plain SQL can state, one ``<job>.sql`` file each.

The SQL reads the job's input tables as views named after them (``corpus_lines``, ``web_links``,
...) and is written for DuckDB; the tests run it and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out


def reference_sql(name: str) -> str:
    """The reference SQL of one job, from ``<name>.sql`` beside this module."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
