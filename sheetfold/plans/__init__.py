"""Runnable jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

Some modules keep beside them a ``.sql`` file of the same name holding a DuckDB statement of
what a report returns over the raw tables; the tests run it as an independent check.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The DuckDB statement ``<name>.sql`` kept in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
