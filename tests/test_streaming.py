"""The streaming load over an arrival folder: batches, restarts, totals and status."""

from __future__ import annotations

import os

import pytest
from sheetfold.plans import sql_text
from sheetfold.session import new_work_dir
from sheetfold.sinks.tables import ParquetTarget, read_newest
from sheetfold.sources.tables import read_table
from tests.conftest import data_root, duck
from tests.frames import rows_of_duck

FACT_KEY = ["dataset", "file_id", "record_no", "month"]
FACT_VALUES = FACT_KEY + ["year_month", "uf", "product", "unit", "volume"]


class FailingTarget(ParquetTarget):
    """A target that fails when the third batch comes to write its rejects."""

    def append(self, df, table, load_key):
        if table.endswith("_errors") and load_key == "batch-000000000002":
            raise RuntimeError("made-up failure")
        super().append(df, table, load_key)


def folder() -> str:
    return os.path.join(data_root(), "sf0.01")


def write_arrivals(spark, out: str, where=None) -> None:
    """Write listing rows as one Parquet file per file version, as arrivals would land."""
    listing = read_table(spark, folder(), "drop_files")
    if where is not None:
        listing = listing.where(where)
    listing.repartition(4, "file_id").write.mode("append").option("maxRecordsPerFile", 1).parquet(out)


def expected_facts():
    return rows_of_duck(duck(folder()), sql_text("loaded_facts"))[1]


def test_newest_load_is_read_without_the_earlier_ones(spark, monkeypatch):
    target = ParquetTarget(new_work_dir(spark, "test-newest"))
    for rows, key in enumerate(("batch-1", "batch-2", "batch-3"), 1):
        target.append(spark.range(rows), "numbers", key)
    monkeypatch.setattr(ParquetTarget, "read", None)
    newest = [read_newest(spark, target, "numbers", "id bigint", before).count() for before in (None, "batch-3", "batch-1")]
    assert newest == [3, 2, 0]
    assert read_newest(spark, target, "missing", "id bigint").count() == 0
