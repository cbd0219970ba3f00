"""Loading raw workbooks as they arrive, from a table and from a real folder. All workbooks are made up."""

from __future__ import annotations

import os

import pytest

from sheetfold.__main__ import main
from sheetfold.operators.loads import LOADED_FACT_COLUMNS
from sheetfold.plans import workbooks
from sheetfold.plans.load_job import read_facts
from sheetfold.sinks.tables import ParquetTarget
from tests.test_workbook_files import write_workbook

CONTENT = [c for c in LOADED_FACT_COLUMNS if c not in ("id", "created_at")]


def drop(folder, name, volume):
    os.makedirs(folder, exist_ok=True)
    write_workbook(os.path.join(folder, name), derivatives=[(0, 2020, 1, [volume] * 12, 12 * volume)],
                   diesel=[(0, 2020, 0, [volume] * 12, 1.0)])


def volumes(spark, target):
    return sorted(r.volume for r in read_facts(spark, target).where("month = 1").collect())


def test_command_line_loads_a_folder(spark, tmp_path):
    drop(f"{tmp_path}/drop", "vendas de março.xlsx", 3.0)
    assert main(["load_folder", f"{tmp_path}/drop", "--output", f"{tmp_path}/batch"]) == 0
    assert volumes(spark, ParquetTarget(f"{tmp_path}/batch")) == [3.0]
    assert main(["watch_folder", f"{tmp_path}/drop", "--output", f"{tmp_path}/stream", "--taken", f"{tmp_path}/taken",
                 "--work", f"{tmp_path}/work", "--once"]) == 0
    assert volumes(spark, ParquetTarget(f"{tmp_path}/stream")) == [3.0]
    assert os.listdir(f"{tmp_path}/drop") == []
