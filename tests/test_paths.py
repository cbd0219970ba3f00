"""File-name columns of the drop-folder listing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheetfold.functions import paths


@pytest.mark.parametrize("path, name, stem, ext, parent", [
    ("/data/drop/a.xlsx", "a.xlsx", "a", "xlsx", "/data/drop/"),
    ("/data/drop/B.XLSX", "B.XLSX", "B", "xlsx", "/data/drop/"),
    ("/data/drop/a.xlsx.b.xlsx", "a.xlsx.b.xlsx", "a.xlsx.b", "xlsx", "/data/drop/"),
    ("/data/drop/input/c.xls", "c.xls", "c", "xls", "/data/drop/input/"),
    ("/data/drop/relatório (1) final.xlsx", "relatório (1) final.xlsx", "relatório (1) final", "xlsx", "/data/drop/"),
    ("/data/drop/notes", "notes", "", "", "/data/drop/"),
])
def test_name_parts(spark, path, name, stem, ext, parent):
    df = spark.createDataFrame([(path,)], "path string")
    n = paths.file_name(F.col("path"))
    row = df.select(n.alias("n"), paths.stem(n).alias("s"), paths.extension(n).alias("e"),
                    paths.parent_folder(F.col("path")).alias("p")).first()
    assert (row.n, row.s, row.e, row.p) == (name, stem, ext, parent)


@pytest.mark.parametrize("magic, fmt", [
    (bytes.fromhex("504B030414000600"), "xlsx"),
    (bytes.fromhex("D0CF11E0A1B11AE1"), "legacy"),
    (b"hello", "unknown"),
    (b"", "unknown"),
])
def test_detected_format(spark, magic, fmt):
    df = spark.createDataFrame([(bytearray(magic),)], "magic binary")
    assert df.select(paths.detected_format(F.col("magic"))).first()[0] == fmt


def test_path_round_trip(spark):
    df = spark.createDataFrame([("/data/drop/a.xlsx.b.xlsx",)], "path string")
    name = paths.file_name(F.col("path"))
    rebuilt = paths.file_path(paths.parent_folder(F.col("path")), paths.stem(name),
                              paths.extension(name))
    assert df.select(rebuilt).first()[0] == "/data/drop/a.xlsx.b.xlsx"
