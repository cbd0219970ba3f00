"""Decoding hand-made cache cells: items, inline values, missing items and bad indexes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sheetfold.operators.decode import assemble_records, decode_cache_cells, decode_caches
from sheetfold.sources.tables import SCHEMAS, CacheTables


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_cells_decode_per_cell(spark):
    # Two small caches made up for the test, with a missing item, a bad index and inline text.
    fields = frame(spark, "cache_fields", [
        (1, 1, 0, "COMBUSTÍVEL", True, 2), (1, 1, 1, "ANO", True, 0), (1, 1, 2, "Jan", True, 0),
        (2, 1, 0, "COMBUSTÍVEL", True, 2), (2, 1, 1, "ANO", True, 0), (2, 1, 2, "Jan", True, 0),
    ])
    items = frame(spark, "cache_items", [
        (1, 1, 0, 0, "s", "GLP"), (1, 1, 0, 1, "m", None),
        (2, 1, 0, 0, "s", "GASOLINA C"), (2, 1, 0, 1, "s", "GLP"),
    ])
    cells = frame(spark, "cache_cells", [
        (1, 1, 0, 0, "x", "0"), (1, 1, 0, 1, "n", "2020"), (1, 1, 0, 2, "n", "1.5"),
        (1, 1, 1, 0, "x", "1"), (1, 1, 1, 1, "m", None), (1, 1, 1, 2, "s", "n/d"),
        (1, 1, 2, 0, "x", "7"), (1, 1, 2, 1, "n", "2021"),
        (1, 1, 3, 0, "s", " glp "), (1, 1, 3, 1, "n", "2022"), (1, 1, 3, 2, "e", "#N/A"),
        (2, 1, 0, 0, "x", "1"), (2, 1, 0, 1, "n", "2019"), (2, 1, 0, 2, "n", "3"),
    ])
    decoded = decode_cache_cells(cells, fields, items)
    got = {(r.file_id, r.record_no, r.field_pos): (r.value, r.decode) for r in decoded.collect()}
    assert got[(1, 0, 0)] == ("GLP", "item")
    assert got[(1, 1, 0)] == (None, "missing_item")
    assert got[(1, 2, 0)] == (None, "bad_index")
    assert got[(1, 3, 0)] == (" glp ", "inline")
    assert got[(1, 1, 1)] == (None, "missing")
    assert got[(2, 0, 0)] == ("GLP", "item")

    records = {(r.file_id, r.record_no): r for r in assemble_records(decoded).collect()}
    assert records[(1, 0)].product == "GLP" and records[(1, 0)].year == 2020.0
    assert records[(1, 0)].Jan == 1.5 and records[(1, 0)].uf is None
    assert records[(1, 1)].bad_number_cells == 1
    assert records[(1, 2)].bad_index_cells == 1 and records[(1, 2)].cells == 2
    assert records[(1, 3)].bad_number_cells == 1
    assert records[(2, 0)].product == "GLP" and records[(2, 0)].Jan == 3.0


@pytest.fixture
def small_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_records_of_one_workbook_are_assembled_by_several_tasks(small_partitions):
    # One made-up cache whose cells a join has dealt to a single partition.
    cells = small_partitions.range(400).select(
        F.expr("id div 1000 + 1").alias("file_id"), F.expr("int(id div 1000)").alias("cache_id"), F.expr("id div 2").alias("record_no"),
        F.when(F.col("id") % 2 == 0, "ANO").otherwise("Jan").alias("field_name"), F.lit("n").alias("tag"),
        F.col("id").cast("string").alias("value"), F.lit("inline").alias("decode"))
    records = assemble_records(cells.repartition(8, "file_id", "cache_id"))
    rows = records.select("record_no", "year", "Jan", F.spark_partition_id().alias("task")).collect()
    assert {(r.record_no, r.year, r.Jan) for r in rows} == {(i, 2.0 * i, 2.0 * i + 1) for i in range(200)}
    assert len({r.task for r in rows}) > 4


@pytest.fixture
def large_tables(small_partitions):
    """A session in which every table counts as too large to be sent to all tasks unasked."""
    before = small_partitions.conf.get("spark.sql.autoBroadcastJoinThreshold")
    small_partitions.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield small_partitions
    small_partitions.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_cells_are_not_dealt_out_by_workbook(large_tables, capsys):
    # One made-up workbook that holds all cells.
    spark = large_tables
    tables = CacheTables(
        frame(spark, "drop_files", [(1, "/data/drop/a.xlsx", dt.datetime(2024, 1, 1), 9, bytearray(b"PK\x03\x04"))]),
        frame(spark, "pivot_defs", [(1, "Plan1", "Tabela dinâmica1", 1)]),
        frame(spark, "cache_fields", [(1, 1, 0, "ANO", True, 0)]), frame(spark, "cache_items", []),
        spark.range(300).select(*[F.expr(value).cast(field.dataType).alias(field.name) for field, value in zip(
            SCHEMAS["cache_cells"], ("id div 200 + 1", "id div 999 + 1", "id", "0", "'n'", "id"))]))
    decoded = decode_caches(tables)
    assert {(r.file_id, r.record_no, r.year) for r in decoded.records.collect()} == {(1, i, float(i)) for i in range(200)}
    capsys.readouterr()
    decoded.cells.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line and "cache_id" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
