"""Delivery tracing, the history of figures and official states, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from sheetfold.operators import files, loads
from sheetfold.plans import workbooks
from sheetfold.sinks.tables import ParquetTarget
from sheetfold.sources.tables import SCHEMAS, read_table
from tests.conftest import data_root


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour)


def test_deliveries_follow_the_newest_version_of_their_stem(spark):
    folder = files.DEFAULT_DROP_FOLDER.rstrip("/")
    magic = read_table(spark, os.path.join(data_root(), "sf0.001"), "drop_files").join(
        workbooks.list_drop_folder(spark, os.path.join(data_root(), "sf0.001")).where("format = 'xlsx'"),
        "file_id", "left_semi").first()["magic"]
    versions = [(1, "a", 1), (2, "a", 5), (3, "a", 5), (4, "b", 2), (5, "c", 2), (6, "d", 2)]
    columns = SCHEMAS["drop_files"].names
    drop_files = spark.createDataFrame([tuple({
        "file_id": i, "path": f"{folder}/{stem}.xlsx", "modification_time": at(hour), "length": 10,
        "magic": magic}[c] for c in columns) for i, stem, hour in versions], SCHEMAS["drop_files"])
    announcements = spark.createDataFrame(
        [("a", at(0), 1), ("a", at(3), 1), ("a", at(4), 2), ("a", at(5), 1), ("b", at(3), 1), ("x", at(3), 1)],
        SCHEMAS["announcements"])
    ledger = spark.createDataFrame(
        [(1, f"{folder}/b.xlsx", at(2), 10, at(8), "loaded"), (2, f"{folder}/b.xlsx", at(2), 10, at(7), "failed"),
         (3, f"{folder}/c.xlsx", at(2), 10, at(7), "failed"), (4, f"{folder}/d.xlsx", at(2), 11, at(7), "loaded")],
        SCHEMAS["load_ledger"])
    for calls in (announcements, announcements.unionAll(announcements)):
        found = {r["file_id"]: (r["first_announced_at"], r["loaded_at"], r["progress"])
                 for r in files.trace_deliveries(drop_files, calls, ledger).collect()}
        assert found == {
            1: (at(3), None, "announced"), 2: (None, None, "stranded"), 3: (at(5), None, "announced"),
            4: (at(3), at(8), "loaded"), 5: (None, None, "failed"), 6: (None, None, "stranded")}


def test_each_figure_holds_until_the_next_version(spark):
    month = dt.date(2020, 1, 1)
    facts = spark.createDataFrame(
        [("diesel", None, "p", "m3", month, i, v) for i, v in [(1, 1.0), (1, 2.0), (2, 5.0), (3, 6.0), (4, 6.0)]]
        + [("diesel", None, "p", "m3", None, 1, 9.0)],
        "dataset string, uf string, product string, unit string, year_month date, file_id long, volume double")
    drop_files = spark.createDataFrame([(1, at(1)), (2, at(2)), (3, at(2)), (4, at(3))],
                                       "file_id long, modification_time timestamp")
    found = loads.fact_history(facts, drop_files).select("file_id", "volume", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, found)) == [
        (1, 3.0, at(1), at(2)), (3, 6.0, at(2), at(3)), (4, 6.0, at(3), None)]


def test_history_deals_figures_out_twice(spark, capsys):
    # Once to add them up per workbook version, once to put the versions of a key in order.
    facts = spark.range(100).repartition(4).select(
        F.lit("diesel").alias("dataset"), *[F.col("id").cast("string").alias(c) for c in ("uf", "product", "unit")],
        F.expr("date_add(DATE'2020-01-01', int(id))").alias("year_month"), F.col("id").alias("file_id"),
        F.col("id").cast("double").alias("volume"))
    drop_files = spark.range(100).select(F.col("id").alias("file_id"), F.lit(at(1)).alias("modification_time"))
    capsys.readouterr()
    loads.fact_history(facts, drop_files).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_every_fact_is_under_a_state_or_in_quarantine(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.01")
    target = ParquetTarget(str(tmp_path))
    named = workbooks.load_official_state_facts(spark, folder, target).cache()
    unknown = spark.read.parquet(f"{tmp_path}/{workbooks.QUARANTINE_TABLE}")
    facts = workbooks.load_workbooks(spark, folder)
    assert named.count() > 0
    assert named.count() + unknown.count() == facts.count()
    assert named.where("state IS NULL OR uf IS NULL").count() == 0


def test_spellings_share_their_official_state(spark):
    facts = spark.createDataFrame([("Ceará ",), ("CEARA",), ("Nowhere",), (None,)], "uf string")
    states = spark.createDataFrame([(7, "CEARÁ", "N"), (3, "Ceara", "NE")], SCHEMAS["official_states"])
    found = {r["uf"]: r["state_id"] for r in loads.with_official_state(facts, states).collect()}
    assert found == {"Ceará ": 3, "CEARA": 3, "Nowhere": None, None: None}


def test_files_in_a_table_load_like_files_in_a_folder(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    folder = tmp_path / "drop"
    folder.mkdir()
    for stored in read_table(spark, data_dir, "workbook_files").collect():
        extension = stored["path"].rsplit(".", 1)[1]
        (folder / f"{stored['file_id']}.{extension}").write_bytes(stored["content"])
    values = ["dataset", "record_no", "month", "year_month", "uf", "product", "unit", "volume"]
    from_table = workbooks.load_workbook_files(spark, data_dir).select(*values)
    from_folder = workbooks.load_folder(spark, str(folder), ParquetTarget(str(tmp_path / "tables"))).select(*values)
    assert from_table.count() > 0
    assert sorted(map(repr, from_table.collect())) == sorted(map(repr, from_folder.collect()))
