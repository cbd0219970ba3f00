"""Drop-folder and pivot-cache jobs against independent DuckDB statements over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheetfold.plans import workbooks

CHECKED = [
    "list_drop_folder", "file_versions", "reingest_same_name", "match_requested_files",
    "missing_requested_files", "redelivered_announcements", "select_pivots",
    "pivot_name_mismatches", "empty_caches", "decode_cells", "read_pivot_cache", "ingest_status",
    "fatal_cell_report", "ragged_records", "decode_summary_by_file", "load_workbooks_rejects",
    "reconcile_totals", "reconcile_record_counts", "preview_facts", "latest_release_facts",
    "release_revisions", "workbook_volume_by_state_year", "facts_to_wide_roundtrip",
    "diesel_grade_share", "field_layout_report", "load_status_by_day",
]


def test_reconciliation_laws(spark, data_dir):
    counts = workbooks.reconcile_record_counts(spark, data_dir).collect()
    for row in counts:
        assert row.records == row.valid + row.rejected
        assert row.facts == 12 * row.valid
    assert all(r.balanced for r in workbooks.reconcile_totals(spark, data_dir).collect())
    assert all(r.matches for r in workbooks.facts_to_wide_roundtrip(spark, data_dir).collect())


def test_ledger_update_leaves_only_failed_versions(spark, data_dir):
    from sheetfold.operators.files import versions_to_load
    from sheetfold.sources.tables import read_table

    new_rows = workbooks.update_load_ledger(spark, data_dir)
    old = read_table(spark, data_dir, "load_ledger")
    ids = [r.load_id for r in new_rows.collect()]
    assert len(ids) == len(set(ids))
    assert not set(ids) & {r.load_id for r in old.collect()}
    ledger = old.unionByName(new_rows)
    left = versions_to_load(read_table(spark, data_dir, "drop_files"), ledger)
    failed = new_rows.where(F.col("outcome") == "failed").select("path", "modification_time", "length")
    assert sorted(map(tuple, left.select("path", "modification_time", "length").collect())) == \
        sorted(map(tuple, failed.collect()))


def test_reject_detail_is_opt_in(spark):
    import os

    from sheetfold.plans.load_job import load_tables, parquet_target
    from sheetfold.sources.tables import CacheTables

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    target = parquet_target(spark, "test-reject-detail")
    load_tables(spark, CacheTables.read(spark, folder), target, reject_detail=True)
    written = spark.read.parquet(target.table_path("report_combustiveis_derivados_errors"))
    assert {"path", "month_sum", "reason"} <= set(written.columns)
    rows = written.collect()
    assert rows and all(r.path and r.path.startswith("/data/drop/") for r in rows)
    assert {r.reason for r in rows} <= {"missing_total", "rounding", "mismatch"}
    assert all((r.reason == "missing_total") == (r.total is None or r.total != r.total) for r in rows)


def test_newest_release_merges_into_stored_figures(spark):
    import os

    from pyspark.sql import functions as F

    from sheetfold.plans.load_job import parquet_target
    from tests.conftest import data_root

    folder, target = os.path.join(data_root(), "sf0.01"), parquet_target(spark, "test-release")
    fresh = workbooks.latest_release_facts(spark, folder).collect()
    # A made-up older key that no workbook reports, and an outdated figure for one that they do.
    old = spark.createDataFrame([tuple(fresh[0][:5]) + (-1.0, 0), ("diesel", "NOWHERE", "x", "m3", None, 9.0, 0)],
                                "dataset string, uf string, product string, unit string, year_month date, volume double, file_id bigint")
    target.append(old.withColumn("modification_time", F.lit("2000-01-01").cast("timestamp")), workbooks.RELEASE_TABLE, "merge-000000000001")
    first = workbooks.latest_release_facts(spark, folder, target).collect()
    again = workbooks.latest_release_facts(spark, folder, target).collect()
    assert len(first) == len(fresh) + 1 and set(map(tuple, fresh)) < set(map(tuple, first))
    assert set(map(tuple, again)) == set(map(tuple, first))


def test_reports_over_one_load_agree(spark, data_dir):
    """The reject trend, the SQL report and the batch load count the same facts and rejects."""
    facts, rejects = workbooks.load_workbooks(spark, data_dir), workbooks.load_workbooks_rejects(spark, data_dir)
    trend = workbooks.reject_trend_by_arrival_month(spark, data_dir).collect()
    assert sum(r.rejected for r in trend) == rejects.count()
    assert 12 * sum(r.records - r.rejected for r in trend) == facts.count()
    assert all(r.rejected == r.missing_total + r.rounding + r.mismatch for r in trend)
    products = workbooks.sql_over_loaded_tables(spark, data_dir).collect()
    assert sum(r.facts for r in products) == facts.count() and sum(r.rejects for r in products) == rejects.count()
    diesel = workbooks.reconcile_diesel_datasets(spark, data_dir)
    dated = facts.where("year_month IS NOT NULL AND dataset = 'diesel'").agg(F.sum("volume")).first()[0]
    assert diesel.agg(F.sum("diesel_volume")).first()[0] == pytest.approx(dated)
    one = workbooks.sql_over_loaded_tables(spark, data_dir, "SELECT count(*) AS n FROM report_oleo_diesel")
    assert one.first().n == facts.where("dataset = 'diesel'").count()
