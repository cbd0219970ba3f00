"""The SQL form of the transform gives the same rows as the DataFrame form."""

from __future__ import annotations

from sheetfold.operators import wide, wide_sql
from sheetfold.sources.tables import read_table
from tests.frames import assert_same_rows, rows_of_spark


def test_sql_and_dataframe_transforms_agree(spark, data_dir):
    records = wide.from_wide_reports(read_table(spark, data_dir, "wide_reports"))
    columns = ["year_month", "uf", "product", "unit", "volume"]
    by_frame = wide.valid_facts(wide.check_records(records)).select(*columns)
    by_sql = wide_sql.valid_facts_sql(spark, records)
    assert by_sql.columns == columns
    assert_same_rows(rows_of_spark(by_sql), rows_of_spark(by_frame), "facts")
    rejects = wide_sql.rejects_sql(spark, records)
    assert rejects.columns == list(wide.REJECT_COLUMNS)
    assert_same_rows(rows_of_spark(rejects), rows_of_spark(wide.monthly_rejects(records)), "rejects")
