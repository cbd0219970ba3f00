-- DuckDB statement of the duplicate_wide_records report over the raw tables, used as an independent check.
SELECT product, report_year, state, unit, month_01, month_02, month_03, month_04, month_05, month_06, month_07, month_08, month_09, month_10, month_11, month_12, total, created_at, count(*) AS copies
FROM wide_reports GROUP BY product, report_year, state, unit, month_01, month_02, month_03, month_04, month_05, month_06, month_07, month_08, month_09, month_10, month_11, month_12, total, created_at HAVING count(*) > 1
