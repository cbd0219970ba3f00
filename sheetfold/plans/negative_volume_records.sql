-- DuckDB statement of the negative_volume_records report over the raw tables, used as an independent check.
SELECT product, report_year AS year, state AS uf, 1 AS month, month_01 AS volume FROM wide_reports WHERE month_01 < 0
UNION ALL
SELECT product, report_year AS year, state AS uf, 2 AS month, month_02 AS volume FROM wide_reports WHERE month_02 < 0
UNION ALL
SELECT product, report_year AS year, state AS uf, 3 AS month, month_03 AS volume FROM wide_reports WHERE month_03 < 0
UNION ALL
SELECT product, report_year AS year, state AS uf, 4 AS month, month_04 AS volume FROM wide_reports WHERE month_04 < 0
UNION ALL
SELECT product, report_year AS year, state AS uf, 5 AS month, month_05 AS volume FROM wide_reports WHERE month_05 < 0
UNION ALL
SELECT product, report_year AS year, state AS uf, 6 AS month, month_06 AS volume FROM wide_reports WHERE month_06 < 0
UNION ALL
SELECT product, report_year AS year, state AS uf, 7 AS month, month_07 AS volume FROM wide_reports WHERE month_07 < 0
UNION ALL
SELECT product, report_year AS year, state AS uf, 8 AS month, month_08 AS volume FROM wide_reports WHERE month_08 < 0
UNION ALL
SELECT product, report_year AS year, state AS uf, 9 AS month, month_09 AS volume FROM wide_reports WHERE month_09 < 0
UNION ALL
SELECT product, report_year AS year, state AS uf, 10 AS month, month_10 AS volume FROM wide_reports WHERE month_10 < 0
UNION ALL
SELECT product, report_year AS year, state AS uf, 11 AS month, month_11 AS volume FROM wide_reports WHERE month_11 < 0
UNION ALL
SELECT product, report_year AS year, state AS uf, 12 AS month, month_12 AS volume FROM wide_reports WHERE month_12 < 0
