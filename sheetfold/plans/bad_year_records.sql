-- DuckDB statement of the bad_year_records report over the raw tables, used as an independent check.
SELECT product, report_year AS year, state AS uf,
  CASE WHEN report_year IS NULL THEN 'null'
       WHEN isnan(report_year) THEN 'nan'
       WHEN report_year <> floor(report_year) THEN 'fractional'
       ELSE 'out_of_range' END AS problem
FROM wide_reports
WHERE report_year IS NULL OR isnan(report_year) OR report_year <> floor(report_year)
   OR report_year < 1000 OR report_year > 9999
