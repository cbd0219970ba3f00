-- DuckDB statement of the unit_variants report over the raw tables, used as an independent check.
SELECT unit, replace(lower(trim(unit)), '³', '3') AS canonical, count(*) AS rows
FROM wide_reports GROUP BY unit
