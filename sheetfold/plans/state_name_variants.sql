-- DuckDB statement of the state_name_variants report over the raw tables, used as an independent check.
WITH states AS (
  SELECT state AS uf, count(*) AS rows,
    regexp_replace(regexp_replace(upper(strip_accents(state)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS canonical
  FROM wide_reports WHERE state IS NOT NULL GROUP BY state
)
SELECT uf, canonical, rows FROM states
WHERE canonical IN (SELECT canonical FROM states GROUP BY canonical HAVING count(*) > 1)
