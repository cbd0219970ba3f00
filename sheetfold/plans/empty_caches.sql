-- DuckDB statement of the empty_caches report over the raw tables, used as an independent check.
WITH listed AS (
  SELECT file_id, path, modification_time, length, magic,
    regexp_extract(path, '([^/]*)$', 1) AS name
  FROM drop_files
), classified AS (
  SELECT *,
    regexp_extract(name, '^(.*)\.[^.]*$', 1) AS stem,
    lower(regexp_extract(name, '\.([^.]*)$', 1)) AS extension,
    CASE WHEN starts_with(hex(magic), '504B0304') THEN 'xlsx'
         WHEN starts_with(hex(magic), 'D0CF11E0') THEN 'legacy' ELSE 'unknown' END AS format,
    (regexp_extract(path, '^(.*/)[^/]*$', 1) = '/data/drop/'
      AND NOT starts_with(name, '_') AND NOT starts_with(name, '.') AND length > 0) AS visible,
    (lower(name) LIKE '%.xlsx' OR lower(name) LIKE '%.xls') AS workbook_name
  FROM listed
), listing AS (
  SELECT file_id, path, stem, extension, modification_time, length, format
  FROM classified WHERE visible AND workbook_name
), datasets AS (
  SELECT * FROM (VALUES ('derivatives', 'Tabela dinâmica1'), ('diesel', 'Tabela dinâmica3')) AS t(dataset, pivot_name)
), readable AS (
  SELECT file_id FROM listing WHERE format = 'xlsx' AND file_id IN (SELECT file_id FROM pivot_defs)
), selection AS (
  SELECT r.file_id, d.dataset, p.cache_id
  FROM readable r CROSS JOIN datasets d
  LEFT JOIN pivot_defs p ON p.file_id = r.file_id AND p.sheet = 'Plan1' AND p.pivot_name = d.pivot_name
), caches AS (
  SELECT DISTINCT file_id, cache_id FROM selection WHERE cache_id IS NOT NULL
)
SELECT s.file_id, s.dataset, s.cache_id,
  (SELECT count(*) FROM cache_fields f WHERE f.file_id = s.file_id AND f.cache_id = s.cache_id) AS fields
FROM selection s WHERE s.cache_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cache_cells c WHERE c.file_id = s.file_id AND c.cache_id = s.cache_id)
