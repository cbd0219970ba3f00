-- DuckDB statement of the list_drop_folder report over the raw tables, used as an independent check.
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
)
SELECT * FROM listing
