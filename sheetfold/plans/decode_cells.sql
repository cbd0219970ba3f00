-- DuckDB statement of the decode_cells report over the raw tables, used as an independent check.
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
), decoded AS (
  SELECT c.file_id, c.cache_id, c.record_no, c.field_pos, f.field_name, c.tag,
    CASE WHEN c.tag = 'x' THEN CASE WHEN i.tag IS NOT NULL AND i.tag <> 'm' THEN i.value END
         WHEN c.tag = 'm' THEN NULL ELSE c.value END AS value,
    CASE WHEN c.tag = 'x' AND i.tag = 'm' THEN 'missing_item'
         WHEN c.tag = 'x' AND i.tag IS NOT NULL THEN 'item'
         WHEN c.tag = 'x' THEN 'bad_index'
         WHEN c.tag = 'm' THEN 'missing' ELSE 'inline' END AS decode,
    c.value AS raw_value
  FROM cache_cells c
  JOIN caches s ON s.file_id = c.file_id AND s.cache_id = c.cache_id
  LEFT JOIN cache_fields f ON f.file_id = c.file_id AND f.cache_id = c.cache_id AND f.field_pos = c.field_pos
  LEFT JOIN cache_items i ON c.tag = 'x' AND i.file_id = c.file_id AND i.cache_id = c.cache_id
    AND i.field_pos = c.field_pos AND i.item_idx = TRY_CAST(c.value AS INTEGER)
)
SELECT file_id, cache_id, record_no, field_pos, field_name, tag, value, decode FROM decoded
