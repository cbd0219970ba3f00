-- DuckDB statement of the diesel_grade_share report over the raw tables, used as an independent check.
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
), records AS (
  SELECT file_id, cache_id, record_no,
    max(CASE WHEN field_name = 'COMBUSTÍVEL' THEN value END) AS product,
    max(CASE WHEN field_name = 'ANO' THEN TRY_CAST(value AS DOUBLE) END) AS year,
    max(CASE WHEN field_name = 'ESTADO' THEN value END) AS uf,
    max(CASE WHEN field_name = 'UNIDADE' THEN value END) AS unit,
    max(CASE WHEN field_name = 'Jan' THEN TRY_CAST(value AS DOUBLE) END) AS "Jan",
    max(CASE WHEN field_name = 'Fev' THEN TRY_CAST(value AS DOUBLE) END) AS "Fev",
    max(CASE WHEN field_name = 'Mar' THEN TRY_CAST(value AS DOUBLE) END) AS "Mar",
    max(CASE WHEN field_name = 'Abr' THEN TRY_CAST(value AS DOUBLE) END) AS "Abr",
    max(CASE WHEN field_name = 'Mai' THEN TRY_CAST(value AS DOUBLE) END) AS "Mai",
    max(CASE WHEN field_name = 'Jun' THEN TRY_CAST(value AS DOUBLE) END) AS "Jun",
    max(CASE WHEN field_name = 'Jul' THEN TRY_CAST(value AS DOUBLE) END) AS "Jul",
    max(CASE WHEN field_name = 'Ago' THEN TRY_CAST(value AS DOUBLE) END) AS "Ago",
    max(CASE WHEN field_name = 'Set' THEN TRY_CAST(value AS DOUBLE) END) AS "Set",
    max(CASE WHEN field_name = 'Out' THEN TRY_CAST(value AS DOUBLE) END) AS "Out",
    max(CASE WHEN field_name = 'Nov' THEN TRY_CAST(value AS DOUBLE) END) AS "Nov",
    max(CASE WHEN field_name = 'Dez' THEN TRY_CAST(value AS DOUBLE) END) AS "Dez",
    max(CASE WHEN field_name = 'TOTAL' THEN TRY_CAST(value AS DOUBLE) END) AS total,
    count(*) AS cells,
    count(*) FILTER (WHERE decode = 'bad_index') AS bad_index_cells,
    count(*) FILTER (WHERE field_name IN ('ANO', 'Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez', 'TOTAL') AND tag IN ('s', 'e', 'b')) AS bad_number_cells
  FROM decoded GROUP BY file_id, cache_id, record_no
), expected AS (
  SELECT file_id, cache_id, count(*) FILTER (WHERE database_field) AS expected
  FROM cache_fields GROUP BY file_id, cache_id
), checks AS (
  SELECT r.file_id, r.cache_id, count(*) AS records,
    bool_or(r.bad_index_cells > 0) AS has_bad_index,
    bool_or(r.cells < coalesce(e.expected, 0)) AS has_ragged,
    bool_or(r.bad_number_cells > 0) AS has_bad_number
  FROM records r LEFT JOIN expected e ON e.file_id = r.file_id AND e.cache_id = r.cache_id
  GROUP BY r.file_id, r.cache_id
), per_file AS (
  SELECT s.file_id, bool_or(s.cache_id IS NULL) AS pivot_missing,
    bool_or(coalesce(k.has_bad_index, false)) AS bad_index,
    bool_or(coalesce(k.has_ragged, false)) AS ragged_record,
    bool_or(coalesce(k.has_bad_number, false)) AS bad_number
  FROM selection s LEFT JOIN checks k ON k.file_id = s.file_id AND k.cache_id = s.cache_id
  GROUP BY s.file_id
), reasons AS (
  SELECT c.file_id, c.path, c.visible, c.workbook_name, c.format,
    CASE WHEN c.file_id NOT IN (SELECT file_id FROM pivot_defs) THEN 'unreadable'
         WHEN p.pivot_missing THEN 'pivot_missing'
         WHEN p.bad_index THEN 'bad_index'
         WHEN p.ragged_record THEN 'ragged_record'
         WHEN p.bad_number THEN 'bad_number' END AS reason
  FROM classified c LEFT JOIN per_file p ON p.file_id = c.file_id
), status AS (
  SELECT file_id, path,
    CASE WHEN NOT visible THEN 'not_listed' WHEN NOT workbook_name THEN 'ignored'
         WHEN format <> 'xlsx' THEN 'unsupported_format'
         WHEN reason IS NOT NULL THEN 'failed' ELSE 'loaded' END AS status,
    CASE WHEN visible AND workbook_name AND format = 'xlsx' THEN reason END AS reason
  FROM reasons
), loaded_records AS (
  SELECT s.dataset, r.file_id, r.record_no, r.product, r.year, r.uf, r.unit, r."Jan", r."Fev", r."Mar", r."Abr", r."Mai", r."Jun", r."Jul", r."Ago", r."Set", r."Out", r."Nov", r."Dez", r.total
  FROM selection s
  JOIN status st ON st.file_id = s.file_id AND st.status = 'loaded'
  JOIN records r ON r.file_id = s.file_id AND r.cache_id = s.cache_id
), checked AS (
  SELECT dataset, file_id, record_no, product, year, unit, uf,
    CASE WHEN "Jan" IS NULL OR isnan("Jan") THEN 0.0 ELSE "Jan" END AS "Jan",
    CASE WHEN "Fev" IS NULL OR isnan("Fev") THEN 0.0 ELSE "Fev" END AS "Fev",
    CASE WHEN "Mar" IS NULL OR isnan("Mar") THEN 0.0 ELSE "Mar" END AS "Mar",
    CASE WHEN "Abr" IS NULL OR isnan("Abr") THEN 0.0 ELSE "Abr" END AS "Abr",
    CASE WHEN "Mai" IS NULL OR isnan("Mai") THEN 0.0 ELSE "Mai" END AS "Mai",
    CASE WHEN "Jun" IS NULL OR isnan("Jun") THEN 0.0 ELSE "Jun" END AS "Jun",
    CASE WHEN "Jul" IS NULL OR isnan("Jul") THEN 0.0 ELSE "Jul" END AS "Jul",
    CASE WHEN "Ago" IS NULL OR isnan("Ago") THEN 0.0 ELSE "Ago" END AS "Ago",
    CASE WHEN "Set" IS NULL OR isnan("Set") THEN 0.0 ELSE "Set" END AS "Set",
    CASE WHEN "Out" IS NULL OR isnan("Out") THEN 0.0 ELSE "Out" END AS "Out",
    CASE WHEN "Nov" IS NULL OR isnan("Nov") THEN 0.0 ELSE "Nov" END AS "Nov",
    CASE WHEN "Dez" IS NULL OR isnan("Dez") THEN 0.0 ELSE "Dez" END AS "Dez",
    total
  FROM loaded_records
), flagged AS (
  SELECT *, "Jan" + "Fev" + "Mar" + "Abr" + "Mai" + "Jun" + "Jul" + "Ago" + "Set" + "Out" + "Nov" + "Dez" AS month_sum,
    (total IS NOT NULL AND NOT isnan(total) AND "Jan" + "Fev" + "Mar" + "Abr" + "Mai" + "Jun" + "Jul" + "Ago" + "Set" + "Out" + "Nov" + "Dez" = total) AS valid
  FROM checked
), facts AS (
  SELECT dataset, file_id, record_no, CAST(mo.month AS INTEGER) AS month,
    CASE WHEN year IS NOT NULL AND NOT isnan(year) AND year >= 1000 AND year < 10000
         THEN make_date(CAST(trunc(year) AS INTEGER), CAST(mo.month AS INTEGER), 1) END AS year_month,
    uf, product, unit, ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"][mo.month] AS volume
  FROM flagged CROSS JOIN range(1, 13) AS mo(month) WHERE valid
), rejects AS (
  SELECT dataset, file_id, record_no, product, year, unit, uf, CAST(0 AS INTEGER) AS validy, "Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez", total
  FROM flagged WHERE NOT valid
), d AS (
  SELECT CAST(year(year_month) AS INTEGER) AS year, uf, sum(volume) AS diesel_volume,
    sum(CASE WHEN product = 'ÓLEO DIESEL S-10' THEN volume ELSE 0.0 END) AS s10_volume
  FROM facts WHERE dataset = 'diesel' AND year_month IS NOT NULL GROUP BY 1, 2
)
SELECT year, uf, diesel_volume, s10_volume, CASE WHEN diesel_volume <> 0 THEN s10_volume / diesel_volume END AS share FROM d
