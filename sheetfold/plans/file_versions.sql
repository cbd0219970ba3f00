-- DuckDB statement of the file_versions report over the raw tables, used as an independent check.
SELECT file_id, path, modification_time,
  CAST(row_number() OVER (PARTITION BY path ORDER BY modification_time, file_id) AS INTEGER) AS version,
  CAST(count(*) OVER (PARTITION BY path) AS INTEGER) AS versions,
  row_number() OVER (PARTITION BY path ORDER BY modification_time, file_id) = count(*) OVER (PARTITION BY path) AS is_latest
FROM drop_files
