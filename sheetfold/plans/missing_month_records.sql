-- DuckDB statement of the missing_month_records report over the raw tables, used as an independent check.
WITH counted AS (
  SELECT product, report_year AS year, state AS uf, unit,
    CAST(CAST(month_01 IS NULL AS INTEGER) + CAST(month_02 IS NULL AS INTEGER) + CAST(month_03 IS NULL AS INTEGER) + CAST(month_04 IS NULL AS INTEGER) + CAST(month_05 IS NULL AS INTEGER) + CAST(month_06 IS NULL AS INTEGER) + CAST(month_07 IS NULL AS INTEGER) + CAST(month_08 IS NULL AS INTEGER) + CAST(month_09 IS NULL AS INTEGER) + CAST(month_10 IS NULL AS INTEGER) + CAST(month_11 IS NULL AS INTEGER) + CAST(month_12 IS NULL AS INTEGER) AS INTEGER) AS null_months,
    CAST(CAST(coalesce(isnan(month_01), false) AS INTEGER) + CAST(coalesce(isnan(month_02), false) AS INTEGER) + CAST(coalesce(isnan(month_03), false) AS INTEGER) + CAST(coalesce(isnan(month_04), false) AS INTEGER) + CAST(coalesce(isnan(month_05), false) AS INTEGER) + CAST(coalesce(isnan(month_06), false) AS INTEGER) + CAST(coalesce(isnan(month_07), false) AS INTEGER) + CAST(coalesce(isnan(month_08), false) AS INTEGER) + CAST(coalesce(isnan(month_09), false) AS INTEGER) + CAST(coalesce(isnan(month_10), false) AS INTEGER) + CAST(coalesce(isnan(month_11), false) AS INTEGER) + CAST(coalesce(isnan(month_12), false) AS INTEGER) AS INTEGER) AS nan_months
  FROM wide_reports
)
SELECT *, null_months + nan_months = 12 AS all_missing FROM counted
WHERE null_months + nan_months > 0
