-- DuckDB statement of the annual_volume_by_state report over the raw tables, used as an independent check.
WITH filled AS (
  SELECT product, report_year AS year, state AS uf, unit,
    CASE WHEN month_01 IS NULL OR isnan(month_01) THEN 0.0 ELSE month_01 END AS m1,
    CASE WHEN month_02 IS NULL OR isnan(month_02) THEN 0.0 ELSE month_02 END AS m2,
    CASE WHEN month_03 IS NULL OR isnan(month_03) THEN 0.0 ELSE month_03 END AS m3,
    CASE WHEN month_04 IS NULL OR isnan(month_04) THEN 0.0 ELSE month_04 END AS m4,
    CASE WHEN month_05 IS NULL OR isnan(month_05) THEN 0.0 ELSE month_05 END AS m5,
    CASE WHEN month_06 IS NULL OR isnan(month_06) THEN 0.0 ELSE month_06 END AS m6,
    CASE WHEN month_07 IS NULL OR isnan(month_07) THEN 0.0 ELSE month_07 END AS m7,
    CASE WHEN month_08 IS NULL OR isnan(month_08) THEN 0.0 ELSE month_08 END AS m8,
    CASE WHEN month_09 IS NULL OR isnan(month_09) THEN 0.0 ELSE month_09 END AS m9,
    CASE WHEN month_10 IS NULL OR isnan(month_10) THEN 0.0 ELSE month_10 END AS m10,
    CASE WHEN month_11 IS NULL OR isnan(month_11) THEN 0.0 ELSE month_11 END AS m11,
    CASE WHEN month_12 IS NULL OR isnan(month_12) THEN 0.0 ELSE month_12 END AS m12,
    total
  FROM wide_reports
), checked AS (
  SELECT *, m1 + m2 + m3 + m4 + m5 + m6 + m7 + m8 + m9 + m10 + m11 + m12 AS month_sum,
    (total IS NOT NULL AND NOT isnan(total) AND m1 + m2 + m3 + m4 + m5 + m6 + m7 + m8 + m9 + m10 + m11 + m12 = total) AS valid
  FROM filled
), facts AS (
  SELECT CASE WHEN year IS NOT NULL AND NOT isnan(year) AND year >= 1000 AND year < 10000
              THEN make_date(CAST(trunc(year) AS INTEGER), CAST(mo.month AS INTEGER), 1) END AS year_month,
         CAST(mo.month AS INTEGER) AS month, uf, product, unit,
         [m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12][mo.month] AS volume
  FROM checked CROSS JOIN range(1, 13) AS mo(month)
  WHERE valid
), dated AS (
  SELECT * FROM facts WHERE year_month IS NOT NULL
)
SELECT CAST(year(year_month) AS INTEGER) AS year, uf, sum(volume) AS volume
FROM dated GROUP BY 1, 2
