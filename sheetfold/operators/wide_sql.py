"""The monthly-facts transform written in Spark SQL, for teams that keep transforms as SQL.

The statements take the wide records as a DataFrame parameter (``{wide}``), so no temporary view
name is shared between sessions or jobs. Catalyst plans them as it plans ``operators.wide``: the
same filter, the same fused unpivot, the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetfold.functions.months import MONTH_LABELS

_FILLED = ",\n       ".join(
    f"CASE WHEN `{m}` IS NULL OR isnan(`{m}`) THEN 0.0D ELSE `{m}` END AS `{m}`"
    for m in MONTH_LABELS)
_SUM = " + ".join(f"`{m}`" for m in MONTH_LABELS)
_STACK = ", ".join(f"{i + 1}, `{m}`" for i, m in enumerate(MONTH_LABELS))

# Zero-fill the months and flag each record: 1 when the months add up exactly to the total.
FLAG_RECORDS_SQL = f"""
SELECT product, year, unit, uf,
       CASE WHEN total IS NOT NULL AND NOT isnan(total) AND {_SUM} = total THEN 1 ELSE 0 END AS validy,
       {", ".join(f"`{m}`" for m in MONTH_LABELS)}, total
FROM (SELECT product, year, uf, unit,
       {_FILLED},
       total
      FROM {{wide}})
"""

# Twelve monthly facts per valid record; the date is null unless the truncated year is 1000-9999.
VALID_FACTS_SQL = f"""
SELECT CASE WHEN year IS NOT NULL AND NOT isnan(year) AND year >= 1000 AND year < 10000
            THEN make_date(CAST(floor(year) AS INT), month, 1) END AS year_month,
       uf, product, unit, volume
FROM (SELECT year, uf, product, unit, stack(12, {_STACK}) AS (month, volume)
      FROM {{flagged}}
      WHERE validy = 1)
"""


def flag_records_sql(spark: SparkSession, wide: DataFrame) -> DataFrame:
    """Report-schema wide records, zero-filled, with the 0/1 ``validy`` flag, in SQL."""
    return spark.sql(FLAG_RECORDS_SQL, wide=wide)


def valid_facts_sql(spark: SparkSession, wide: DataFrame) -> DataFrame:
    """Monthly facts of the valid records (year_month, uf, product, unit, volume), in SQL."""
    return spark.sql(VALID_FACTS_SQL, flagged=flag_records_sql(spark, wide))


def rejects_sql(spark: SparkSession, wide: DataFrame) -> DataFrame:
    """Reject-table rows, in SQL."""
    return spark.sql("SELECT * FROM {flagged} WHERE validy = 0",
                     flagged=flag_records_sql(spark, wide))
