"""Data-quality profiles of wide records before they load.

These reports explain what the load would do with awkward records: duplicates that become
duplicate facts, state and unit spellings kept apart, years that give no date, negative months
the total check cannot see, months that turn into zeros, and reject rates per state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions.text import canonical_name, canonical_unit
from sheetfold.operators.wide import check_records, from_wide_reports
from sheetfold.sources.tables import MONTH_INPUT_COLUMNS, SCHEMAS


def duplicate_wide_records(wide_reports: DataFrame) -> DataFrame:
    """Distinct input rows that occur more than once, with their number of copies.

    Grouping treats NULL as equal to NULL and normalises NaN, so NaN equals NaN.
    """
    columns = [f.name for f in SCHEMAS["wide_reports"].fields]
    return wide_reports.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1)


def state_name_variants(wide_reports: DataFrame) -> DataFrame:
    """States spelled several ways (padding, case, accents) that the load keeps apart."""
    per_state = wide_reports.where(F.col("state").isNotNull()).groupBy(
        F.col("state").alias("uf")).agg(F.count(F.lit(1)).alias("rows"))
    named = per_state.withColumn("canonical", canonical_name(F.col("uf")))
    spellings = Window.partitionBy("canonical")
    return named.withColumn("_spellings", F.count(F.lit(1)).over(spellings)).where(
        F.col("_spellings") > 1).select("uf", "canonical", "rows")


def unit_variants(wide_reports: DataFrame) -> DataFrame:
    """Each unit spelling with its canonical form and row count."""
    return wide_reports.groupBy("unit").agg(F.count(F.lit(1)).alias("rows")).select(
        "unit", canonical_unit(F.col("unit")).alias("canonical"), "rows")


def bad_year_records(wide_reports: DataFrame) -> DataFrame:
    """Rows whose year is null, NaN, fractional or outside 1000 to 9999."""
    y = F.col("report_year")
    problem = (
        F.when(y.isNull(), "null")
        .when(F.isnan(y), "nan")
        .when(F.rint(y) != y, "fractional")
        .when((y < 1000) | (y > 9999), "out_of_range")
    )
    return wide_reports.select(
        "product", y.alias("year"), F.col("state").alias("uf"), problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def negative_volume_records(wide_reports: DataFrame) -> DataFrame:
    """One row per negative month value; NaN and NULL are not negative."""
    months = F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("month"), F.col(c).alias("volume"))
        for i, c in enumerate(MONTH_INPUT_COLUMNS)
    ]))
    return wide_reports.select(
        "product", F.col("report_year").alias("year"), F.col("state").alias("uf"), months
    ).where(F.col("volume") < 0)


def missing_month_records(wide_reports: DataFrame) -> DataFrame:
    """Rows with months not reported, which the load turns into zeros."""
    nulls = sum(F.col(c).isNull().cast("int") for c in MONTH_INPUT_COLUMNS)
    nans = sum(F.isnan(c).cast("int") for c in MONTH_INPUT_COLUMNS)
    return wide_reports.select(
        "product", F.col("report_year").alias("year"), F.col("state").alias("uf"), "unit",
        nulls.cast("int").alias("null_months"), nans.cast("int").alias("nan_months"),
    ).where(F.col("null_months") + F.col("nan_months") > 0).withColumn(
        "all_missing", F.col("null_months") + F.col("nan_months") == len(MONTH_INPUT_COLUMNS))


def reject_rate_by_state(wide_reports: DataFrame) -> DataFrame:
    """Rows and rejects per state, exact text, NULL as one state."""
    checked = check_records(from_wide_reports(wide_reports))
    return checked.groupBy("uf").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("validy") == 0, True)).alias("rejects"),
    ).withColumn("reject_rate", F.col("rejects") / F.col("rows"))

