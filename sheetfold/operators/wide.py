"""The monthly-facts transform: fill, check against the total, unpivot.

A wide record holds a product, a year, a state (``uf``), a unit, twelve monthly volumes and a
stated total. Missing months count as zero; the record is valid when its months, added as doubles
in calendar order, equal the total exactly (or within an absolute tolerance). Valid records become
twelve monthly facts; the others go, still wide and already zero-filled, to the reject table.

Every step here is a narrow transformation: the check, the split and the unpivot fuse into one
whole-stage-codegen pipeline with no shuffle, so the transform scales with the input's partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.functions.ids import load_time_column, with_row_id
from sheetfold.functions.months import (
    MONTH_LABELS,
    calendar_sum,
    fill_zero,
    first_of_month,
    total_matches,
    unpivot_months,
)
from sheetfold.sources.tables import MONTH_INPUT_COLUMNS

WIDE_KEYS = ("product", "year", "uf", "unit")
FACT_COLUMNS = ("id", "year_month", "uf", "product", "unit", "volume", "created_at")
REJECT_COLUMNS = ("product", "year", "unit", "uf", "validy", *MONTH_LABELS, "total")

# Difference below which a failed total check is reported as floating-point rounding.
ROUNDING_LIMIT = 1e-6


def from_wide_reports(wide_reports: DataFrame) -> DataFrame:
    """Rename the ``wide_reports`` columns to the report schema: product, year, uf, unit, Jan..Dez, total."""
    return wide_reports.select(
        F.col("product"),
        F.col("report_year").alias("year"),
        F.col("state").alias("uf"),
        F.col("unit"),
        *[F.col(src).alias(dst) for src, dst in zip(MONTH_INPUT_COLUMNS, MONTH_LABELS)],
        F.col("total"),
    )


def check_records(
    wide: DataFrame, tolerance: float | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill the months, add their calendar-order ``month_sum`` and the 0/1 ``validy`` flag."""
    filled = wide.select(
        *carry, *WIDE_KEYS, *[fill_zero(F.col(m)).alias(m) for m in MONTH_LABELS], "total")
    month_sum = calendar_sum([F.col(m) for m in MONTH_LABELS])
    return filled.withColumn("month_sum", month_sum).withColumn(
        "validy", total_matches(F.col("month_sum"), F.col("total"), tolerance).cast("int"))


def valid_facts(checked: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Twelve ``(month, year_month, volume)`` rows per valid record, zeros and negatives kept."""
    return (
        checked.where(F.col("validy") == 1)
        .select(*carry, *WIDE_KEYS, unpivot_months([F.col(m) for m in MONTH_LABELS]))
        .select(
            *carry,
            "month",
            first_of_month(F.col("year"), F.col("month")).alias("year_month"),
            "uf", "product", "unit", "volume",
        )
    )


def rejected_records(checked: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Records failing the check, wide and zero-filled, in the reject-table column order."""
    return checked.where(F.col("validy") == 0).select(*carry, *REJECT_COLUMNS)


def stamp_facts(facts: DataFrame, load_epoch: int, carry: Sequence[str] = ()) -> DataFrame:
    """Add the load time and a unique id, last, so that filters still push below them."""
    stamped = facts.withColumn("created_at", load_time_column(load_epoch))
    return with_row_id(stamped).select(*carry, *FACT_COLUMNS)


def monthly_facts(wide: DataFrame, load_epoch: int, tolerance: float | None = None) -> DataFrame:
    """Fact table rows of report-schema wide records: id, year_month, uf, product, unit, volume, created_at."""
    return stamp_facts(valid_facts(check_records(wide, tolerance)), load_epoch)


def monthly_rejects(wide: DataFrame) -> DataFrame:
    """Reject table rows of report-schema wide records."""
    return rejected_records(check_records(wide))


def reject_reasons(wide: DataFrame, rounding_limit: float = ROUNDING_LIMIT) -> DataFrame:
    """Why each rejected record failed: missing_total, rounding or mismatch, with sum and difference."""
    checked = check_records(wide).where(F.col("validy") == 0)
    total_missing = F.col("total").isNull() | F.isnan("total")
    difference = F.when(~total_missing, F.col("total") - F.col("month_sum"))
    return checked.select(
        "product", "year", "uf", "unit", "total", "month_sum",
        difference.alias("difference"),
    ).withColumn(
        "reason",
        F.when(total_missing, "missing_total")
        .when(F.abs(F.col("difference")) <= rounding_limit, "rounding")
        .otherwise("mismatch"),
    )
