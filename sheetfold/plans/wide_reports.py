"""Jobs over the decoded wide records table ``wide_reports``.

``monthly_facts`` and ``monthly_rejects`` are the core transform; the other jobs are reports over
its validated facts or profiles of the wide records themselves.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.functions.ids import load_time_seconds
from sheetfold.operators import fact_reports, forecast, wide, wide_profile
from sheetfold.plans.load_job import parquet_target
from sheetfold.sinks.tables import TableTarget
from sheetfold.sources.tables import read_table


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.from_wide_reports(read_table(spark, data_dir, "wide_reports"))


def validated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the valid wide records without id and load time, the input of every report."""
    return wide.valid_facts(wide.check_records(_wide(spark, data_dir)))


FACTS_TABLE = "monthly_facts"
FACTS_SCHEMA = ("id bigint, year_month date, uf string, product string, unit string, volume double, "
                "created_at timestamp")


def monthly_facts(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None,
                  target: TableTarget | None = None) -> DataFrame:
    """Write the validated monthly facts of every wide record, and the rejects to the ``_errors`` table.

    All facts carry one load time. Returns the facts as written to ``target`` (default: a new Parquet
    target below the checkpoint folder).
    """
    target, key = target or parquet_target(spark, "monthly-facts"), uuid.uuid4().hex[:16]
    records = _wide(spark, data_dir)
    target.append(wide.monthly_facts(records, load_time_seconds(load_time)), FACTS_TABLE, key)
    target.append(wide.monthly_rejects(records), f"{FACTS_TABLE}_errors", key)
    return target.read(spark, FACTS_TABLE, FACTS_SCHEMA).where(F.col("load_key") == key).drop("load_key")


def monthly_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide records whose months do not add up exactly to their total, as the reject table gets them."""
    return wide.monthly_rejects(_wide(spark, data_dir))


def tolerant_monthly_facts(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-6, load_time: dt.datetime | None = None
) -> DataFrame:
    """Monthly facts with the total check relaxed to an absolute tolerance."""
    return wide.monthly_facts(_wide(spark, data_dir), load_time_seconds(load_time), tolerance)


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rejected record with its month sum, difference and reason."""
    return wide.reject_reasons(_wide(spark, data_dir))


def volume_by_state_product_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated volume and fact count per month, state, product and unit (dated facts only)."""
    return fact_reports.volume_by_state_product_month(validated_facts(spark, data_dir))


def annual_volume_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated volume per calendar year and state, all products and units together."""
    return fact_reports.annual_volume_by_state(validated_facts(spark, data_dir))


def national_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-wide validated volume per month, product and unit, with the number of states reporting."""
    return fact_reports.national_monthly_volume(validated_facts(spark, data_dir))


def product_share_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's share of its state's yearly validated volume."""
    return fact_reports.product_share_by_state_year(validated_facts(spark, data_dir))


def yoy_growth_by_state_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly validated volume per state and product against the year before, with the growth rate."""
    return fact_reports.yoy_growth_by_state_product(validated_facts(spark, data_dir))


def rolling_12_month_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month validated volume per state, product and unit, counting reported months only."""
    return fact_reports.rolling_12_month_volume(validated_facts(spark, data_dir))


def top_states_per_product_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five states with the largest validated volume per product and year."""
    return fact_reports.top_states_per_product_year(validated_facts(spark, data_dir))


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each calendar month in a product's validated volume over all years and states."""
    return fact_reports.seasonality_profile(validated_facts(spark, data_dir))


def cumulative_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date validated volume per state, product and unit, month by month."""
    return fact_reports.cumulative_year_to_date(validated_facts(spark, data_dir))


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated volume against the calendar month just before, per state, product and unit."""
    return fact_reports.month_over_month_change(validated_facts(spark, data_dir))


def state_year_wide_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated facts pivoted back to one row per year, state and product, a column per month."""
    return fact_reports.state_year_wide_summary(validated_facts(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years inside the reported span in which a reporting state and product have no validated fact."""
    return fact_reports.coverage_gaps(validated_facts(spark, data_dir))


def zero_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of validated facts per product whose volume is zero (missing months look the same)."""
    return fact_reports.zero_volume_share(validated_facts(spark, data_dir))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly volume per product."""
    return fact_reports.approx_volume_quantiles(validated_facts(spark, data_dir))


def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series volumes further than five median absolute deviations from the series median."""
    return fact_reports.volume_outliers(validated_facts(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month volume forecast per state and product from the validated monthly history."""
    return forecast.volume_forecast(validated_facts(spark, data_dir))


def duplicate_wide_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide records delivered more than once, with their number of copies."""
    return wide_profile.duplicate_wide_records(read_table(spark, data_dir, "wide_reports"))


def state_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """State names spelled several ways (padding, case, accents) that the load keeps apart."""
    return wide_profile.state_name_variants(read_table(spark, data_dir, "wide_reports"))


def unit_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit spelling with its canonical form and row count."""
    return wide_profile.unit_variants(read_table(spark, data_dir, "wide_reports"))


def bad_year_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide records whose year is null, NaN, fractional or outside 1000 to 9999."""
    return wide_profile.bad_year_records(read_table(spark, data_dir, "wide_reports"))


def negative_volume_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative monthly volumes in wide records, which the total check cannot catch."""
    return wide_profile.negative_volume_records(read_table(spark, data_dir, "wide_reports"))


def missing_month_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide records with months not reported, which the load turns into zeros."""
    return wide_profile.missing_month_records(read_table(spark, data_dir, "wide_reports"))


def reject_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rejects and reject rate of the total check per state."""
    return wide_profile.reject_rate_by_state(read_table(spark, data_dir, "wide_reports"))


def canonical_state_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly volume per product and state with spelling variants of a state folded together."""
    return fact_reports.canonical_state_volume(validated_facts(spark, data_dir))
