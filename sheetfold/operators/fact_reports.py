"""Reports over validated monthly facts.

Inputs are fact rows with ``year_month, uf, product, unit, volume`` (facts with a NULL
``year_month`` are dropped where a report needs a date). Text keys are compared exactly and NULL
is one group value, which is how ``groupBy`` and ``Window.partitionBy`` already behave.

Every report first aggregates to one row per series and month with partial (map-side)
aggregation, so a hot state or product is combined before the shuffle. Windows then run over
those aggregates, where a series holds at most one row per calendar month: a bounded partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions.months import MONTH_LABELS, month_index

SERIES = ("uf", "product", "unit")


def dated(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("year_month").isNotNull())


def safe_ratio(num, den):
    return F.when(den != 0, num / den)


def volume_by_state_product_month(facts: DataFrame) -> DataFrame:
    """Validated volume and fact count per month, state, product and unit."""
    return dated(facts).groupBy("year_month", *SERIES).agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("facts"))


def annual_volume_by_state(facts: DataFrame) -> DataFrame:
    """Yearly volume per state over all products and units."""
    return dated(facts).groupBy(F.year("year_month").alias("year"), "uf").agg(
        F.sum("volume").alias("volume"))


def national_monthly_volume(facts: DataFrame) -> DataFrame:
    """Country-wide monthly volume per product and unit, with the number of states reporting."""
    return dated(facts).groupBy("year_month", "product", "unit").agg(
        F.sum("volume").alias("volume"), F.count_distinct("uf").alias("states"))


def _state_product_year(facts: DataFrame) -> DataFrame:
    return dated(facts).groupBy(F.year("year_month").alias("year"), "uf", "product").agg(
        F.sum("volume").alias("volume"))


def product_share_by_state_year(facts: DataFrame) -> DataFrame:
    """Each product's share of its state's yearly volume."""
    by_state = Window.partitionBy("year", "uf")
    return _state_product_year(facts).withColumn(
        "state_volume", F.sum("volume").over(by_state)
    ).withColumn("share", safe_ratio(F.col("volume"), F.col("state_volume")))


def yoy_growth_by_state_product(facts: DataFrame) -> DataFrame:
    """Volume per state, product and year against the same state and product a year before."""
    prior_year = Window.partitionBy("uf", "product").orderBy("year").rangeBetween(-1, -1)
    return _state_product_year(facts).withColumn(
        "previous_volume", F.sum("volume").over(prior_year)
    ).withColumn("growth", safe_ratio(F.col("volume"), F.col("previous_volume")) - 1)


def _series_months(facts: DataFrame) -> DataFrame:
    return volume_by_state_product_month(facts).withColumn(
        "_m", month_index(F.col("year_month")))


def rolling_12_month_volume(facts: DataFrame) -> DataFrame:
    """Trailing twelve-month volume per series, counting only months that reported."""
    trailing = Window.partitionBy(*SERIES).orderBy("_m").rangeBetween(-11, 0)
    return _series_months(facts).select(
        *SERIES, "year_month",
        F.sum("volume").over(trailing).alias("volume_12m"),
        F.count(F.lit(1)).over(trailing).cast("int").alias("months"),
    )


def cumulative_year_to_date(facts: DataFrame) -> DataFrame:
    """Year-to-date volume per series, month by month."""
    ytd = (Window.partitionBy(*SERIES, F.year("year_month")).orderBy("_m")
           .rangeBetween(Window.unboundedPreceding, 0))
    return _series_months(facts).select(
        *SERIES, "year_month", F.sum("volume").over(ytd).alias("ytd_volume"))


def month_over_month_change(facts: DataFrame) -> DataFrame:
    """Volume against the calendar month just before; a missing month is not bridged."""
    previous = Window.partitionBy(*SERIES).orderBy("_m").rangeBetween(-1, -1)
    return _series_months(facts).select(
        *SERIES, "year_month", "volume",
        F.sum("volume").over(previous).alias("previous_volume"),
    ).withColumn("change", F.col("volume") - F.col("previous_volume"))


def top_states_per_product_year(facts: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` states by yearly volume for each product and year; ties go to the lower name."""
    ranked = Window.partitionBy("product", "year").orderBy(F.desc("volume"), F.asc("uf"))
    known = dated(facts).where(F.col("uf").isNotNull() & F.col("product").isNotNull())
    per_state = known.groupBy("product", F.year("year_month").alias("year"), "uf").agg(
        F.sum("volume").alias("volume"))
    return per_state.withColumn("rank", F.row_number().over(ranked)).where(
        F.col("rank") <= top).select("product", "year", "rank", "uf", "volume")


def seasonality_profile(facts: DataFrame) -> DataFrame:
    """Share of each calendar month in a product's volume over all years and states."""
    by_product = Window.partitionBy("product")
    return dated(facts).groupBy("product", F.month("year_month").alias("month")).agg(
        F.sum("volume").alias("volume")
    ).withColumn("product_volume", F.sum("volume").over(by_product)).withColumn(
        "share", safe_ratio(F.col("volume"), F.col("product_volume")))


def state_year_wide_summary(facts: DataFrame) -> DataFrame:
    """Facts pivoted back to one row per year, state and product, a column per month."""
    month = F.month("year_month")
    months = [F.sum(F.when(month == i + 1, F.col("volume"))).alias(label)
              for i, label in enumerate(MONTH_LABELS)]
    return dated(facts).groupBy(F.year("year_month").alias("year"), "uf", "product").agg(
        *months, F.sum("volume").alias("total"))


def coverage_gaps(facts: DataFrame) -> DataFrame:
    """Years inside the reported span where a reporting state and product have no fact."""
    known = dated(facts).where(F.col("uf").isNotNull() & F.col("product").isNotNull())
    present = known.select("uf", "product", F.year("year_month").alias("year")).distinct()
    span = present.select(F.min("year").alias("lo"), F.max("year").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    expected = present.select("uf", "product").distinct().select(
        "uf", "product", F.explode(F.sequence(lo, hi)).alias("year"))
    return expected.join(present, ["uf", "product", "year"], "left_anti")


def zero_volume_share(facts: DataFrame) -> DataFrame:
    """Share of facts per product whose volume is zero, including undated facts."""
    return facts.groupBy("product").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count(F.when(F.col("volume") == 0, True)).alias("zero_facts"),
    ).withColumn("share", F.col("zero_facts") / F.col("facts"))


def approx_volume_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of volume per product over all facts, undated included.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the aggregation is
    partial before the shuffle and a product holding most rows costs no more than the others.
    """
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    return facts.groupBy("product").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("product", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


def volume_outliers(facts: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Monthly series volumes further than ``threshold`` median absolute deviations from the median."""
    series = Window.partitionBy(*SERIES)
    with_median = volume_by_state_product_month(facts).withColumn(
        "median", F.median("volume").over(series))
    with_mad = with_median.withColumn(
        "mad", F.median(F.abs(F.col("volume") - F.col("median"))).over(series))
    return with_mad.where(
        (F.col("mad") > 0)
        & (F.abs(F.col("volume") - F.col("median")) > F.lit(threshold) * F.col("mad"))
    ).select(*SERIES, "year_month", "volume", "median", "mad")


def canonical_state_volume(facts: DataFrame) -> DataFrame:
    """Yearly volume per product and canonical state name, spelling variants folded together.

    The load keeps ``' SÃO PAULO '``, ``'São Paulo'`` and ``'SAO PAULO'`` apart; this report shows
    the figure a reader expects. States are aggregated first, so the name folding runs once per
    distinct (year, spelling, product), not per fact. NULL states stay one group.
    """
    from sheetfold.functions.text import canonical_name

    per_spelling = dated(facts).groupBy(F.year("year_month").alias("year"), "uf", "product").agg(
        F.sum("volume").alias("volume"))
    folded = per_spelling.withColumn("state", canonical_name(F.col("uf")))
    return folded.groupBy("year", "state", "product").agg(
        F.sum("volume").alias("volume"), F.count_distinct("uf").alias("spellings"))
