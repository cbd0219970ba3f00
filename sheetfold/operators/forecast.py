"""Twelve-month volume forecast per state and product.

The forecast covers the twelve months after the last month in the data, the same for every series. The
model is a seasonal mean with a trend factor, because monthly fuel sales repeat a yearly pattern: the
forecast for a month is the mean volume of the same calendar month in the last three years, as far as
reported, scaled by the trend. The trend compares the last twelve months with the twelve before them,
over the calendar months that both report; without such months it is 1. A series with no volume for a
calendar month falls back to its mean over the last twelve months, and one that reports nothing in
three years gets no forecast.

It is computed with joins and aggregates over one row per series and month, so a series holds
at most one row per calendar month and the work grows with the number of series, not with the
number of facts behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.functions.months import month_index

HORIZON = 12
SEASONS_BACK = 3


def volume_forecast(facts: DataFrame, horizon: int = HORIZON, seasons: int = SEASONS_BACK) -> DataFrame:
    """Forecast rows: uf, product, year_month, horizon, forecast_volume, history_years, trend."""
    known = facts.where(
        F.col("year_month").isNotNull() & F.col("uf").isNotNull() & F.col("product").isNotNull())
    history = known.groupBy("uf", "product", month_index(F.col("year_month")).alias("m")).agg(
        F.sum("volume").alias("volume"))

    last = history.agg(F.max("m").alias("last_m"))
    recent = history.crossJoin(F.broadcast(last)).where(F.col("m") > F.col("last_m") - 12 * seasons)
    # One row per calendar month of a series, with its volumes of the last year and the year before.
    age = F.floor((F.col("last_m") - F.col("m")) / 12)
    years = recent.groupBy("uf", "product", "last_m", (F.col("m") % 12).alias("season")).agg(
        F.sum(F.when(age == 0, F.col("volume"))).alias("now"),
        F.sum(F.when(age == 1, F.col("volume"))).alias("before"))
    both = F.col("now").isNotNull() & F.col("before").isNotNull()
    basis = years.groupBy("uf", "product", "last_m").agg(
        F.sum(F.when(both, F.col("now"))).alias("now"), F.sum(F.when(both, F.col("before"))).alias("before"),
        F.avg("now").alias("level"))
    trend = F.when((F.col("now") > 0) & (F.col("before") > 0), F.col("now") / F.col("before")).otherwise(1.0)
    basis = basis.select("uf", "product", "last_m", trend.alias("trend"),
                         F.coalesce("level", F.lit(0.0)).alias("level"))

    targets = basis.select(
        "uf", "product", "trend", "level",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
        F.col("last_m"),
    ).withColumn("target_m", F.col("last_m") + F.col("horizon"))
    lagged = targets.select(
        "uf", "product", "target_m",
        F.explode(F.sequence(F.lit(1), F.lit(seasons))).alias("years_back"),
    ).withColumn("m", F.col("target_m") - 12 * F.col("years_back"))
    seasonal = lagged.join(history, ["uf", "product", "m"]).groupBy(
        "uf", "product", "target_m").agg(
        F.avg("volume").alias("seasonal_mean"), F.count(F.lit(1)).alias("history_years"))

    out = targets.join(seasonal, ["uf", "product", "target_m"], "left")
    year = F.floor(F.col("target_m") / 12).cast("int")
    month = (F.col("target_m") % 12 + 1).cast("int")
    return out.select(
        "uf", "product",
        F.make_date(year, month, F.lit(1)).alias("year_month"),
        F.col("horizon").cast("int").alias("horizon"),
        (F.coalesce(F.col("seasonal_mean"), F.col("level")) * F.col("trend")).alias(
            "forecast_volume"),
        F.coalesce(F.col("history_years"), F.lit(0)).cast("int").alias("history_years"),
        "trend",
    )
