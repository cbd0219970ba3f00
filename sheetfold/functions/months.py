"""Month columns, the total check and the monthly date of a wide record."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month column names of the reports and of the reject tables, January to December.
MONTH_LABELS = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")

# Years that give a proper date; others load with a null year_month.
MIN_YEAR = 1000
MAX_YEAR = 9999


def is_missing(c: Column) -> Column:
    """True for NULL and NaN, the two ways a cell can be absent."""
    return c.isNull() | F.isnan(c)


def fill_zero(c: Column) -> Column:
    """A month with NULL or NaN becomes 0; any other value, -0.0 included, is kept."""
    return F.when(is_missing(c), F.lit(0.0)).otherwise(c)


def calendar_sum(months: list[Column]) -> Column:
    """Left fold of double additions in calendar order, the order the total check uses."""
    return reduce(lambda acc, c: acc + c, months)


def total_matches(month_sum: Column, total: Column, tolerance: float | None = None) -> Column:
    """Whether a record's months add up to its total.

    A NULL or NaN total never matches. Without a tolerance the comparison is exact double
    equality; with one it is ``|sum - total| <= tolerance``, an absolute bound never scaled by
    the total.
    """
    present = total.isNotNull() & ~F.isnan(total)
    if tolerance is None:
        return present & (month_sum == total)
    return present & (F.abs(month_sum - total) <= F.lit(float(tolerance)))


def proper_year(year: Column) -> Column:
    """The year truncated toward zero as an int, or NULL unless it lies in 1000 to 9999."""
    ok = year.isNotNull() & ~F.isnan(year) & (year >= MIN_YEAR) & (year < MAX_YEAR + 1)
    return F.when(ok, F.floor(year).cast("int"))


def first_of_month(year: Column, month: Column) -> Column:
    """First day of ``month`` in ``year`` (a double), NULL when the year gives no proper date."""
    y = proper_year(year)
    return F.when(y.isNotNull(), F.make_date(y, month, F.lit(1)))


def month_index(year_month: Column) -> Column:
    """Months since year 0, so that calendar months can be ranged over in windows."""
    return F.year(year_month) * 12 + F.month(year_month) - 1


def unpivot_months(month_values: list[Column]) -> Column:
    """A generator expression giving one ``(month, volume)`` row per calendar month."""
    return F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("month"), v.cast("double").alias("volume"))
        for i, v in enumerate(month_values)
    ]))
