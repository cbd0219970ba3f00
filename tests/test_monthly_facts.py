"""The fill-check-unpivot transform on hand-made wide records, including awkward ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetfold.operators import wide
from sheetfold.sources.tables import SCHEMAS

NAN = float("nan")
BASE = [float(m) for m in range(1, 13)]
LOAD = int(dt.datetime(2024, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc).timestamp())


def record(months=None, total=78.0, year=2020.0, state="SÃO PAULO", unit="m3", product="GASOLINA C"):
    """A wide record made up for the test: months 1..12 adding up to 78 unless overridden."""
    months = BASE if months is None else months
    return (product, year, state, unit, *months, total, None)


def wide_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["wide_reports"])


def facts_of(spark, rows, tolerance=None):
    return wide.monthly_facts(wide.from_wide_reports(wide_df(spark, rows)), LOAD, tolerance)


def rejects_of(spark, rows):
    return wide.monthly_rejects(wide.from_wide_reports(wide_df(spark, rows)))


def test_balanced_record_gives_twelve_dated_facts(spark):
    rows = facts_of(spark, [record()]).orderBy("year_month").collect()
    assert [r.year_month for r in rows] == [dt.date(2020, m, 1) for m in range(1, 13)]
    assert [r.volume for r in rows] == BASE
    assert {r.created_at for r in rows} == {dt.datetime(2024, 5, 6, 7, 8, 9)}
    assert len({r.id for r in rows}) == 12


@pytest.mark.parametrize("case, rows, facts, rejects", [
    ("wrong total", [record(total=79.0)], 0, 1),
    ("missing month null", [record(BASE[:11] + [None], total=66.0)], 12, 0),
    ("missing month nan", [record(BASE[:11] + [NAN], total=66.0)], 12, 0),
    ("empty year", [record([None] * 12, total=0.0)], 12, 0),
    ("missing total", [record(total=None)], 0, 1),
    ("nan total", [record(total=NAN)], 0, 1),
    ("rounding", [record([0.1, 0.2] + [0.0] * 10, total=0.3)], 0, 1),
    ("negative", [record([-1.0] + BASE[1:], total=76.0)], 12, 0),
    ("swapped", [record([2.0, 1.0] + BASE[2:])], 12, 0),
    ("duplicate", [record(), record()], 24, 0),
])
def test_each_record_goes_to_one_side(spark, case, rows, facts, rejects):
    assert facts_of(spark, rows).count() == facts, case
    assert rejects_of(spark, rows).count() == rejects, case


def test_missing_month_becomes_zero_fact(spark):
    rows = facts_of(spark, [record(BASE[:11] + [None], total=66.0)]).where(
        F.month("year_month") == 12).collect()
    assert rows[0].volume == 0.0


@pytest.mark.parametrize("year, expected", [
    (2020.9, 2020), (None, None), (NAN, None), (20.0, None), (10000.0, None), (999.5, None),
])
def test_year_truncates_or_gives_null_date(spark, year, expected):
    rows = facts_of(spark, [record(year=year)]).collect()
    assert len(rows) == 12
    assert {r.year_month.year if r.year_month else None for r in rows} == {expected}


def test_text_is_kept_unchanged(spark):
    rows = facts_of(spark, [record(state=" SÃO PAULO ", unit=None)]).collect()
    assert {r.uf for r in rows} == {" SÃO PAULO "}
    assert {r.unit for r in rows} == {None}


def test_tolerance_accepts_rounding_but_not_missing_total(spark):
    rows = [record([0.1, 0.2] + [0.0] * 10, total=0.3), record(total=None)]
    assert facts_of(spark, rows, tolerance=1e-6).count() == 12


def test_rejects_are_zero_filled_and_keep_total(spark):
    row = rejects_of(spark, [record(BASE[:11] + [NAN], total=None)]).first()
    assert row.Dez == 0.0 and row.total is None and row.validy == 0
    assert list(rejects_of(spark, [record(total=1.0)]).columns) == list(wide.REJECT_COLUMNS)


def test_reject_reasons(spark):
    rows = [record(total=None), record([0.1, 0.2] + [0.0] * 10, total=0.3), record(total=1.0)]
    reasons = wide.reject_reasons(wide.from_wide_reports(wide_df(spark, rows)))
    got = sorted((r.reason, r.difference) for r in reasons.collect())
    assert got[0] == ("mismatch", -77.0)
    assert got[1][0] == "missing_total" and got[1][1] is None
    assert got[2][0] == "rounding" and abs(got[2][1]) < 1e-6


month_value = st.one_of(st.none(), st.just(NAN), st.integers(-5, 1000).map(float))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.lists(month_value, min_size=12, max_size=12),
                          st.one_of(st.none(), st.just(NAN), st.integers(0, 12000).map(float)),
                          st.booleans()), min_size=1, max_size=12))
def test_row_conservation(spark, generated):
    rows = []
    for months, total, use_sum in generated:
        if use_sum:
            total = float(sum(0.0 if (m is None or math.isnan(m)) else m for m in months))
        rows.append(record(months, total=total))
    facts = facts_of(spark, rows).count()
    rejects = rejects_of(spark, rows).count()
    assert facts == 12 * (len(rows) - rejects)
