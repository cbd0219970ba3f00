"""Jobs whose result is an estimate or a forecast, checked against exact values or held-out data."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F
from sheetfold.operators.forecast import volume_forecast
from sheetfold.plans import wide_reports, workbooks
from sheetfold.sources.tables import CacheTables


def test_approx_quantiles_are_within_their_bound(spark, data_dir):
    approx = {r["product"]: r for r in wide_reports.approx_volume_quantiles(spark, data_dir).collect()}
    volumes = defaultdict(list)
    for r in wide_reports.validated_facts(spark, data_dir).select("product", "volume").collect():
        volumes[r.product].append(r.volume)
    assert set(approx) == set(volumes)
    for product, values in volumes.items():
        n = len(values)
        row = approx[product]
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in values
            at_most = sum(1 for v in values if v <= got)
            assert abs(at_most - q * n) <= 0.01 * n + 1, (product, q, at_most, n)


def test_distinct_key_estimates_are_within_five_percent(spark, data_dir):
    from sheetfold.operators import decode

    estimates = workbooks.approx_distinct_keys_per_file(spark, data_dir).collect()
    decoded = decode.decode_caches(CacheTables.read(spark, data_dir))
    exact = {
        (r.dataset, r.file_id): (r.records, r.keys)
        for r in decode.loaded_dataset_records(decoded).groupBy("dataset", "file_id").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.struct("product", "uf", "year")).alias("keys")).collect()
    }
    assert {(r.dataset, r.file_id) for r in estimates} == set(exact)
    for r in estimates:
        records, keys = exact[(r.dataset, r.file_id)]
        assert r.records == records
        assert abs(r.keys - keys) <= 0.05 * keys


def seasonal_facts(spark, years, state="BAHIA", product="GLP"):
    """A made-up monthly series with a yearly pattern and 5% growth a year."""
    rows = []
    for y in range(2015, 2015 + years):
        for m in range(1, 13):
            level = 1000.0 * (1.05 ** (y - 2015)) * (1 + 0.3 * math.sin(2 * math.pi * m / 12))
            rows.append((dt.date(y, m, 1), state, product, "m3", level))
    return spark.createDataFrame(rows, "year_month date, uf string, product string, unit string, volume double")


def test_forecast_beats_flat_mean_on_held_out_year(spark):
    history = seasonal_facts(spark, years=5)
    held_out = {r.year_month: r.volume for r in seasonal_facts(spark, years=6).where(
        F.year("year_month") == 2020).collect()}
    forecast = {r.year_month: r.forecast_volume for r in volume_forecast(history).collect()}
    assert sorted(forecast) == sorted(held_out)
    mean = sum(r.volume for r in history.collect()) / 60
    model_error = sum(abs(forecast[k] - v) / v for k, v in held_out.items()) / 12
    flat_error = sum(abs(mean - v) / v for v in held_out.values()) / 12
    assert model_error < 0.1
    assert model_error < flat_error


def test_forecast_covers_the_same_months_and_gaps_keep_a_flat_series_flat(spark):
    """Made-up flat series: one with gaps, one that ended long ago."""
    rows = [(dt.date(y, m, 1), "ACRE", "GLP", "m3", 100.0) for y in (2018, 2019, 2020) for m in range(1, 13)
            if y != 2019 or m == 5]
    rows += [(dt.date(2001, 1, 1), "PARÁ", "GLP", "m3", 5.0), (dt.date(2019, 7, 1), "BAHIA", "GLP", "m3", 40.0)]
    facts = spark.createDataFrame(rows, "year_month date, uf string, product string, unit string, volume double")
    found = volume_forecast(facts).collect()
    expected = {dt.date(2021, m, 1) for m in range(1, 13)}
    assert {r.uf for r in found} == {"ACRE", "BAHIA"}
    assert all({r.year_month for r in found if r.uf == uf} == expected for uf in ("ACRE", "BAHIA"))
    assert all(r.forecast_volume == 100.0 for r in found if r.uf == "ACRE")
