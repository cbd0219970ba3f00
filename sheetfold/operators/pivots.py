"""Which pivot cache holds each dataset of a workbook, and how that cache is laid out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.datasets import DATASETS, EXPECTED_FIELDS, REPORT_SHEET
from sheetfold.operators.files import DEFAULT_DROP_FOLDER, workbook_files
from sheetfold.sources.tables import CacheTables


def _dataset_rows() -> Column:
    return F.explode(F.array(*[
        F.struct(F.lit(d.name).alias("dataset"), F.lit(d.pivot_name).alias("pivot_name"))
        for d in DATASETS
    ])).alias("_d")


def select_pivots(tables: CacheTables, drop_folder: str = DEFAULT_DROP_FOLDER) -> DataFrame:
    """One row per readable workbook and dataset with the cache behind the dataset's pivot.

    The pivot must be on sheet ``Plan1`` under its exact name; ``cache_id`` is NULL otherwise.
    A pivot of the same name on another sheet is ignored, and two pivots may share a cache.
    """
    readable = workbook_files(tables.drop_files, drop_folder).select("file_id").join(
        tables.pivot_defs.select("file_id"), "file_id", "left_semi")
    wanted = readable.select("file_id", _dataset_rows()).select(
        "file_id", "_d.dataset", "_d.pivot_name")
    on_sheet = tables.pivot_defs.where(F.col("sheet") == REPORT_SHEET).select(
        "file_id", "pivot_name", "cache_id")
    return wanted.join(on_sheet, ["file_id", "pivot_name"], "left").select(
        "file_id", "dataset", "cache_id")


def selected_caches(selection: DataFrame) -> DataFrame:
    """Distinct selected caches, with the datasets that read each (one or both)."""
    return selection.where(F.col("cache_id").isNotNull()).groupBy("file_id", "cache_id").agg(
        F.sort_array(F.collect_set("dataset")).alias("datasets"))


def _folded(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def pivot_name_mismatches(tables: CacheTables, drop_folder: str = DEFAULT_DROP_FOLDER) -> DataFrame:
    """Pivots that would have matched a missing dataset but for spacing or case in sheet or name."""
    missing = select_pivots(tables, drop_folder).where(F.col("cache_id").isNull()).select(
        "file_id", "dataset")
    pivot_of = F.create_map(*[F.lit(x) for d in DATASETS for x in (d.name, d.pivot_name)])
    wanted = missing.withColumn("wanted_pivot", pivot_of[F.col("dataset")])
    return wanted.join(tables.pivot_defs, "file_id").where(
        (_folded(F.col("sheet")) == _folded(F.lit(REPORT_SHEET)))
        & (_folded(F.col("pivot_name")) == _folded(F.col("wanted_pivot")))
    ).select("file_id", "dataset", "sheet", "pivot_name", "cache_id")


def field_layout_report(tables: CacheTables, drop_folder: str = DEFAULT_DROP_FOLDER) -> DataFrame:
    """How each selected cache's fields differ from the expected layout: missing, extra, order."""
    caches = selected_caches(select_pivots(tables, drop_folder)).select("file_id", "cache_id")
    fields = tables.cache_fields.join(caches, ["file_id", "cache_id"], "left_semi")
    per_cache = fields.groupBy("file_id", "cache_id").agg(
        F.sort_array(F.collect_list(F.struct("field_pos", "field_name"))).alias("_fields"))
    expected = F.array(*[F.lit(n) for n in EXPECTED_FIELDS])
    names = F.transform(F.col("_fields"), lambda f: f["field_name"])
    present_in_cache_order = F.filter(names, lambda n: F.array_contains(expected, n))
    present_in_expected_order = F.filter(expected, lambda n: F.array_contains(names, n))
    return per_cache.select(
        "file_id", "cache_id",
        F.filter(expected, lambda n: ~F.array_contains(names, n)).alias("missing"),
        F.filter(names, lambda n: ~F.array_contains(expected, n)).alias("extra"),
        (present_in_cache_order == present_in_expected_order).alias("in_order"),
    )


def empty_caches(tables: CacheTables, drop_folder: str = DEFAULT_DROP_FOLDER) -> DataFrame:
    """Selected caches that have fields but no records: they load nothing, without an error."""
    selection = select_pivots(tables, drop_folder).where(F.col("cache_id").isNotNull())
    with_cells = tables.cache_cells.select("file_id", "cache_id").distinct()
    field_counts = tables.cache_fields.groupBy("file_id", "cache_id").agg(
        F.count(F.lit(1)).alias("fields"))
    return selection.join(with_cells, ["file_id", "cache_id"], "left_anti").join(
        field_counts, ["file_id", "cache_id"], "left"
    ).select("file_id", "dataset", "cache_id",
             F.coalesce(F.col("fields"), F.lit(0)).cast("long").alias("fields"))
