"""Typed readers for the raw input tables.

Each table is a Parquet dataset named ``<name>.parquet`` below one data folder. Reading with a
declared schema avoids inference and lets Catalyst prune columns and push filters into the scan.

- ``drop_files``: one row per file version that arrived in the drop folder.
- ``pivot_defs``: one row per pivot table of a readable workbook.
- ``cache_fields``, ``cache_items``, ``cache_cells``: the pivot caches as extracted, not decoded.
- ``wide_reports``: decoded wide records (product, year, state, unit, twelve months, total).
- ``announcements``: queue deliveries naming file stems to load.
- ``load_ledger``: earlier load attempts per file version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH_INPUT_COLUMNS = tuple(f"month_{i:02d}" for i in range(1, 13))

SCHEMAS: dict[str, T.StructType] = {
    "drop_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("magic", T.BinaryType()),
    ]),
    "pivot_defs": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("pivot_name", T.StringType()),
        T.StructField("cache_id", T.IntegerType()),
    ]),
    "cache_fields": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("cache_id", T.IntegerType()),
        T.StructField("field_pos", T.IntegerType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("database_field", T.BooleanType()),
        T.StructField("shared_count", T.IntegerType()),
    ]),
    "cache_items": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("cache_id", T.IntegerType()),
        T.StructField("field_pos", T.IntegerType()),
        T.StructField("item_idx", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "cache_cells": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("cache_id", T.IntegerType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("field_pos", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "wide_reports": T.StructType(
        [
            T.StructField("product", T.StringType()),
            T.StructField("report_year", T.DoubleType()),
            T.StructField("state", T.StringType()),
            T.StructField("unit", T.StringType()),
        ]
        + [T.StructField(name, T.DoubleType()) for name in MONTH_INPUT_COLUMNS]
        + [
            T.StructField("total", T.DoubleType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    "announcements": T.StructType([
        T.StructField("stem", T.StringType()),
        T.StructField("announced_at", T.TimestampType()),
        T.StructField("delivery", T.IntegerType()),
    ]),
    "load_ledger": T.StructType([
        T.StructField("load_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
    ]),
    "workbook_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "official_states": T.StructType([
        T.StructField("state_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class CacheTables:
    """The extracted contents of the drop folder: listing, pivots and pivot caches."""

    drop_files: DataFrame
    pivot_defs: DataFrame
    cache_fields: DataFrame
    cache_items: DataFrame
    cache_cells: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "CacheTables":
        return cls(
            drop_files=read_table(spark, root, "drop_files"),
            pivot_defs=read_table(spark, root, "pivot_defs"),
            cache_fields=read_table(spark, root, "cache_fields"),
            cache_items=read_table(spark, root, "cache_items"),
            cache_cells=read_table(spark, root, "cache_cells"),
        )

    def restricted_to(self, lowest: int | None, highest: int | None) -> "CacheTables":
        """The same tables filtered to a range of file ids; without bounds, to no file.

        The range reaches the Parquet scans as a pushed filter, so row groups of files outside it are
        skipped by their statistics instead of being read and joined away.
        """
        keep = F.lit(False) if lowest is None else F.col("file_id").between(lowest, highest)
        return CacheTables(self.drop_files.where(keep), self.pivot_defs.where(keep),
                           self.cache_fields.where(keep), self.cache_items.where(keep),
                           self.cache_cells.where(keep))

    def with_listing(self, drop_files: DataFrame) -> "CacheTables":
        """The same caches with another listing, e.g. one micro-batch of arrivals."""
        return CacheTables(drop_files, self.pivot_defs, self.cache_fields, self.cache_items,
                           self.cache_cells)
