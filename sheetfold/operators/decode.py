"""Decoding pivot caches: cells to values, values to wide records, and per-file load checks.

A cache stores each record as positional cells. A cell tagged ``x`` holds an index into its
field's dictionary of shared items; other cells hold their value inline (``n`` number, ``s``
text, ``e`` error, ``b`` boolean) or nothing (``m``). Decoding is one join of the cells to the
dictionary entries, and assembling records is one aggregation per record.

Scale notes. ``cache_cells`` is by far the largest table and one consolidated workbook may hold
a large share of it, so:

- lists of caches are sent to every task, two numbers for each cache: dealt out by cache, all cells or
  records of a large workbook would go to one task;
- dictionaries are joined with plain equi-joins; adaptive execution broadcasts them when their measured
  size is under the broadcast limit and otherwise splits skewed partitions;
- cells that hold no index get a negative, record-specific join key instead of NULL, so that
  in a shuffled join they spread over partitions instead of piling into one;
- per-record and per-cache results are aggregations, combined map-side before any shuffle, and
  file-level checks run on per-cache summaries, never by joining every record to its file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.datasets import NON_NUMBER_TAGS, NUMBER_FIELDS, TEXT_FIELDS
from sheetfold.functions.months import MONTH_LABELS
from sheetfold.operators.files import DEFAULT_DROP_FOLDER, classify_files
from sheetfold.operators.pivots import select_pivots, selected_caches
from sheetfold.session import in_every_task, new_work_dir
from sheetfold.sources.tables import CacheTables

RECORD_KEY = ("file_id", "cache_id", "record_no")
WIDE_COLUMNS = ("product", "year", "uf", "unit", *MONTH_LABELS, "total")


def decode_cache_cells(cells: DataFrame, fields: DataFrame, items: DataFrame) -> DataFrame:
    """Decoded cells: field name, decoded value and how it decoded (item, missing_item,
    bad_index, missing or inline). ``raw_value`` keeps the cell's own text."""
    index = F.when(F.col("tag") == "x", F.col("value").try_cast("int"))
    # Cells with no usable index never match an item (indexes are >= 0); a negative key unique
    # to the record keeps them spread over partitions when the join is shuffled.
    join_index = F.coalesce(index.cast("long"), -1 - F.col("record_no"))
    keyed = cells.select(*RECORD_KEY, "field_pos", "tag", F.col("value").alias("raw_value"),
                         join_index.alias("_idx"))
    dictionary = items.select(
        "file_id", "cache_id", "field_pos", F.col("item_idx").cast("long").alias("_idx"),
        F.col("tag").alias("_item_tag"), F.col("value").alias("_item_value"))
    names = fields.select("file_id", "cache_id", "field_pos", "field_name")
    joined = keyed.join(dictionary, ["file_id", "cache_id", "field_pos", "_idx"], "left").join(
        names, ["file_id", "cache_id", "field_pos"], "left")
    is_index = F.col("tag") == "x"
    found = F.col("_item_tag").isNotNull()
    decode = (
        F.when(is_index & found & (F.col("_item_tag") == "m"), "missing_item")
        .when(is_index & found, "item")
        .when(is_index, "bad_index")
        .when(F.col("tag") == "m", "missing")
        .otherwise("inline")
    )
    value = (
        F.when(is_index & found & (F.col("_item_tag") != "m"), F.col("_item_value"))
        .when(is_index | (F.col("tag") == "m"), F.lit(None).cast("string"))
        .otherwise(F.col("raw_value"))
    )
    return joined.select(*RECORD_KEY, "field_pos", "field_name", "tag", value.alias("value"),
                         decode.alias("decode"), "raw_value")


def _record() -> Column:
    """The key of a record as one value.

    Grouped by the three columns, cells that a join has dealt out by cache would stay where they are, and
    one task would assemble a whole workbook however large it is.
    """
    return F.struct(*RECORD_KEY).alias("record")


def assemble_records(decoded: DataFrame) -> DataFrame:
    """One wide row per cache record, with the checks that can fail its file.

    Columns: file_id, cache_id, record_no, product, year, uf, unit, Jan..Dez, total, cells,
    bad_index_cells, bad_number_cells.
    """
    name = F.col("field_name")
    text = [F.max(F.when(name == f, F.col("value"))).alias(c) for f, c in TEXT_FIELDS.items()]
    numbers = [F.max(F.when(name == f, F.col("value").try_cast("double"))).alias(c)
               for f, c in NUMBER_FIELDS.items()]
    bad_number = name.isin(*NUMBER_FIELDS) & F.col("tag").isin(*NON_NUMBER_TAGS)
    return decoded.groupBy(_record()).agg(
        *text, *numbers,
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("decode") == "bad_index", True)).alias("bad_index_cells"),
        F.count(F.when(bad_number, True)).alias("bad_number_cells"),
    ).select("record.*", *WIDE_COLUMNS, "cells", "bad_index_cells", "bad_number_cells")


def database_field_counts(fields: DataFrame) -> DataFrame:
    """Number of fields with cells per cache: what every record should hold."""
    return fields.groupBy("file_id", "cache_id").agg(
        F.count(F.when(F.col("database_field"), True)).alias("expected"))


@dataclass(frozen=True)
class DecodedCaches:
    """Lazy building blocks of every cache-based job, derived from one set of tables."""

    tables: CacheTables
    selection: DataFrame
    caches: DataFrame
    cells: DataFrame
    records: DataFrame
    cache_checks: DataFrame
    status: DataFrame

    def with_records(self, records: DataFrame,
                     drop_folder: str = DEFAULT_DROP_FOLDER) -> "DecodedCaches":
        """The same plan reading records from a written copy; checks and status follow it."""
        checks = summarize_caches(records, self.tables.cache_fields)
        status = ingest_status(self.tables, self.selection, checks, drop_folder)
        return DecodedCaches(self.tables, self.selection, self.caches, self.cells, records,
                             checks, status)

    def materialized(self, drop_folder: str = DEFAULT_DROP_FOLDER) -> "DecodedCaches":
        """Write the assembled records once so that the cells are decoded once.

        File checks, status and record-level outputs all read the records; without a written
        copy each of them would decode the whole cell table again. The copy is a Parquet table in
        a fresh folder below the session's shared checkpoint folder, which cuts the lineage.
        """
        spark = self.records.sparkSession
        path = new_work_dir(spark, "records")
        self.records.write.parquet(path)
        written = spark.read.schema(self.records.schema).parquet(path)
        return self.with_records(written, drop_folder)

def decode_caches(tables: CacheTables, drop_folder: str = DEFAULT_DROP_FOLDER) -> DecodedCaches:
    selection = select_pivots(tables, drop_folder)
    caches = selected_caches(selection)
    cells = tables.cache_cells.join(in_every_task(caches.select("file_id", "cache_id")),
                                    ["file_id", "cache_id"], "left_semi")
    decoded = decode_cache_cells(cells, tables.cache_fields, tables.cache_items)
    records = assemble_records(decoded)
    cache_checks = summarize_caches(records, tables.cache_fields)
    status = ingest_status(tables, selection, cache_checks, drop_folder)
    return DecodedCaches(tables, selection, caches, decoded, records, cache_checks, status)


def summarize_caches(records: DataFrame, fields: DataFrame) -> DataFrame:
    """Per cache with records: record count, fewest cells, and whether any check failed."""
    per_cache = records.groupBy("file_id", "cache_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("cells").alias("min_cells"),
        F.sum("bad_index_cells").alias("bad_index_cells"),
        F.sum("bad_number_cells").alias("bad_number_cells"),
    )
    return per_cache.join(database_field_counts(fields), ["file_id", "cache_id"], "left").select(
        "file_id", "cache_id", "records",
        (F.col("bad_index_cells") > 0).alias("has_bad_index"),
        (F.col("min_cells") < F.coalesce(F.col("expected"), F.lit(0))).alias("has_ragged"),
        (F.col("bad_number_cells") > 0).alias("has_bad_number"),
    )


def ingest_status(tables: CacheTables, selection: DataFrame, cache_checks: DataFrame,
                  drop_folder: str = DEFAULT_DROP_FOLDER) -> DataFrame:
    """Status of every arrived file version: not_listed, ignored, unsupported_format, failed
    (with its first reason) or loaded."""
    files = classify_files(tables.drop_files, drop_folder)
    with_pivots = tables.pivot_defs.select("file_id").distinct().withColumn("_pivots", F.lit(True))
    per_file = selection.join(cache_checks, ["file_id", "cache_id"], "left").groupBy("file_id").agg(
        F.max(F.col("cache_id").isNull()).alias("pivot_missing"),
        F.max(F.coalesce(F.col("has_bad_index"), F.lit(False))).alias("bad_index"),
        F.max(F.coalesce(F.col("has_ragged"), F.lit(False))).alias("ragged_record"),
        F.max(F.coalesce(F.col("has_bad_number"), F.lit(False))).alias("bad_number"),
    )
    joined = files.join(with_pivots, "file_id", "left").join(per_file, "file_id", "left")
    reason = (
        F.when(F.col("_pivots").isNull(), "unreadable")
        .when(F.col("pivot_missing"), "pivot_missing")
        .when(F.col("bad_index"), "bad_index")
        .when(F.col("ragged_record"), "ragged_record")
        .when(F.col("bad_number"), "bad_number")
    )
    status = (
        F.when(~F.col("visible"), "not_listed")
        .when(~F.col("workbook_name"), "ignored")
        .when(F.col("format") != "xlsx", "unsupported_format")
        .when(reason.isNotNull(), "failed")
        .otherwise("loaded")
    )
    return joined.select(
        "file_id", "path", status.alias("status"),
        F.when(status == "failed", reason).alias("reason"))


def loaded_dataset_records(decoded: DecodedCaches) -> DataFrame:
    """Wide records of both datasets of every loaded file, keyed by dataset, file and record."""
    loaded = decoded.status.where(F.col("status") == "loaded").select("file_id")
    caches = decoded.caches.join(loaded, "file_id", "left_semi")
    return decoded.records.join(in_every_task(caches), ["file_id", "cache_id"]).select(
        F.explode("datasets").alias("dataset"), "file_id", "record_no", *WIDE_COLUMNS)


def read_pivot_cache(decoded: DecodedCaches, dataset: str) -> DataFrame:
    """Decoded wide records behind one dataset's pivot, for every workbook whose cache is clean.

    A file gives no rows when the pivot is missing or its cache has a bad index, a ragged
    record or a non-number in a number field; the other dataset's cache does not matter here.
    """
    chosen = decoded.selection.where(
        (F.col("dataset") == dataset) & F.col("cache_id").isNotNull()).select("file_id", "cache_id")
    clean = decoded.cache_checks.where(
        ~F.col("has_bad_index") & ~F.col("has_ragged") & ~F.col("has_bad_number")
    ).select("file_id", "cache_id")
    caches = chosen.join(clean, ["file_id", "cache_id"], "left_semi")
    return decoded.records.join(in_every_task(caches), ["file_id", "cache_id"], "left_semi").select(
        "file_id", "record_no", *WIDE_COLUMNS)


def decoded_selected_cells(decoded: DecodedCaches) -> DataFrame:
    """Decoded cells of the selected caches in the decode_cells report layout."""
    return decoded.cells.select(*RECORD_KEY, "field_pos", "field_name", "tag", "value", "decode")


def fatal_cells(decoded: DecodedCaches) -> DataFrame:
    """Cells that make a workbook fail: bad indexes, and non-numbers in number fields."""
    problem = (
        F.when(F.col("decode") == "bad_index", "bad_index")
        .when(F.col("field_name").isin(*NUMBER_FIELDS) & F.col("tag").isin(*NON_NUMBER_TAGS),
              "bad_number")
    )
    return decoded.cells.select(
        *RECORD_KEY, "field_pos", "field_name", "tag", F.col("raw_value").alias("value"),
        problem.alias("problem"),
    ).where(F.col("problem").isNotNull())


def ragged_records(decoded: DecodedCaches) -> DataFrame:
    """Records with fewer cells than their cache has database fields."""
    ragged_caches = decoded.cache_checks.where(F.col("has_ragged")).select("file_id", "cache_id")
    expected = database_field_counts(decoded.tables.cache_fields).join(
        ragged_caches, ["file_id", "cache_id"], "left_semi")
    return decoded.records.join(in_every_task(expected), ["file_id", "cache_id"]).where(
        F.col("cells") < F.col("expected")
    ).select(*RECORD_KEY, F.col("cells").cast("int").alias("cells"),
             F.col("expected").cast("int").alias("expected"))


def decode_summary_by_file(decoded: DecodedCaches) -> DataFrame:
    """Per file and dataset, how the cells of its cache decoded, and its record count."""
    kinds = ("item", "inline", "missing", "missing_item", "bad_index")
    per_record = decoded.cells.groupBy(_record()).agg(
        *[F.count_if(F.col("decode") == k).alias(f"{k}_cells") for k in kinds])
    columns = ["records", *[f"{k}_cells" for k in kinds]]
    per_cache = per_record.withColumn("records", F.lit(1)).groupBy("record.file_id", "record.cache_id").agg(
        *[F.sum(c).alias(c) for c in columns])
    return decoded.selection.where(F.col("cache_id").isNotNull()).join(
        per_cache, ["file_id", "cache_id"], "left"
    ).select("file_id", "dataset",
             *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns])
