"""The drop folder: which file versions a load may take, their versions and announcements.

The listing holds one row per file version (path, modification time, length, leading bytes).
A file version is identified by ``file_id``; a path replaced by newer content gets a new row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions import paths

DEFAULT_DROP_FOLDER = "/data/drop/"


def classify_files(drop_files: DataFrame, drop_folder: str = DEFAULT_DROP_FOLDER) -> DataFrame:
    """Listing with name, stem, extension, format and the listing flags of every file version."""
    name = paths.file_name(F.col("path"))
    return drop_files.withColumn("_name", name).select(
        "file_id", "path", "modification_time", "length", "magic",
        paths.stem(F.col("_name")).alias("stem"),
        paths.extension(F.col("_name")).alias("extension"),
        paths.detected_format(F.col("magic")).alias("format"),
        (paths.in_folder(F.col("path"), drop_folder) & ~paths.is_hidden(F.col("_name"))
         & (F.col("length") > 0)).alias("visible"),
        paths.has_workbook_extension(F.col("_name")).alias("workbook_name"),
    )


def list_drop_folder(drop_files: DataFrame, drop_folder: str = DEFAULT_DROP_FOLDER) -> DataFrame:
    """File versions a load may take: visible, directly in the folder, with a workbook extension."""
    return classify_files(drop_files, drop_folder).where(
        F.col("visible") & F.col("workbook_name")
    ).select("file_id", "path", "stem", "extension", "modification_time", "length", "format")


def workbook_files(drop_files: DataFrame, drop_folder: str = DEFAULT_DROP_FOLDER) -> DataFrame:
    """Listed versions whose signature is a zip container, the only format that is decoded."""
    return list_drop_folder(drop_files, drop_folder).where(F.col("format") == "xlsx")


def file_versions(drop_files: DataFrame) -> DataFrame:
    """Number the versions of each path by modification time (ties by file_id) and mark the latest."""
    order = Window.partitionBy("path").orderBy("modification_time", "file_id")
    counts = drop_files.groupBy("path").agg(F.count(F.lit(1)).cast("int").alias("versions"))
    return drop_files.select(
        "file_id", "path", "modification_time",
        F.row_number().over(order).cast("int").alias("version"),
    ).join(counts, "path").select(
        "file_id", "path", "modification_time", "version", "versions",
        (F.col("version") == F.col("versions")).alias("is_latest"),
    )


def versions_to_load(drop_files: DataFrame, ledger: DataFrame,
                     drop_folder: str = DEFAULT_DROP_FOLDER) -> DataFrame:
    """Listed versions with no successful load in the ledger, matched on path, time and length.

    A file dropped again under a loaded name has another modification time or length, so it is
    still to load; versions whose ledger rows all failed are retried.
    """
    loaded = ledger.where(F.col("outcome") == "loaded").select(
        "path", "modification_time", "length")
    return list_drop_folder(drop_files, drop_folder).join(
        loaded, ["path", "modification_time", "length"], "left_anti"
    ).select("file_id", "path", "modification_time", "length")


def announced_stems(announcements: DataFrame) -> DataFrame:
    """Distinct announced stems with their first announcement and number of deliveries."""
    return announcements.groupBy("stem").agg(
        F.min("announced_at").alias("first_announced_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def match_requested_files(announcements: DataFrame, drop_files: DataFrame,
                          drop_folder: str = DEFAULT_DROP_FOLDER) -> DataFrame:
    """For each announced stem, the newest workbook version that existed when it was first announced."""
    stems = announced_stems(announcements).select("stem", "first_announced_at")
    candidates = workbook_files(drop_files, drop_folder).select(
        "stem", "file_id", "path", "modification_time")
    best = F.max(F.struct("modification_time", "file_id", "path"))
    return stems.join(candidates, "stem").where(
        F.col("modification_time") <= F.col("first_announced_at")
    ).groupBy("stem", "first_announced_at").agg(best.alias("_best")).select(
        "stem", "first_announced_at", F.col("_best.file_id").alias("file_id"),
        F.col("_best.path").alias("path"))


def missing_requested_files(announcements: DataFrame, drop_files: DataFrame,
                            drop_folder: str = DEFAULT_DROP_FOLDER) -> DataFrame:
    """Announced stems with no workbook to load, reported instead of stopping the consumer."""
    matched = match_requested_files(announcements, drop_files, drop_folder).select("stem")
    return announced_stems(announcements).join(matched, "stem", "left_anti").select(
        "stem", "first_announced_at", "deliveries")


def redelivered_announcements(announcements: DataFrame) -> DataFrame:
    """Stems the queue delivered more than once."""
    return announcements.groupBy("stem").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("announced_at", "delivery").alias("distinct_rows"),
        F.max("delivery").alias("max_delivery"),
        F.min("announced_at").alias("first_announced_at"),
        F.max("announced_at").alias("last_announced_at"),
    ).where(F.col("deliveries") > 1)


def load_status_by_day(drop_files: DataFrame, status: DataFrame) -> DataFrame:
    """Per arrival day (UTC date of the modification time) and status: versions, bytes, failures."""
    return drop_files.select("file_id", F.to_date("modification_time").alias("day"), "length").join(
        status.select("file_id", "status", "reason"), "file_id"
    ).groupBy("day", "status").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("length").alias("bytes"),
        F.count_distinct("reason").alias("reasons"),
    )


def trace_deliveries(drop_files: DataFrame, announcements: DataFrame, ledger: DataFrame,
                     drop_folder: str = DEFAULT_DROP_FOLDER) -> DataFrame:
    """How far each workbook version came: ``loaded``, ``failed``, ``announced`` or ``stranded``.

    An announcement belongs to the newest version of its stem that had arrived by then. Both are put in
    one order of time per stem, so that no announcement is paired with every version of its stem.
    """
    versions = workbook_files(drop_files, drop_folder)
    arrivals = versions.select("stem", F.col("modification_time").alias("at"), "file_id", F.lit(False).alias("announced"))
    calls = announcements.select("stem", F.col("announced_at").alias("at")).distinct().select(
        "stem", "at", F.lit(None).cast("bigint").alias("file_id"), F.lit(True).alias("announced"))
    so_far = Window.partitionBy("stem").orderBy("at", F.col("file_id").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    announced = arrivals.unionByName(calls).select(
        "at", "announced", F.last("file_id", ignorenulls=True).over(so_far).alias("file_id")).where(
        "announced AND file_id IS NOT NULL").groupBy("file_id").agg(F.min("at").alias("first_announced_at"))
    loads = ledger.groupBy("path", "modification_time", "length").agg(
        F.min(F.when(F.col("outcome") == "loaded", F.col("loaded_at"))).alias("loaded_at"),
        F.lit(True).alias("tried"))
    progress = (F.when(F.col("loaded_at").isNotNull(), "loaded").when(F.col("tried"), "failed")
                .when(F.col("first_announced_at").isNotNull(), "announced").otherwise("stranded"))
    return versions.join(announced, "file_id", "left").join(
        loads, ["path", "modification_time", "length"], "left").select(
        "file_id", "path", "modification_time", "first_announced_at", "loaded_at", progress.alias("progress"))
