"""Load raw workbooks as they arrive: from a growing table of files, or from a folder that people drop them in.

Both run the batch load of ``drop_stream`` on the pivot caches extracted from each batch's files, under the
batch's own load key, so a batch that is run again after a stop replaces what it wrote before.

A real folder needs more than Spark's file stream, which never takes a path twice. Here the stream is only a
clock. At each tick the folder is listed and the versions to take are written down before anything else; then
they move to another folder and are loaded from there. A tick that is run again after a stop goes by the list it
wrote: it moves what has not moved yet and loads the same versions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetfold.operators.files import DEFAULT_DROP_FOLDER, classify_files
from sheetfold.sinks.moves import move_file, qualified_folder
from sheetfold.sinks.tables import ParquetTarget
from sheetfold.sources.tables import SCHEMAS
from sheetfold.sources.workbooks import extract_stored_workbooks, file_versions_in
from sheetfold.streaming.drop_stream import TRIGGER_INTERVAL, batch_load_key, load_batch

TAKEN_TABLE = "taken_workbooks"
TAKEN_SCHEMA = "file_id bigint, path string, modification_time timestamp, length bigint, modified_ms bigint"
# Files moved and loaded at one tick at most; the others wait for the next one.
FILES_PER_TICK = 1000


@dataclass
class WorkbookLoader:
    """The ``foreachBatch`` body over ``workbook_files``: load the files of one micro-batch from their bytes."""

    target: ParquetTarget
    staging_root: str
    drop_folder: str = DEFAULT_DROP_FOLDER
    batches: list[int] = field(default_factory=list)

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        staging = f"{self.staging_root}/batch"
        tables = extract_stored_workbooks(files, f"{staging}/extract")
        load_batch(files.sparkSession, tables, self.target, batch_load_key(batch_id), staging, self.drop_folder)
        self.batches.append(batch_id)


@dataclass
class FolderLoader:
    """The ``foreachBatch`` body of a clock: take the workbooks waiting in ``folder`` and load them.

    Files named like workbooks move to ``taken_folder`` under their own names, whether or not they can be loaded;
    the status table says why one could not. Other files stay. An earlier file of the same name makes room for a
    new one by moving to ``earlier/<load_key>`` below ``taken_folder``.
    """

    folder: str
    taken_folder: str
    target: ParquetTarget
    staging_root: str
    files_per_tick: int = FILES_PER_TICK

    def __call__(self, tick: DataFrame, batch_id: int) -> None:
        spark, key = tick.sparkSession, batch_load_key(batch_id)
        files = self.taken(spark, key)
        if not files:
            return
        places = [move_file(spark, f.path, self.taken_folder, key, (f.length, f.modified_ms)) for f in files]
        loader = WorkbookLoader(self.target, self.staging_root, qualified_folder(spark, self.folder))
        loader(self.contents(spark, files, places), batch_id)

    def taken(self, spark: SparkSession, key: str) -> list[Row]:
        """The file versions of this tick, as an earlier attempt wrote them down or else as they wait now."""
        def noted() -> list[Row]:
            return self.target.read(spark, TAKEN_TABLE, TAKEN_SCHEMA).where(F.col("load_key") == key).collect()

        if files := noted():
            return files
        waiting = file_versions_in(spark, self.folder)
        named = classify_files(waiting.withColumn("magic", F.lit(None).cast("binary")),
                               qualified_folder(spark, self.folder)).where(F.col("visible") & F.col("workbook_name"))
        chosen = waiting.join(named.select("file_id"), "file_id", "left_semi").orderBy(
            "modification_time", "path").limit(self.files_per_tick)
        # The time is kept in milliseconds as well, as file systems give it.
        noting = chosen.withColumn("modified_ms", F.unix_millis("modification_time")).collect()
        if noting:
            self.target.append(spark.createDataFrame(noting, TAKEN_SCHEMA), TAKEN_TABLE, key)
        return noting

    def contents(self, spark: SparkSession, files: list[Row], places: list[str]) -> DataFrame:
        """The moved files with the ids, paths and times that they had in the folder."""
        names = spark.createDataFrame([(f.file_id, f.path, f.modification_time, f.path.rpartition("/")[2]) for f in files],
                                      "file_id bigint, path string, modification_time timestamp, name string")
        # Paths to read are patterns, so signs with a meaning there are escaped.
        patterns = [re.sub(r"([\\*?\[\]{}])", r"\\\1", place) for place in places]
        moved = spark.read.format("binaryFile").load(patterns).select(
            F.regexp_extract("path", "([^/]*)$", 1).alias("name"), "content")
        return moved.join(F.broadcast(names), "name").select(*SCHEMAS["workbook_files"].names)


def start_table_stream(spark: SparkSession, files_path: str, loader: WorkbookLoader, checkpoint: str,
                       interval: str = TRIGGER_INTERVAL, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load the rows of ``files_path``, a folder or glob of ``workbook_files`` Parquet files, as they arrive."""
    reader = spark.readStream.schema(SCHEMAS["workbook_files"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(files_path).writeStream.foreachBatch(loader).option(
        "checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def start_folder_watch(spark: SparkSession, loader: FolderLoader, checkpoint: str, available_now: bool = False,
                       interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    """Take waiting workbooks at every ``interval``, or once (``available_now``)."""
    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = clock.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
