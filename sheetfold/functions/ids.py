"""Load time and row ids of written facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.session import new_work_dir


def load_time_seconds(load_time: dt.datetime | None = None) -> int:
    """Epoch seconds of the load time, taken once per load and truncated to whole seconds.

    A naive datetime is read as UTC.
    """
    if load_time is None:
        load_time = dt.datetime.now(dt.timezone.utc)
    elif load_time.tzinfo is None:
        load_time = load_time.replace(tzinfo=dt.timezone.utc)
    return int(load_time.timestamp() // 1)


def load_time_column(epoch_seconds: int) -> Column:
    return F.timestamp_seconds(F.lit(epoch_seconds).cast("long"))


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Number rows uniquely within one write.

    ``monotonically_increasing_id`` needs no shuffle and no coordination; ids are unique over
    the DataFrame but not consecutive, and only unique within one write, as loading the same
    file twice gives the rows new ids.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def with_dense_id(df: DataFrame, base: int | Column, name: str = "id", staging: str | None = None,
                  partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Number rows ``base, base + 1, ...`` without moving rows between partitions.

    The rows are first written with the partition and position they had, to ``staging`` or a new folder
    below the checkpoint folder. Everything else reads that copy, so the numbers stay the same however
    often the plan behind ``df`` would run. Counts per partition (one small row each) give each partition
    its offset.
    """
    spark = df.sparkSession
    staging = staging or new_work_dir(spark, "numbered")
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id())
    tagged.write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
    written = spark.read.schema(tagged.schema).parquet(staging)
    counts = written.groupBy("_part").agg(F.max("_mono").alias("_last"))
    start = F.shiftleft(F.col("_part").cast("long"), 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(
        F.sum(F.col("_last") - start + 1).over(earlier), F.lit(0)).alias("_offset"))
    first = base if isinstance(base, Column) else F.lit(base)
    return written.join(F.broadcast(offsets), "_part").withColumn(
        name, first.cast("long") + F.col("_offset") + F.col("_mono") - start
    ).select(*df.columns, name)
