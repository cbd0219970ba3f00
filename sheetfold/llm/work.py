"""Helpers shared by the corpus operators: words, written intermediates and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.session import new_work_dir

# White space is the blank and the control characters from tab to carriage return; a word is
# a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage with files that every executor can read, so a lost executor costs only
    the tasks it ran.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_running_totals(rows: DataFrame, order: list[Column], amounts: dict[str, Column]) -> DataFrame:
    """Add, per entry of ``amounts``, the total of all rows before each row in a global order.

    The rows are range-partitioned, sorted and written with their partition number. Partition
    totals (one row per partition) give each partition its offset, and a window adds up within
    one partition, so no task ever holds more than a range of the rows. Rows that tie in
    ``order`` follow each other in any order.
    """
    parts = rows.select("*", *[a.alias(f"{name}_own") for name, a in amounts.items()])
    parts = parts.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = staged(parts.withColumn("range_no", F.spark_partition_id())
                   .withColumn("range_pos", F.monotonically_increasing_id()), "ranges")
    totals = parts.groupBy("range_no").agg(
        *[F.sum(f"{name}_own").alias(f"{name}_range") for name in amounts])
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("range_no", *[
        F.coalesce(F.sum(f"{name}_range").over(earlier), F.lit(0)).alias(f"{name}_offset")
        for name in amounts])
    before = (Window.partitionBy("range_no").orderBy("range_pos")
              .rowsBetween(Window.unboundedPreceding, -1))
    return parts.join(F.broadcast(offsets), "range_no").select(*rows.columns, *[
        (F.col(f"{name}_offset") + F.coalesce(F.sum(f"{name}_own").over(before), F.lit(0)))
        .alias(name) for name in amounts])


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the documents named in ``dropped(doc_id)``.

    Rows that repeat a ``doc_id`` count as one document and go together; a null id is an id.
    """
    gone = dropped.select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["dropped_id"]), "left_anti")
