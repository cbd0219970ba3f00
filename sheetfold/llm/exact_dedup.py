"""Exact deduplication of documents against a persistent index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.work import SPACE, staged
from sheetfold.session import new_work_dir

# A text is "frequent" when it makes up more than this share of a batch, so a batch has at most
# 1 / share frequent texts and they can always be broadcast.
FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one blank; null counts as empty."""
    one_line = F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")
    return F.unhex(F.sha2(one_line, 256))


class DigestIndex:
    """A table of every text seen so far, bucketed and sorted by digest.

    ``digest`` identifies the text, ``keep_id`` is the document that stays for it and ``batch``
    the batch that brought it. ``buckets`` defaults to the session's shuffle partitions. The files
    are in ``path`` (default: a new folder below the checkpoint folder); a later session opens the
    same index by passing the same name, path and buckets.
    """

    def __init__(self, spark: SparkSession, name: str | None = None, path: str | None = None,
                 buckets: int | None = None):
        self.spark = spark
        self.name = name or f"text_digests_{uuid.uuid4().hex[:12]}"
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        location = path or f"{new_work_dir(spark, 'digests')}/index"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT, batch STRING) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, texts: DataFrame) -> None:
        (texts.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Decide for every row of ``docs`` whether it stays, and add its new texts to the index.

    The index is written before the caller can write the result. A batch that may be run again after a stop
    therefore needs a name of its own, ``batch``: texts that an earlier attempt under that name added still count
    as new, so every attempt gives the same result. Without a name each call is a new batch.

    Returns one row per input row: ``doc_id, digest, keep_id, group_size, kept``. Of equal texts
    the smallest ``doc_id`` stays, unless the index already has the text; then none does and
    ``keep_id`` names the earlier document. ``group_size`` counts the batch's rows with the text.
    A null or empty text is a text like any other. Rows that repeat a ``doc_id`` are told apart by
    their position, so exactly one row of a new text stays; null ids stay only if no other does.
    """
    batch = batch or uuid.uuid4().hex
    rows = staged(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest"),
    ).withColumn("row_no", F.monotonically_increasing_id()), "digests")

    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_no"))
    groups = rows.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    new = groups.hint("merge").join(index.rows(), "digest", "left_anti")
    index.append(new.select("digest", F.col("first.doc_id").alias("keep_id"),
                            F.lit(batch).alias("batch")))
    found = groups.hint("merge").join(index.rows(), "digest").select(
        "digest", "keep_id", "group_size",
        F.when(F.col("batch") == batch, F.col("first.row_no")).alias("keep_row"))

    # A text with very many copies would put all of them in one task of the join: the few
    # frequent texts are broadcast instead.
    limit = F.lit(rows.count() * FREQUENT_SHARE)
    frequent = staged(found.where(F.col("group_size") > limit), "frequent")
    by_text = rows.join(F.broadcast(frequent), "digest").unionByName(
        rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
        .join(found.where(F.col("group_size") <= limit), "digest"))
    return by_text.select(
        "doc_id", "digest", "keep_id", "group_size",
        F.coalesce(F.col("row_no") == F.col("keep_row"), F.lit(False)).alias("kept"))
