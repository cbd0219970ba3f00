"""Draw documents that resemble a target collection, by importance resampling on hashed word pairs.

Words and pairs of neighbouring words fall into buckets. A bucket's gain says how much more frequent it
is in the target than in the corpus, and a document weighs the mean gain of its features. Adding
Gumbel noise to the weights and taking the highest sums draws documents in proportion to their weights,
without replacement.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.terms import terms_of
from sheetfold.llm.work import staged, with_running_totals

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
# Error of the first quantile sketch, as a share of the documents; it narrows or widens the first guess only.
SKETCH_ERROR = 0.001


def _bucket_numbers(words: list[bytes]) -> np.ndarray:
    """Bucket of each word and of each pair of neighbours: the checksum of their bytes, joined by a blank."""
    ones = list(map(zlib.crc32, words))
    pairs = map(zlib.crc32, map(b" ".__add__, words[1:]), ones)
    return np.array([*ones, *pairs], np.int64) % BUCKETS


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    for batch in batches:
        yield batch, [terms_of(text.as_py()) for text in batch["text"].cast(pa.binary())]


def bucket_counts(texts: DataFrame) -> DataFrame:
    """How many features of all of ``texts(text)`` fall into each bucket: ``bucket, n``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for _, texts in _texts(batches):
            for words in texts:
                counts += np.bincount(_bucket_numbers(words), minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    return texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Each bucket's gain in thousandths: the log of its smoothed share of the target over that of ``docs``."""
    spark = docs.sparkSession
    counts = staged(bucket_counts(docs).select("bucket", F.col("n").alias("s"), F.lit(0).alias("t")).unionByName(
        bucket_counts(target).select("bucket", F.lit(0).alias("s"), F.col("n").alias("t"))), "buckets")
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(f"all_{c}") for c in "st"])
    per_bucket = spark.range(BUCKETS).withColumnRenamed("id", "bucket").join(
        counts.groupBy("bucket").agg(F.sum("s").alias("s"), F.sum("t").alias("t")), "bucket", "left").select(
        "bucket", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in "st"])
    ratio = ((F.col("t") + 1) * (F.col("all_s") + BUCKETS)) / ((F.col("s") + 1) * (F.col("all_t") + BUCKETS))
    rows = per_bucket.crossJoin(F.broadcast(totals)).select("bucket", F.floor(F.lit(1000) * F.log(ratio)).alias("gain"))
    gains = np.zeros(BUCKETS, np.int64)
    for row in rows.collect():
        gains[row.bucket] = row.gain
    return gains


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by seed and document."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(F.lit(-1000) * F.log(-F.log(uniform)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` per row of ``docs``; a text without words weighs 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches):
            n_words = np.array([len(words) for words in texts], np.int64)
            n_features = np.maximum(2 * n_words - 1, 0)
            sums = np.array([shared.value[_bucket_numbers(words)].sum() for words in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, (n_words, n_features, sums // np.maximum(n_features, 1)))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weighed, "doc_id long, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + _noise(F.col("doc_id"), seed))


def bracket_cutoff(scores: DataFrame, wanted: int, error: float = SKETCH_ERROR) -> tuple[int, int, int]:
    """Scores between which the ``wanted``-th highest lies, both included, and how many lie above them.

    A quantile sketch proposes the bracket. Exact counts outside it decide whether it holds the place;
    if not, it is widened on that side until it does.
    """
    total = scores.count()
    place, reach = 1 - wanted / total, 2 * error
    while True:
        low, high = (int(q) for q in scores.approxQuantile(
            "score", [max(place - reach, 0.0), min(place + reach, 1.0)], error))
        above, below = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") < low)).first()
        if above < wanted <= total - below:
            return low, high, above
        reach *= 4


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT,
                     min_words: int = MIN_WORDS, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, preferring those like ``target``.

    Returns one row per row of ``docs``: ``doc_id, n_features, weight, score, rank``; ``rank`` counts from
    the highest score and is null for rows not drawn. Equal scores go to the smaller ``doc_id``, null ids
    last; rows that repeat a ``doc_id`` with its score rank in any order. A null or empty text has no
    features, weighs 0 and is never drawn. An empty target makes every bucket's gain depend on the corpus alone.
    """
    scored = staged(score_documents(docs, bucket_gains(docs, target), seed).withColumn(
        "row_no", F.monotonically_increasing_id()), "scores")
    able = scored.where(F.col("n_words") >= min_words)
    wanted = percent * able.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))

    # Highest score first, then the smallest id; rows without an id come last.
    key = F.struct((-F.col("score")).alias("fall"), F.col("doc_id").isNull().cast("long").alias("no_id"),
                   F.coalesce("doc_id", F.lit(0)).alias("id"), "row_no")
    low, high, above = bracket_cutoff(able, wanted)
    bracket = with_running_totals(able.where(F.col("score").between(low, high)).select(key.alias("key")),
                                  [F.col("key")], {"earlier": F.lit(1)})
    last = bracket.where(F.col("earlier") == wanted - above - 1).select("key.*").first()
    drawn = (F.col("n_words") >= min_words) & (
        key <= F.struct(*[F.lit(value).cast("long").alias(name) for name, value in last.asDict().items()]))
    ranked = with_running_totals(scored.where(drawn).select(*columns, key.alias("key")),
                                 [F.col("key")], {"earlier": F.lit(1)})
    return ranked.select(*columns, (F.col("earlier") + 1).cast("long").alias("rank")).unionByName(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
