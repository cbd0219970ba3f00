"""The cache path with broadcasts switched off, as it runs when the small sides are large.

At test sizes every join is broadcast; large inputs take shuffled sort-merge joins instead, where
the record-specific negative keys of cells without an index and adaptive skew splitting matter.
"""

from __future__ import annotations

import pytest

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def shuffled(spark):
    saved = {key: spark.conf.get(key, None) for key in NO_BROADCAST}
    for key, value in NO_BROADCAST.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in saved.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_ledger_keeps_every_version(shuffled):
    """Made-up versions, enough for several partitions, numbered after a shuffled join."""
    from pyspark.sql import functions as F

    from sheetfold.functions.ids import with_dense_id

    shuffled.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        versions = shuffled.range(100_000).select(F.col("id").alias("file_id"), F.lit("x" * 50).alias("path"))
        rows = versions.join(versions.select("file_id", F.lit("loaded").alias("status")), "file_id")
        numbered = with_dense_id(rows, 7, "load_id")
        assert numbered.agg(F.count("load_id"), F.count_distinct("load_id"), F.min("load_id"),
                            F.max("load_id")).first() == (100_000, 100_000, 7, 100_006)
    finally:
        shuffled.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
