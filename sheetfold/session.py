"""Spark session settings and the shared work folder for written intermediates.

Jobs that must cut lineage or keep state (streaming checkpoints, per-batch outputs, staged
tables) write below the folder the cluster names in ``spark.checkpoint.dir``. A job never picks a
machine-local folder on a cluster: only a ``local`` master with no checkpoint folder configured
gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC wall clock, adaptive execution with skew handling, and a
# broadcast limit that is a checked size, so only small dimension sides are ever broadcast.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "sheetfold",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the package's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for written intermediates, read from the session.

    When the session names none and runs on a local master, a fresh temporary folder is set as
    the session's checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="sheetfold-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def in_every_task(listing: DataFrame) -> DataFrame:
    """Mark a list with a short row per workbook or cache to be sent to every task of a join.

    The other side, which may hold most of its rows under one workbook, is then not dealt out by workbook. In a
    session that switches broadcasts off the list is joined like any other table.
    """
    limit = listing.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return listing if limit.startswith("-") else F.broadcast(listing)


def together(spark: SparkSession, *steps: Callable) -> list:
    """Run steps that do not need each other at the same time, and return their results in order.

    Small Spark jobs mostly wait for planning and committing, so side by side they take little longer
    than one. If a step fails, the others still end before its error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
