"""Append-only table targets for facts, rejects, file status and the load ledger.

``ParquetTarget`` writes each load into its own ``load_key=<key>`` folder of the table with
overwrite semantics, so replaying a load (after a failure, or a streaming batch run again from
its checkpoint) replaces that load's rows instead of duplicating them. ``JdbcTarget`` appends
rows through Spark's JDBC writer; a replayed load appends again (at-least-once), which is why the
ledger is written only after all writes succeed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can reach."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


class TableTarget:
    """Where a load appends its tables; every write belongs to one load, named by ``load_key``."""

    def append(self, df: DataFrame, table: str, load_key: str) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
        """All rows appended to ``table``; ``schema`` (a DDL string) lets an empty table read."""
        raise NotImplementedError

    def read_load(self, spark: SparkSession, table: str, load_key: str | None, schema: str) -> DataFrame:
        """The rows that one load appended to ``table``; none without a key."""
        return self.read(spark, table, schema).where(F.col("load_key") == F.lit(load_key)).drop("load_key")

    def newest_load(self, spark: SparkSession, table: str, schema: str, before: str | None = None) -> str | None:
        """The greatest key of the loads that wrote to ``table``, or of those less than ``before``."""
        rows = self.read(spark, table, schema)
        if before is not None:
            rows = rows.where(F.col("load_key") < before)
        return rows.agg(F.max("load_key")).first()[0]


def read_newest(spark: SparkSession, target: TableTarget, table: str, schema: str,
                before: str | None = None) -> DataFrame:
    """Rows of the last load by ``load_key``, for tables that each load writes anew as a whole.

    ``before`` leaves out that load and later ones, so that a replayed load starts from the same rows.
    """
    return target.read_load(spark, table, target.newest_load(spark, table, schema, before), schema)


@dataclass(frozen=True)
class ParquetTarget(TableTarget):
    """Each load has a folder of its own, so that finding or reading one costs the same after any number of loads."""

    root: str

    def table_path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def append(self, df: DataFrame, table: str, load_key: str) -> None:
        df.write.mode("overwrite").parquet(f"{self.table_path(table)}/load_key={load_key}")

    def read(self, spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
        if schema is not None and not exists(spark, self.table_path(table)):
            return spark.createDataFrame([], f"{schema}, load_key string")
        reader = spark.read
        if schema is not None:
            reader = reader.schema(f"{schema}, load_key string")
        return reader.option("basePath", self.table_path(table)).parquet(
            f"{self.table_path(table)}/load_key=*")

    def read_load(self, spark: SparkSession, table: str, load_key: str | None, schema: str) -> DataFrame:
        folder = f"{self.table_path(table)}/load_key={load_key}"
        if load_key is None or not exists(spark, folder):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(folder)

    def newest_load(self, spark: SparkSession, table: str, schema: str, before: str | None = None) -> str | None:
        if not exists(spark, self.table_path(table)):
            return None
        place = spark._jvm.org.apache.hadoop.fs.Path(self.table_path(table))
        found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
            spark._jvm.org.apache.hadoop.fs.Path(place, "load_key=*"))
        keys = (entry.getPath().getName().removeprefix("load_key=") for entry in found)
        return max((key for key in keys if before is None or key < before), default=None)


@dataclass(frozen=True)
class JdbcTarget(TableTarget):
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 10_000
    num_partitions: int | None = None

    def append(self, df: DataFrame, table: str, load_key: str) -> None:
        out = df.withColumn("load_key", F.lit(load_key))
        props = dict(self.properties)
        props.setdefault("batchsize", str(self.batch_size))
        if self.num_partitions:
            props.setdefault("numPartitions", str(self.num_partitions))
        out.write.jdbc(self.url, table, mode="append", properties=props)

    def read(self, spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=dict(self.properties))
