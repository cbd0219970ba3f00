"""The batch load: decode every waiting workbook once and append facts, rejects and status.

Steps of one load, each a Spark job:

1. Decode the selected pivot caches and assemble one wide row per cache record. The result is
   written to the load's staging folder below the checkpoint root, which cuts the lineage: the
   cell-level join and aggregation run once, however many tables are written after it.
2. Derive per-cache checks and the status of every file version from the staged records and
   write the status rows.
3. Check the records of loaded workbooks against their totals and stage them, partitioned by
   dataset and validity, so each output table reads only its own partition.
4. Append each dataset's facts and rejects to its table, each read from its own partition of the
   staged records. A fact's id derives from its record's dense sequence number and its month, so
   ids are unique over the whole load and stable when a write is retried.
5. Only then append the versions taken to the load ledger, so a failed load is retried.

Replaying a load with the same ``load_key`` overwrites that load's Parquet folders, so a retry
after a failure leaves every record exactly once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.datasets import DATASETS
from sheetfold.functions.ids import load_time_column, load_time_seconds, with_dense_id
from sheetfold.functions.months import MONTH_LABELS
from sheetfold.operators import wide
from sheetfold.operators.decode import DecodedCaches, decode_caches, loaded_dataset_records
from sheetfold.operators.files import DEFAULT_DROP_FOLDER
from sheetfold.operators.loads import RECORD, ledger_entries
from sheetfold.session import new_work_dir, together
from sheetfold.sinks.tables import ParquetTarget, TableTarget
from sheetfold.sources.tables import CacheTables

STATUS_TABLE = "ingest_status"
LEDGER_TABLE = "load_ledger"
FACT_TABLE_COLUMNS = ("file_id", "record_no", "month", *wide.FACT_COLUMNS)
REJECT_TABLE_COLUMNS = ("file_id", "record_no", *wide.REJECT_COLUMNS)
FACT_TABLE_SCHEMA = (
    "file_id bigint, record_no bigint, month int, id bigint, year_month date, uf string, "
    "product string, unit string, volume double, created_at timestamp")
REJECT_TABLE_SCHEMA = (
    "file_id bigint, record_no bigint, product string, year double, unit string, uf string, "
    "validy int, " + ", ".join(f"{m} double" for m in MONTH_LABELS) + ", total double")
STATUS_TABLE_SCHEMA = "file_id bigint, path string, status string, reason string"
LEDGER_TABLE_SCHEMA = (
    "load_id bigint, path string, modification_time timestamp, length bigint, "
    "loaded_at timestamp, outcome string")


@dataclass(frozen=True)
class LoadResult:
    """What one load wrote, read back from its target, and the first fact id it left free."""

    load_key: str
    next_id: int
    status: DataFrame
    facts: DataFrame
    rejects: DataFrame


def _stage(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` and read it back with its own schema (an empty result reads back empty)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stage_decoded(tables: CacheTables, staging: str,
                  drop_folder: str = DEFAULT_DROP_FOLDER) -> DecodedCaches:
    """Decode and write the assembled records once; status and checks read the written copy."""
    decoded = decode_caches(tables, drop_folder)
    return decoded.with_records(_stage(decoded.records, f"{staging}/records"), drop_folder)


def load_tables(
    spark: SparkSession,
    tables: CacheTables,
    target: TableTarget,
    load_key: str | None = None,
    load_time: dt.datetime | None = None,
    staging: str | None = None,
    id_base: int = 0,
    drop_folder: str = DEFAULT_DROP_FOLDER,
    tolerance: float | None = None,
    ledger: DataFrame | None = None,
    reject_detail: bool = False,
) -> LoadResult:
    """Load every file version of ``tables.drop_files`` into ``target``.

    Fact ids start at ``id_base``. With a ``ledger``, the versions taken are appended to the
    target's ledger table after all other writes. ``reject_detail`` adds the source path, the month sum and the reason
    (missing_total, rounding or mismatch) to each reject row.
    """
    load_key = load_key or uuid.uuid4().hex[:16]
    load_epoch = load_time_seconds(load_time)
    staging = staging or new_work_dir(spark, f"load-{load_key}")

    decoded = stage_decoded(tables, staging, drop_folder)
    status = _stage(decoded.status, f"{staging}/status")
    decoded = DecodedCaches(decoded.tables, decoded.selection, decoded.caches, decoded.cells,
                            decoded.records, decoded.cache_checks, status)

    # Each checked record gets a dense sequence number when it is staged; a fact's id is
    # id_base + 12 * record_seq + month - 1, so ids are unique over both datasets and the same
    # whenever the staged records are read again.
    pending = wide.check_records(loaded_dataset_records(decoded), tolerance, carry=RECORD)
    _, checked = together(
        spark, lambda: target.append(status, STATUS_TABLE, load_key),
        lambda: with_dense_id(pending, 0, "record_seq", f"{staging}/checked", partition_by=("dataset", "validy")))

    facts = wide.valid_facts(checked, carry=(*RECORD, "record_seq")).select(
        *RECORD, "month",
        (F.lit(id_base).cast("long") + F.col("record_seq") * 12 + F.col("month") - 1)
        .alias("id"),
        "year_month", "uf", "product", "unit", "volume",
        load_time_column(load_epoch).alias("created_at"),
    )
    records, *_ = together(spark, checked.count, *[partial(
        target.append, facts.where(F.col("dataset") == spec.name).select(*FACT_TABLE_COLUMNS),
        spec.fact_table, load_key) for spec in DATASETS])
    rejects = wide.rejected_records(checked, carry=RECORD)
    detail: tuple[str, ...] = ()
    if reject_detail:
        rejects = with_reject_detail(checked, status)
        detail = REJECT_DETAIL_COLUMNS
    together(spark, *[partial(
        target.append, rejects.where(F.col("dataset") == spec.name).select(*REJECT_TABLE_COLUMNS, *detail),
        spec.reject_table, load_key) for spec in DATASETS])

    if ledger is not None:
        target.append(ledger_entries(decoded, ledger, load_epoch, drop_folder), LEDGER_TABLE,
                      load_key)
    return LoadResult(load_key, id_base + 12 * records, status,
                      read_facts(spark, target, load_key=load_key), read_rejects(spark, target, load_key=load_key))


def load_status(tables: CacheTables, target: TableTarget, load_key: str, staging: str,
                drop_folder: str = DEFAULT_DROP_FOLDER) -> None:
    """Append only the status of every file version of ``tables.drop_files``, without loading it."""
    target.append(stage_decoded(tables, staging, drop_folder).status, STATUS_TABLE, load_key)


REJECT_DETAIL_COLUMNS = ("path", "month_sum", "reason")


def with_reject_detail(checked: DataFrame, status: DataFrame) -> DataFrame:
    """Rejected records with their source path, month sum and reason."""
    paths = status.select("file_id", "path")
    total_missing = F.col("total").isNull() | F.isnan("total")
    reason = (F.when(total_missing, "missing_total")
              .when(F.abs(F.col("total") - F.col("month_sum")) <= wide.ROUNDING_LIMIT, "rounding")
              .otherwise("mismatch"))
    return checked.where(F.col("validy") == 0).join(paths, "file_id", "left").select(
        *RECORD, *wide.REJECT_COLUMNS, "path", "month_sum", reason.alias("reason"))


def _read_datasets(spark: SparkSession, target: TableTarget, table_of, columns,
                   schema: str, with_load_key: bool = False, load_key: str | None = None) -> DataFrame:
    extra = ["load_key"] if with_load_key else []
    tables = [target.read(spark, table_of(spec), schema) if load_key is None else
              target.read_load(spark, table_of(spec), load_key, schema) for spec in DATASETS]
    parts = [table.select(F.lit(spec.name).alias("dataset"), *columns, *extra) for spec, table in zip(DATASETS, tables)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_facts(spark: SparkSession, target: TableTarget, with_load_key: bool = False,
               load_key: str | None = None) -> DataFrame:
    """Facts of both datasets as written, with their dataset (and the load that wrote them), or those of one load."""
    return _read_datasets(spark, target, lambda s: s.fact_table, FACT_TABLE_COLUMNS,
                          FACT_TABLE_SCHEMA, with_load_key, load_key)


def read_rejects(spark: SparkSession, target: TableTarget, load_key: str | None = None) -> DataFrame:
    """Rejects of both datasets as written, with their dataset, or those of one load."""
    return _read_datasets(spark, target, lambda s: s.reject_table, REJECT_TABLE_COLUMNS,
                          REJECT_TABLE_SCHEMA, load_key=load_key)


def read_status(spark: SparkSession, target: TableTarget) -> DataFrame:
    """Status rows of every load written to ``target``."""
    return target.read(spark, STATUS_TABLE, STATUS_TABLE_SCHEMA).select(
        "file_id", "path", "status", "reason")


def read_ledger(spark: SparkSession, target: TableTarget) -> DataFrame:
    """Ledger rows appended to ``target``."""
    return target.read(spark, LEDGER_TABLE, LEDGER_TABLE_SCHEMA).select(
        "load_id", "path", "modification_time", "length", "loaded_at", "outcome")


def parquet_target(spark: SparkSession, purpose: str) -> ParquetTarget:
    """A fresh Parquet target below the checkpoint root."""
    return ParquetTarget(new_work_dir(spark, purpose))
