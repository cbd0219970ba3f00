"""Jobs over the drop folder and the pivot caches of the workbooks that arrived in it.

Each function takes ``(spark, data_dir)``, reads the raw tables from ``data_dir`` and returns a
DataFrame. ``load_workbooks``, ``update_load_ledger`` and ``load_announced_files`` run the full
batch load, writing to a fresh Parquet target below the session's checkpoint folder, and return
what they wrote; the other jobs are lazy plans.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.datasets import DATASETS, DERIVATIVES, dataset_by_pivot
from sheetfold.functions.ids import load_time_seconds
from sheetfold.operators import decode, files, loads, pivots, wide
from sheetfold.plans.load_job import (
    FACT_TABLE_SCHEMA,
    load_tables,
    parquet_target,
    read_facts,
    read_ledger,
    read_rejects,
)
from sheetfold.session import new_work_dir
from sheetfold.sinks.moves import qualified_folder
from sheetfold.sinks.tables import TableTarget, read_newest
from sheetfold.sources.tables import CacheTables, read_table
from sheetfold.sources.workbooks import extract_pivot_caches, extract_stored_workbooks, shown_totals


def _tables(spark: SparkSession, data_dir: str) -> CacheTables:
    return CacheTables.read(spark, data_dir)


def _decoded(spark: SparkSession, data_dir: str) -> decode.DecodedCaches:
    """Decode plan for jobs that read the cells or the records once."""
    return decode.decode_caches(_tables(spark, data_dir))


def _records(spark: SparkSession, data_dir: str) -> decode.DecodedCaches:
    """Decode plan with checkpointed records, for jobs that read the records several times."""
    return decode.decode_caches(_tables(spark, data_dir)).materialized()


RELEASE_TABLE = "latest_release_facts"
RELEASE_SCHEMA = ("dataset string, uf string, product string, unit string, year_month date, volume double, "
                  "file_id bigint, modification_time timestamp")


def list_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """File versions a load may take, with stem, extension and detected format."""
    return files.list_drop_folder(read_table(spark, data_dir, "drop_files"))


def file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each drop-folder path, numbered by modification time."""
    return files.file_versions(read_table(spark, data_dir, "drop_files"))


def reingest_same_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """File versions still to load according to the ledger, including replaced files."""
    return files.versions_to_load(read_table(spark, data_dir, "drop_files"),
                                  read_table(spark, data_dir, "load_ledger"))


def match_requested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workbook version each announced stem asks for."""
    return files.match_requested_files(read_table(spark, data_dir, "announcements"),
                                       read_table(spark, data_dir, "drop_files"))


def missing_requested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced stems with no workbook to load."""
    return files.missing_requested_files(read_table(spark, data_dir, "announcements"),
                                         read_table(spark, data_dir, "drop_files"))


def redelivered_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stems delivered more than once by the queue."""
    return files.redelivered_announcements(read_table(spark, data_dir, "announcements"))


def select_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cache behind each dataset's pivot for every readable workbook."""
    return pivots.select_pivots(_tables(spark, data_dir))


def pivot_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-miss sheet or pivot names of datasets reported missing."""
    return pivots.pivot_name_mismatches(_tables(spark, data_dir))


def field_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra and reordered fields of each selected cache."""
    return pivots.field_layout_report(_tables(spark, data_dir))


def empty_caches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected caches with fields but no records."""
    return pivots.empty_caches(_tables(spark, data_dir))


def decode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the selected caches with dictionary indexes replaced by their items."""
    return decode.decoded_selected_cells(_decoded(spark, data_dir))


def read_pivot_cache(spark: SparkSession, data_dir: str,
                     pivot_name: str = DERIVATIVES.pivot_name) -> DataFrame:
    """Decoded wide records behind one named pivot on sheet Plan1, for every workbook."""
    return decode.read_pivot_cache(_records(spark, data_dir), dataset_by_pivot(pivot_name).name)


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every arrived file version, with the reason of a failure."""
    return _decoded(spark, data_dir).status


def fatal_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that make a workbook fail to load."""
    return decode.fatal_cells(_decoded(spark, data_dir))


def ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache records with fewer cells than their cache has fields."""
    return decode.ragged_records(_records(spark, data_dir))


def decode_summary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the cells of each workbook and dataset decoded."""
    return decode.decode_summary_by_file(_decoded(spark, data_dir))


def load_workbooks(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None,
                   target: TableTarget | None = None) -> DataFrame:
    """Run the batch load into ``target`` (Parquet or JDBC) and return the facts it wrote there.

    The default is a fresh Parquet target below the checkpoint folder.
    """
    target = target or parquet_target(spark, "load-workbooks")
    result = load_tables(spark, _tables(spark, data_dir), target, load_time=load_time)
    return result.facts.select(*loads.LOADED_FACT_COLUMNS)


def _rows(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None):
    decoded = _records(spark, data_dir)
    return decoded, loads.load_rows(decoded, load_time_seconds(load_time))


def load_workbooks_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of loaded workbooks whose months do not add up exactly to their total."""
    _, rows = _rows(spark, data_dir)
    return rows.rejects


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source totals against loaded and rejected volume per loaded file and dataset."""
    decoded, rows = _rows(spark, data_dir)
    return loads.reconcile_totals(decoded, rows.facts, rows.rejects)


def reconcile_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, valid records, rejects and facts per loaded file and dataset."""
    decoded, rows = _rows(spark, data_dir)
    return loads.reconcile_record_counts(decoded, rows.facts, rows.rejects)


def preview_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 facts of each dataset, after printing each fact table's schema."""
    decoded = _records(spark, data_dir)
    facts = loads.unstamped_facts(decoded)
    for spec in DATASETS:
        print(f"{spec.fact_table}:")
        spark.createDataFrame([], FACT_TABLE_SCHEMA).printSchema()
    return loads.preview_facts(facts, [d.name for d in DATASETS])


def latest_release_facts(spark: SparkSession, data_dir: str, target: TableTarget | None = None) -> DataFrame:
    """Merge each key's figure from the newest workbook version reporting it into a stored table.

    The table in ``target`` (default: a new one) is written anew as a whole by each merge, under a key
    that follows the last one's. Keys that no workbook of ``data_dir`` reports keep their figures.
    """
    target = target or parquet_target(spark, "latest-release")
    stored = target.read(spark, RELEASE_TABLE, RELEASE_SCHEMA)
    last = stored.agg(F.max("load_key")).first()[0]
    current = stored.where(F.col("load_key").eqNullSafe(F.lit(last))).drop("load_key")
    decoded = _records(spark, data_dir)
    candidates = loads.release_candidates(loads.unstamped_facts(decoded), decoded.tables.drop_files)
    target.append(loads.upsert_latest(current, candidates), RELEASE_TABLE, f"merge-{int(last[-12:]) + 1 if last else 1:012d}")
    return read_newest(spark, target, RELEASE_TABLE, RELEASE_SCHEMA).drop("modification_time")


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures that changed when a workbook was replaced under the same path."""
    decoded = _records(spark, data_dir)
    return loads.release_revisions(loads.unstamped_facts(decoded), decoded)


def workbook_volume_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly volume per dataset, state and product over every loaded workbook."""
    return loads.workbook_volume_by_state_year(loads.unstamped_facts(_records(spark, data_dir)))


def facts_to_wide_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded facts regrouped into wide rows and compared with the decoded records."""
    decoded = _records(spark, data_dir)
    return loads.facts_to_wide(loads.unstamped_facts(decoded), decoded)


def diesel_grade_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of S-10 diesel in each state's yearly diesel volume."""
    return loads.diesel_grade_share(loads.unstamped_facts(_records(spark, data_dir)))


def approx_distinct_keys_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct product, state and year combinations per loaded file and dataset."""
    return loads.approx_distinct_keys_per_file(_records(spark, data_dir))


def update_load_ledger(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Load the versions the ledger has not seen and return the ledger rows appended after the writes."""
    tables = _tables(spark, data_dir)
    ledger = read_table(spark, data_dir, "load_ledger")
    pending = files.versions_to_load(tables.drop_files, ledger).select("file_id")
    target = parquet_target(spark, "update-ledger")
    load_tables(spark, tables.with_listing(tables.drop_files.join(pending, "file_id", "left_semi")),
                target, load_time=load_time, ledger=ledger)
    return read_ledger(spark, target)


ACK_TABLE = "acknowledged_deliveries"
MISSING_TABLE = "missing_requested_files"


def consume_announcements(spark: SparkSession, tables: CacheTables, announcements: DataFrame,
                          target: TableTarget, load_time: dt.datetime | None = None) -> DataFrame:
    """The queue consumer: load each announced workbook version once, however often announced.

    Missing stems are written to a report instead of stopping the consumer. The versions matched
    by any stem are loaded together, each once; deliveries are acknowledged (written to the
    acknowledgement table) only after the load's writes. Returns this load's facts.
    """
    matched = files.match_requested_files(announcements, tables.drop_files)
    missing = files.missing_requested_files(announcements, tables.drop_files)
    versions = matched.select("file_id").distinct()
    listing = tables.drop_files.join(versions, "file_id", "left_semi")
    result = load_tables(spark, tables.with_listing(listing), target, load_time=load_time)
    target.append(missing, MISSING_TABLE, result.load_key)
    acknowledged = announcements.withColumn("acknowledged_at", F.current_timestamp())
    target.append(acknowledged, ACK_TABLE, result.load_key)
    return result.facts


def load_announced_files(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Load the workbook version named by each announcement once and return its facts."""
    target = parquet_target(spark, "load-announced")
    facts = consume_announcements(spark, _tables(spark, data_dir),
                                  read_table(spark, data_dir, "announcements"), target, load_time)
    return facts.select(*loads.LOADED_FACT_COLUMNS)


def load_folder(spark: SparkSession, folder: str, target: TableTarget) -> DataFrame:
    """Load a real folder of ``.xlsx`` workbooks into ``target`` and return the facts written."""
    tables = extract_pivot_caches(spark, folder, new_work_dir(spark, "extract"))
    result = load_tables(spark, tables, target, drop_folder=qualified_folder(spark, folder))
    return result.facts.select(*loads.LOADED_FACT_COLUMNS)


def load_workbook_files(spark: SparkSession, data_dir: str, target: TableTarget | None = None) -> DataFrame:
    """Load raw workbook files, kept as bytes in a table, into ``target`` and return the facts written."""
    tables = extract_stored_workbooks(read_table(spark, data_dir, "workbook_files"), new_work_dir(spark, "extract"))
    result = load_tables(spark, tables, target or parquet_target(spark, "workbook-files"))
    return result.facts.select(*loads.LOADED_FACT_COLUMNS)


def verify_pivot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the records extracted from raw workbook files add up to the totals that their pivot tables display."""
    staging = new_work_dir(spark, "extract")
    tables = extract_stored_workbooks(read_table(spark, data_dir, "workbook_files"), staging)
    return loads.verify_pivot_totals(decode.decode_caches(tables).materialized(), shown_totals(spark, staging))


def load_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many file versions arrived per day, by the status a load gives them."""
    decoded = _decoded(spark, data_dir)
    return files.load_status_by_day(decoded.tables.drop_files, decoded.status)


def reject_trend_by_arrival_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many decoded records were rejected per arrival month and dataset, and why."""
    return loads.reject_trend_by_arrival_month(_records(spark, data_dir))


def reconcile_diesel_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diesel in the derivatives dataset against all diesel types, per workbook, state and month."""
    return loads.reconcile_diesel_datasets(loads.unstamped_facts(_records(spark, data_dir)))


def trace_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workbook version from arrival through announcement to load, to find those left behind."""
    return files.trace_deliveries(*[
        read_table(spark, data_dir, name) for name in ("drop_files", "announcements", "load_ledger")])


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every monthly figure, with the time in which it was the newest."""
    decoded = _records(spark, data_dir)
    return loads.fact_history(loads.unstamped_facts(decoded), decoded.tables.drop_files)


STATE_FACT_TABLE, QUARANTINE_TABLE = "official_state_facts", "unknown_state_facts"
STATE_FACT_SCHEMA = ("dataset string, file_id bigint, record_no bigint, month int, year_month date, state_id bigint, "
                     "state string, region string, uf string, product string, unit string, volume double")


def load_official_state_facts(spark: SparkSession, data_dir: str, target: TableTarget | None = None) -> DataFrame:
    """Write facts under their official state and region, and those of unknown states to a quarantine table.

    Returns the facts written under a state by this load.
    """
    target = target or parquet_target(spark, "official-states")
    facts = loads.unstamped_facts(_records(spark, data_dir))
    named = loads.with_official_state(facts, read_table(spark, data_dir, "official_states"))
    load_key = uuid.uuid4().hex[:16]
    columns = [column.split()[0] for column in STATE_FACT_SCHEMA.split(", ")]
    target.append(named.where(F.col("state_id").isNotNull()).select(*columns), STATE_FACT_TABLE, load_key)
    target.append(named.where(F.col("state_id").isNull()).select(*facts.columns), QUARANTINE_TABLE, load_key)
    return target.read(spark, STATE_FACT_TABLE, STATE_FACT_SCHEMA).where(
        F.col("load_key") == load_key).select(*columns)


# Facts and rejects per dataset and product, with their volumes.
VOLUME_AND_REJECTS = """
SELECT dataset, product, sum(fact) AS facts, coalesce(sum(volume), 0D) AS volume,
       sum(1 - fact) AS rejects, coalesce(sum(total), 0D) AS rejected_total
FROM (SELECT 'derivatives' AS dataset, product, 1L AS fact, volume, NULL AS total FROM report_combustiveis_derivados
      UNION ALL SELECT 'diesel', product, 1L, volume, NULL FROM report_oleo_diesel
      UNION ALL SELECT 'derivatives', product, 0L, NULL, nanvl(total, NULL) FROM report_combustiveis_derivados_errors
      UNION ALL SELECT 'diesel', product, 0L, NULL, nanvl(total, NULL) FROM report_oleo_diesel_errors)
GROUP BY dataset, product"""


def sql_over_loaded_tables(spark: SparkSession, data_dir: str, statement: str = VOLUME_AND_REJECTS,
                           target: TableTarget | None = None) -> DataFrame:
    """Load the workbooks and run an SQL SELECT over the two fact tables and their ``_errors`` tables.

    The tables are temporary views of the session under the names that the load gives them.
    """
    target = target or parquet_target(spark, "sql-tables")
    load_tables(spark, _tables(spark, data_dir), target)
    for rows, columns, table_of in (
            (read_facts(spark, target), wide.FACT_COLUMNS, lambda d: d.fact_table),
            (read_rejects(spark, target), wide.REJECT_COLUMNS, lambda d: d.reject_table)):
        for spec in DATASETS:
            rows.where(F.col("dataset") == spec.name).select(*columns).createOrReplaceTempView(table_of(spec))
    return spark.sql(statement)
