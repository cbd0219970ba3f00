"""Loading decoded workbooks into fact and reject rows, and checking what was loaded.

Records of both datasets of every loaded workbook go through the same fill-check-unpivot
transform as any wide record. The reconciliation reports then prove that each record went to
exactly one side and that the volumes add up, per file and dataset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.datasets import DATASETS, REPORT_SHEET
from sheetfold.functions.ids import load_time_column, with_dense_id
from sheetfold.functions.months import MONTH_LABELS, calendar_sum, fill_zero
from sheetfold.functions.text import canonical_name
from sheetfold.operators import wide
from sheetfold.operators.decode import DecodedCaches, loaded_dataset_records
from sheetfold.operators.files import DEFAULT_DROP_FOLDER, versions_to_load
from sheetfold.session import in_every_task

RECORD = ("dataset", "file_id", "record_no")
LOADED_FACT_COLUMNS = ("dataset", "file_id", "record_no", "month", *wide.FACT_COLUMNS)
LOADED_REJECT_COLUMNS = ("dataset", "file_id", "record_no", *wide.REJECT_COLUMNS)
RELEASE_KEY = ("dataset", "uf", "product", "unit", "year_month")

# A displayed total may differ from the extracted one by this share of it.
TOTAL_TOLERANCE = 1e-6

# Product text of low-sulphur S-10 diesel, compared exactly.
S10_DIESEL = "ÓLEO DIESEL S-10"


@dataclass(frozen=True)
class LoadedRows:
    """Checked records of loaded workbooks and the fact and reject rows they give."""

    checked: DataFrame
    facts: DataFrame
    rejects: DataFrame


def load_rows(decoded: DecodedCaches, load_epoch: int, tolerance: float | None = None) -> LoadedRows:
    checked = wide.check_records(loaded_dataset_records(decoded), tolerance, carry=RECORD)
    facts = wide.stamp_facts(wide.valid_facts(checked, carry=RECORD), load_epoch,
                             carry=(*RECORD, "month"))
    rejects = wide.rejected_records(checked, carry=RECORD)
    return LoadedRows(checked, facts, rejects)


def unstamped_facts(decoded: DecodedCaches) -> DataFrame:
    """Loaded facts without id and load time, for reports that need neither."""
    checked = wide.check_records(loaded_dataset_records(decoded), carry=RECORD)
    return wide.valid_facts(checked, carry=RECORD)


def preview_facts(facts: DataFrame, datasets: list[str], rows: int = 20) -> DataFrame:
    """The first ``rows`` facts of each dataset by file, record and month.

    Each dataset is an ordered ``limit``, which Spark runs as a per-partition top-k and a small
    merge, so no partition ever holds a whole dataset.
    """
    columns = ["dataset", "file_id", "record_no", "month", "year_month", "uf", "product", "unit",
               "volume"]
    parts = [
        facts.where(F.col("dataset") == d).select(*columns)
        .orderBy("file_id", "record_no", "month").limit(rows)
        for d in datasets
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reconcile_totals(decoded: DecodedCaches, facts: DataFrame, rejects: DataFrame) -> DataFrame:
    """Source total against loaded and rejected volume per loaded file and dataset."""
    source = loaded_dataset_records(decoded).groupBy("dataset", "file_id").agg(
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("source_total"))
    loaded = facts.groupBy("dataset", "file_id").agg(F.sum("volume").alias("loaded_total"))
    rejected = rejects.groupBy("dataset", "file_id").agg(F.sum("total").alias("rejected_total"))
    out = source.join(loaded, ["dataset", "file_id"], "left").join(
        rejected, ["dataset", "file_id"], "left").select(
        "dataset", "file_id", "source_total",
        F.coalesce(F.col("loaded_total"), F.lit(0.0)).alias("loaded_total"),
        F.coalesce(F.col("rejected_total"), F.lit(0.0)).alias("rejected_total"),
    )
    gap = F.abs(F.col("source_total") - F.col("loaded_total") - F.col("rejected_total"))
    bound = F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(F.col("source_total")))
    return out.withColumn("balanced", gap <= bound)


def verify_pivot_totals(decoded: DecodedCaches, shown: DataFrame) -> DataFrame:
    """The total that each loaded dataset's pivot table displays against that of its extracted records.

    ``shown(file_id, sheet, pivot_name, shown_total)`` holds what the workbooks display. An empty cache adds up
    to 0; a pivot that displays no number never matches.
    """
    datasets = F.create_map(*[F.lit(text) for d in DATASETS for text in (d.pivot_name, d.name)])
    displayed = shown.where(F.col("sheet") == REPORT_SHEET).select(
        "file_id", datasets[F.col("pivot_name")].alias("dataset"), "shown_total").where(F.col("dataset").isNotNull())
    loaded = decoded.status.where(F.col("status") == "loaded").select("file_id")
    extracted = loaded_dataset_records(decoded).groupBy("dataset", "file_id").agg(F.sum("total").alias("sum"))
    gap_limit = TOTAL_TOLERANCE * F.greatest(F.lit(1.0), F.abs("extracted_total"))
    return displayed.join(loaded, "file_id", "left_semi").join(extracted, ["dataset", "file_id"], "left").select(
        "dataset", "file_id", "shown_total", F.coalesce("sum", F.lit(0.0)).alias("extracted_total"),
    ).withColumn("matches", F.coalesce(F.abs(F.col("shown_total") - F.col("extracted_total")) <= gap_limit, F.lit(False)))


def reconcile_record_counts(decoded: DecodedCaches, facts: DataFrame, rejects: DataFrame) -> DataFrame:
    """Records, valid records, rejects and facts per loaded file and dataset."""
    loaded_files = decoded.status.where(F.col("status") == "loaded").select("file_id")
    pairs = decoded.selection.join(loaded_files, "file_id", "left_semi").select("dataset", "file_id")
    checked = wide.check_records(loaded_dataset_records(decoded), carry=RECORD)
    records = checked.groupBy("dataset", "file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("validy") == 1, True)).alias("valid"))
    rejected = rejects.groupBy("dataset", "file_id").agg(F.count(F.lit(1)).alias("rejected"))
    fact_counts = facts.groupBy("dataset", "file_id").agg(F.count(F.lit(1)).alias("facts"))
    out = pairs.join(records, ["dataset", "file_id"], "left").join(
        rejected, ["dataset", "file_id"], "left").join(fact_counts, ["dataset", "file_id"], "left")
    return out.select("dataset", "file_id", *[
        F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
        for c in ("records", "valid", "rejected", "facts")])


def facts_to_wide(facts: DataFrame, decoded: DecodedCaches) -> DataFrame:
    """Regroup each record's twelve facts into a wide row and compare it with the decoded record."""
    month_cols = [F.max(F.when(F.col("month") == i + 1, F.col("volume"))).alias(m)
                  for i, m in enumerate(MONTH_LABELS)]
    rebuilt = facts.groupBy(*RECORD).agg(*month_cols).withColumn(
        "total", calendar_sum([F.col(m) for m in MONTH_LABELS]))
    source = loaded_dataset_records(decoded).select(
        *RECORD, *[fill_zero(F.col(m)).alias(f"_src_{m}") for m in MONTH_LABELS],
        F.col("total").alias("_src_total"))
    joined = rebuilt.join(source, list(RECORD), "left")
    same = [F.coalesce(F.col(m) == F.col(f"_src_{m}"), F.lit(False)) for m in MONTH_LABELS]
    same.append(F.coalesce(F.col("total") == F.col("_src_total"), F.lit(False)))
    matches = same[0]
    for s in same[1:]:
        matches = matches & s
    return joined.select(*RECORD, *MONTH_LABELS, "total", matches.alias("matches"))


def release_candidates(facts: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Per key and file version: summed volume and the version's modification time."""
    dated = facts.where(F.col("year_month").isNotNull())
    per_version = dated.groupBy(*RELEASE_KEY, "file_id").agg(F.sum("volume").alias("volume"))
    return per_version.join(drop_files.select("file_id", "modification_time"), "file_id")


def upsert_latest(target: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Merge candidate figures into the target so each key keeps its newest version's figure.

    Both sides hold ``dataset, uf, product, unit, year_month, volume, file_id,
    modification_time``. Keys absent from the candidates keep their target row, and re-running
    with the same candidates changes nothing. The newest version is the latest modification
    time, ties to the larger file_id; ``max`` of a struct picks it in a partial aggregate.
    """
    rows = candidates if target is None else target.unionByName(candidates)
    newest = F.max(F.struct("modification_time", "file_id", "volume")).alias("_newest")
    return rows.groupBy(*RELEASE_KEY).agg(newest).select(
        *RELEASE_KEY, F.col("_newest.volume").alias("volume"),
        F.col("_newest.file_id").alias("file_id"),
        F.col("_newest.modification_time").alias("modification_time"))


def release_revisions(facts: DataFrame, decoded: DecodedCaches) -> DataFrame:
    """Figures that changed between a loaded file version and the previous version of its path."""
    loaded = decoded.status.where(F.col("status") == "loaded").select("file_id")
    versions = decoded.tables.drop_files.join(loaded, "file_id", "left_semi").select(
        "file_id", "path", "modification_time")
    by_path = Window.partitionBy("path").orderBy("modification_time", "file_id")
    previous = versions.select(
        "file_id", "path", F.lag("file_id").over(by_path).alias("previous_file_id")
    ).where(F.col("previous_file_id").isNotNull())
    sums = facts.where(F.col("year_month").isNotNull()).groupBy(*RELEASE_KEY, "file_id").agg(
        F.sum("volume").alias("volume"))
    current = sums.join(previous, "file_id")
    before = sums.select(*RELEASE_KEY, F.col("file_id").alias("previous_file_id"),
                         F.col("volume").alias("previous_volume"))
    on = [current[k].eqNullSafe(before[k]) for k in RELEASE_KEY]
    on.append(current["previous_file_id"] == before["previous_file_id"])
    joined = current.join(before, on).select(
        current["path"], *[current[k] for k in RELEASE_KEY], current["previous_file_id"],
        current["file_id"], before["previous_volume"], current["volume"])
    changed = F.abs(F.col("volume") - F.col("previous_volume")) > F.lit(1e-9) * F.greatest(
        F.lit(1.0), F.abs(F.col("previous_volume")))
    return joined.where(changed).select(
        "path", *RELEASE_KEY, "previous_file_id", "file_id", "previous_volume", "volume")


def workbook_volume_by_state_year(facts: DataFrame) -> DataFrame:
    """Yearly volume per dataset, state and product over every loaded workbook."""
    return facts.where(F.col("year_month").isNotNull()).groupBy(
        "dataset", F.year("year_month").alias("year"), "uf", "product"
    ).agg(F.sum("volume").alias("volume"), F.count_distinct("file_id").alias("files"))


def diesel_grade_share(facts: DataFrame) -> DataFrame:
    """Share of S-10 diesel in each state's yearly diesel volume."""
    diesel = facts.where((F.col("dataset") == "diesel") & F.col("year_month").isNotNull())
    s10 = F.when(F.col("product") == S10_DIESEL, F.col("volume")).otherwise(F.lit(0.0))
    return diesel.groupBy(F.year("year_month").alias("year"), "uf").agg(
        F.sum("volume").alias("diesel_volume"), F.sum(s10).alias("s10_volume")
    ).withColumn("share", F.when(F.col("diesel_volume") != 0,
                                 F.col("s10_volume") / F.col("diesel_volume")))


def approx_distinct_keys_per_file(decoded: DecodedCaches, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct (product, uf, year) per loaded file and dataset, with exact records.

    HyperLogLog++ sketches merge map-side, so a very large workbook costs one sketch per task.
    Null flags in the key keep a NULL apart from any text.
    """
    records = loaded_dataset_records(decoded)
    key = F.struct(F.col("product").isNull(), "product", F.col("uf").isNull(), "uf",
                   F.col("year").isNull(), "year")
    return records.groupBy("dataset", "file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(key, relative_sd).cast("double").alias("keys"))


def ledger_entries(decoded: DecodedCaches, ledger: DataFrame, load_epoch: int,
                   drop_folder: str = DEFAULT_DROP_FOLDER) -> DataFrame:
    """New ledger rows for the versions this run took, numbered after the existing load ids."""
    taken = versions_to_load(decoded.tables.drop_files, ledger, drop_folder)
    outcome = (F.when(F.col("status") == "loaded", "loaded")
               .when(F.col("status").isin("failed", "unsupported_format"), "failed"))
    rows = taken.join(decoded.status.select("file_id", "status"), "file_id").select(
        "path", "modification_time", "length",
        load_time_column(load_epoch).alias("loaded_at"), outcome.alias("outcome"),
    ).where(F.col("outcome").isNotNull())
    next_id: Column = ledger.select(F.coalesce(F.max("load_id"), F.lit(0)) + 1).scalar()
    return with_dense_id(rows, next_id, "load_id").select(
        "load_id", "path", "modification_time", "length", "loaded_at", "outcome")


def reject_trend_by_arrival_month(decoded: DecodedCaches) -> DataFrame:
    """Per arrival month and dataset: records, rejects by reason and the share rejected."""
    checked = wide.check_records(loaded_dataset_records(decoded), carry=RECORD)
    arrived = decoded.tables.drop_files.select(
        "file_id", F.trunc("modification_time", "month").alias("arrival_month"))
    rejected = F.col("validy") == 0
    missing = F.col("total").isNull() | F.isnan("total")
    close = F.abs(F.col("total") - F.col("month_sum")) <= wide.ROUNDING_LIMIT
    reason = F.when(missing, "missing_total").when(close, "rounding").otherwise("mismatch")
    # Counted per file first, so that only one row per file and dataset meets the listing.
    per_file = checked.groupBy("file_id", "dataset").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(rejected).alias("rejected"), *[
            F.count_if(rejected & (reason == name)).alias(name)
            for name in ("missing_total", "rounding", "mismatch")])
    counts = ("records", "rejected", "missing_total", "rounding", "mismatch")
    return per_file.join(arrived, "file_id").groupBy("arrival_month", "dataset").agg(
        *[F.sum(c).alias(c) for c in counts]).withColumn("reject_rate", F.col("rejected") / F.col("records"))


# Product text of diesel in the derivatives dataset, compared exactly.
ANY_DIESEL = "ÓLEO DIESEL"


def reconcile_diesel_datasets(facts: DataFrame) -> DataFrame:
    """Diesel volume per workbook, state and month in either dataset, and whether the two agree."""
    side = F.when(F.col("dataset") == "diesel", "diesel").when(F.col("product") == ANY_DIESEL, "derivatives")
    both = facts.where(F.col("year_month").isNotNull() & side.isNotNull()).groupBy(
        "file_id", "uf", "year_month").agg(
        *[F.sum(F.when(side == name, F.col("volume"))).alias(f"{name}_volume")
          for name in ("derivatives", "diesel")])
    gap = F.abs(F.col("derivatives_volume") - F.col("diesel_volume"))
    near = gap <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(F.col("derivatives_volume")))
    return both.withColumn("agrees", F.coalesce(near, F.lit(False)))


def fact_history(facts: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Every figure a workbook version reported for a key, with the time from and until which it held.

    Of versions that arrived at the same moment the one with the largest ``file_id`` counts.
    """
    arrivals = drop_files.select("file_id", F.col("modification_time").alias("valid_from"))
    # The listing is sent to every task, so that figures are dealt out only to be added up and to be put in order.
    figures = facts.where(F.col("year_month").isNotNull()).groupBy(*RELEASE_KEY, "file_id").agg(
        F.sum("volume").alias("volume")).join(in_every_task(arrivals), "file_id")
    by_arrival = Window.partitionBy(*RELEASE_KEY).orderBy("valid_from", "file_id")
    later = figures.withColumn("later", F.lead(F.struct("valid_from")).over(by_arrival))
    return later.where(
        F.col("later").isNull() | ~F.col("later.valid_from").eqNullSafe(F.col("valid_from"))).select(
        *RELEASE_KEY, "file_id", "volume", "valid_from", F.col("later.valid_from").alias("valid_to"))


def with_official_state(facts: DataFrame, official_states: DataFrame) -> DataFrame:
    """Add ``state_id, state, region`` of the official state that ``uf`` is a spelling of, or nulls.

    Names are compared without case, accents and padding; of official names that are then equal the one
    with the least ``state_id`` counts.
    """
    states = official_states.withColumn("canonical", canonical_name(F.col("name"))).groupBy("canonical").agg(
        F.min(F.struct("state_id", F.col("name").alias("state"), "region")).alias("official"))
    spellings = facts.select("uf").where(F.col("uf").isNotNull()).distinct().withColumn(
        "canonical", canonical_name(F.col("uf"))).join(states, "canonical").select("uf", "official.*")
    return facts.join(spellings, "uf", "left")
