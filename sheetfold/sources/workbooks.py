"""Read a real drop folder: list its files and extract the pivot caches of its .xlsx workbooks.

The listing comes from Spark's ``binaryFile`` source, without recursion, as the folder is
watched non-recursively. Extraction runs on the executors in two steps. The first opens each workbook
once and reads all but the records of its caches; these, by far the largest part, it only cuts into
numbered chunks. The second parses the chunks, so that many tasks share the records of one large
workbook. Both results are written to a staging folder, from which the pivot, field, item and cell
tables of the decoding jobs are read.

Parts followed inside a workbook (Office Open XML): ``xl/workbook.xml`` names the sheets and the
pivot caches; each sheet's relationships lead to its pivot tables, whose ``cacheId`` names the
cache; each cache definition lists its fields with their shared items and leads to its records.
Relationship files are followed instead of guessing part names, since pivots may share a cache.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetfold.sources.tables import SCHEMAS, CacheTables

# The tagged relation every workbook is read into; ``kind`` says which table a row belongs to. Rows of
# kind ``records`` hold a chunk of cache records: the number of the first one, the positions of the fields
# that have cells, and the records themselves. A ``pivot`` row's value is the grand total that it displays.
EXTRACT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("pivot_name", T.StringType()),
    T.StructField("cache_id", T.IntegerType()),
    T.StructField("field_pos", T.IntegerType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("database_field", T.BooleanType()),
    T.StructField("shared_count", T.IntegerType()),
    T.StructField("item_idx", T.IntegerType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
    T.StructField("records", T.BinaryType()),
])
# Parsed cells; a row without a field position holds the error that ended the parsing of a chunk.
CELL_SCHEMA = SCHEMAS["cache_cells"]

# Rows handed back to Spark at a time, so a large cache streams through in bounded batches.
ROWS_PER_BATCH = 50_000
# Bytes of records in one chunk, about.
CHUNK_BYTES = 4 << 20


def _folder_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder).select(
        F.xxhash64("path", "modificationTime", "length").alias("file_id"),
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.col("modificationTime").alias("modification_time"), "length", "content")


def file_versions_in(spark: SparkSession, folder: str) -> DataFrame:
    """The files directly in ``folder``: file_id, path, modification_time, length. No file is opened.

    ``file_id`` is a 64-bit hash of path, modification time and length, so a file replaced under
    the same name is a new version. Spark's file listing skips empty files and names starting
    with '_' or '.'.
    """
    return _folder_files(spark, folder).drop("content")


def list_drop_folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of ``file_versions_in``, with the bytes that they start with as ``magic``."""
    return _folder_files(spark, folder).withColumn("magic", F.substring("content", 1, 8)).drop("content")


def make_extractor(rows_per_batch: int = ROWS_PER_BATCH, chunk_bytes: int = CHUNK_BYTES):
    """The ``mapInPandas`` function reading workbooks into the tagged relation.

    It is built per call so that it ships to the executors by value and needs nothing there
    beyond the standard library and pandas.
    """
    columns = [f.name for f in EXTRACT_SCHEMA.fields]

    def extract_batches(batches):
        """Parse each workbook of each Arrow batch into rows of the tagged relation."""
        import codecs
        import io
        import posixpath
        import re
        import xml.etree.ElementTree as ET
        import zipfile

        import pandas as pd

        main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
        pkg = "{http://schemas.openxmlformats.org/package/2006/relationships}"

        def open_part(zf, name):
            with zf.open(name) as start:
                if b"<!DOCTYPE" in start.read(4096):
                    raise ValueError(f"part {name} declares a DTD")
            return zf.open(name)

        def read_part(zf, name):
            with open_part(zf, name) as part:
                return part.read()

        def rels_of(zf, part):
            folder, base = posixpath.split(part)
            rels_name = posixpath.join(folder, "_rels", base + ".rels")
            if rels_name not in zf.namelist():
                return {}
            out = {}
            for rel in ET.fromstring(read_part(zf, rels_name)).iter(pkg + "Relationship"):
                target = rel.get("Target", "")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                    posixpath.join(folder, target))
                out[rel.get("Id")] = (rel.get("Type", "").rsplit("/", 1)[-1], path)
            return out

        def row(kind, file_id, **values):
            out = dict.fromkeys(columns)
            out.update(kind=kind, file_id=file_id, **values)
            return out

        def place(reference, after):
            """Row and column of a cell reference such as B7; a cell without one follows the last."""
            letters, digits = re.fullmatch(r"([A-Z]*)([0-9]*)", reference or "").groups()
            column = 0
            for letter in letters:
                column = 26 * column + ord(letter) - 64
            return int(digits or after[0]), column or after[1] + 1

        def numbers_at(zf, sheet_part, wanted):
            """Numbers in the wanted cells of a sheet, as text."""
            found, row_no, column = {}, 0, 0
            with open_part(zf, sheet_part) as stream:
                for event, element in ET.iterparse(stream, events=("start", "end")):
                    if element.tag == main + "row":
                        if event == "start":
                            row_no, column = int(element.get("r") or row_no + 1), 0
                        else:
                            element.clear()
                    elif element.tag == main + "c" and event == "end":
                        row_no, column = at = place(element.get("r"), (row_no, column))
                        if at in wanted and element.get("t", "n") == "n":
                            found[at] = element.findtext(main + "v")
            return found

        def record_chunks(stream):
            """The records of a cache in chunks: number of the first record, and an XML document with them."""
            data = stream.read(chunk_bytes)
            if data[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
                data, stream = b"", codecs.EncodedFile(io.BytesIO(data + stream.read()), "utf-8", "utf-16")
            root = None
            while root is None:
                more = stream.read(chunk_bytes)
                data += more
                root = re.search(rb"<([\w.-]+:)?pivotCacheRecords(?:\s[^>]*)?>", data)
                if root is None and not more:
                    raise ValueError("no cache records")
            if root[0].endswith(b"/>"):
                return
            prefix = root[1] or b""
            close, record_end = b"</" + prefix + b"pivotCacheRecords>", b"</" + prefix + b"r>"
            record_start = re.compile(b"<" + re.escape(prefix) + rb"r[\s/>]")
            data, first, more = data[root.end():], 0, True
            while more:
                more = stream.read(chunk_bytes)
                data += more
                end = data.rfind(record_end if more else close)
                if end < 0 and more:
                    continue
                if end < 0:
                    raise ValueError("the cache records end early")
                end += len(record_end) if more else 0
                count = len(record_start.findall(data, 0, end))
                if count:
                    yield first, root[0] + data[:end] + close
                first, data = first + count, data[end:]

        def workbook_rows(file_id, content):
            zf = zipfile.ZipFile(io.BytesIO(content))
            book_part = "xl/workbook.xml"
            book = ET.fromstring(read_part(zf, book_part))
            book_rels = rels_of(zf, book_part)
            cache_parts = {}
            for cache in book.iter(main + "pivotCache"):
                cache_parts[int(cache.get("cacheId"))] = book_rels[cache.get(rel_ns + "id")][1]
            for sheet in book.iter(main + "sheet"):
                sheet_part = book_rels.get(sheet.get(rel_ns + "id"), (None, None))[1]
                if sheet_part is None:
                    continue
                pivots = [ET.fromstring(read_part(zf, part)) for kind, part in rels_of(zf, sheet_part).values()
                          if kind == "pivotTable"]
                last_cells = [place(location.get("ref", "").split(":")[-1], (0, 0)) if location is not None else None
                              for location in (pivot.find(main + "location") for pivot in pivots)]
                shown = numbers_at(zf, sheet_part, set(last_cells)) if pivots else {}
                for pivot, cell in zip(pivots, last_cells):
                    yield row("pivot", file_id, sheet=sheet.get("name"), pivot_name=pivot.get("name"),
                              cache_id=int(pivot.get("cacheId")), value=shown.get(cell))
            for cache_id, definition_part in cache_parts.items():
                database_positions = []
                pos = items = 0
                with open_part(zf, definition_part) as stream:
                    parents = []
                    for event, element in ET.iterparse(stream, events=("start", "end")):
                        if event == "start":
                            parents.append(element.tag)
                            continue
                        parents.pop()
                        if parents[-1:] == [main + "sharedItems"]:
                            tag = element.tag.replace(main, "")
                            yield row("item", file_id, cache_id=cache_id, field_pos=pos, item_idx=items,
                                      tag=tag, value=None if tag == "m" else element.get("v"))
                            items += 1
                            element.clear()
                        elif element.tag == main + "cacheField":
                            database = element.get("databaseField", "1") not in ("0", "false")
                            if database:
                                database_positions.append(pos)
                            yield row("field", file_id, cache_id=cache_id, field_pos=pos,
                                      field_name=element.get("name"), database_field=database,
                                      shared_count=items)
                            pos, items = pos + 1, 0
                            element.clear()
                records_part = next((p for k, p in rels_of(zf, definition_part).values()
                                     if k == "pivotCacheRecords"), None)
                if records_part is None:
                    continue
                with open_part(zf, records_part) as stream:
                    for record_no, records in record_chunks(stream):
                        yield row("records", file_id, cache_id=cache_id, record_no=record_no,
                                  positions=database_positions, records=records)

        def rows_of(batch):
            for file_id, content in zip(batch["file_id"], batch["content"]):
                try:
                    yield from workbook_rows(int(file_id), bytes(content))
                except Exception as failure:
                    yield row("error", int(file_id), value=f"{type(failure).__name__}: {failure}")

        for batch in batches:
            part = []
            for found in rows_of(batch):
                part.append(found)
                if len(part) == rows_per_batch or found["kind"] == "records":
                    yield pd.DataFrame(part, columns=columns)
                    part = []
            if part:
                yield pd.DataFrame(part, columns=columns)

    return extract_batches


def make_record_parser():
    """The ``mapInPandas`` function parsing chunks of cache records into cells, shipped by value as well."""
    columns = [f.name for f in CELL_SCHEMA.fields]

    def parse_batches(batches):
        import xml.etree.ElementTree as ET

        import pandas as pd

        def cells_of(chunk):
            root = ET.fromstring(bytes(chunk.records))
            positions = list(chunk.positions)
            names = {}
            for record_no, record in enumerate((r for r in root if r.tag.endswith("}r")), int(chunk.record_no)):
                for k, cell in enumerate(record):
                    tag = names.setdefault(cell.tag, cell.tag.rpartition("}")[2])
                    yield (chunk.file_id, chunk.cache_id, record_no, positions[k] if k < len(positions) else k,
                           tag, None if tag == "m" else cell.get("v"))

        for batch in batches:
            for chunk in batch.itertuples():
                try:
                    cells = list(cells_of(chunk))
                except Exception as failure:
                    cells = [(chunk.file_id, chunk.cache_id, chunk.record_no, None, "error",
                              f"{type(failure).__name__}: {failure}")]
                yield pd.DataFrame(cells, columns=columns).astype({"field_pos": "Int32"})

    return parse_batches


def extract_pivot_caches(spark: SparkSession, folder: str, staging: str) -> CacheTables:
    """List ``folder`` and extract the pivot caches of its zip-signed files, as ``extract_contents`` does."""
    contents = _folder_files(spark, folder).select("file_id", "content")
    return extract_contents(list_drop_folder_files(spark, folder), contents, staging)


def extract_stored_workbooks(files: DataFrame, staging: str) -> CacheTables:
    """Extract the pivot caches of files kept in a table ``file_id, path, modification_time, content``."""
    listing = files.select(
        "file_id", "path", "modification_time", F.length("content").cast("long").alias("length"),
        F.substring("content", 1, 8).alias("magic"))
    return extract_contents(listing, files.select("file_id", "content"), staging)


def extract_contents(listing: DataFrame, contents: DataFrame, staging: str) -> CacheTables:
    """Extract the pivot caches of the zip-signed files in ``contents(file_id, content)``.

    The extraction is written to ``staging`` and read back, so each workbook is parsed once however many
    tables are read. A file that cannot be parsed to its end has an error there; the rows found before it are
    left out, and the load reports the file as unreadable.
    """
    spark = listing.sparkSession
    listing.write.mode("overwrite").parquet(f"{staging}/listing")
    listing = spark.read.schema(SCHEMAS["drop_files"]).parquet(f"{staging}/listing")
    workbooks = contents.where(F.hex(F.substring("content", 1, 4)) == "504B0304")
    workbooks.mapInPandas(make_extractor(), EXTRACT_SCHEMA).write.mode("overwrite").partitionBy("kind").parquet(
        f"{staging}/parts")
    chunks = extracted_parts(spark, staging).where(F.col("kind") == "records").select(
        "file_id", "cache_id", "record_no", "positions", "records")
    chunks.repartition("file_id", "cache_id", "record_no").mapInPandas(make_record_parser(), CELL_SCHEMA).write.mode(
        "overwrite").parquet(f"{staging}/cells")

    errors = extraction_errors(spark, staging)
    rows = extracted_parts(spark, staging).join(errors, "file_id", "left_anti")

    def kind(name: str, table: str) -> DataFrame:
        return rows.where(F.col("kind") == name).select(*SCHEMAS[table].names)

    return CacheTables(
        drop_files=listing,
        pivot_defs=kind("pivot", "pivot_defs"),
        cache_fields=kind("field", "cache_fields"),
        cache_items=kind("item", "cache_items"),
        cache_cells=_parsed_cells(spark, staging).join(errors, "file_id", "left_anti").select(*CELL_SCHEMA.names),
    )


def extracted_parts(spark: SparkSession, staging: str) -> DataFrame:
    """The tagged relation that ``extract_contents`` wrote."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(f"{staging}/parts")


def _parsed_cells(spark: SparkSession, staging: str) -> DataFrame:
    return spark.read.schema(CELL_SCHEMA).parquet(f"{staging}/cells")


def extraction_errors(spark: SparkSession, staging: str) -> DataFrame:
    """Files whose workbook could not be parsed, with the first error."""
    return extracted_parts(spark, staging).where(F.col("kind") == "error").select("file_id", "value").unionByName(
        _parsed_cells(spark, staging).where(F.col("field_pos").isNull()).select("file_id", "value")).groupBy(
        "file_id").agg(F.min("value").alias("error"))


def shown_totals(spark: SparkSession, staging: str) -> DataFrame:
    """The grand total that each pivot table displays, null if its last cell holds no number."""
    return extracted_parts(spark, staging).where(F.col("kind") == "pivot").select(
        "file_id", "sheet", "pivot_name", F.col("value").try_cast("double").alias("shown_total"))
