"""Reading a real drop folder: listing with binaryFile and extracting pivot caches from .xlsx."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pandas as pd
import pytest

from sheetfold.operators.decode import decode_caches, read_pivot_cache
from sheetfold.operators.loads import verify_pivot_totals
from sheetfold.sources.workbooks import (
    extract_pivot_caches,
    extraction_errors,
    list_drop_folder_files,
    make_extractor,
    make_record_parser,
    shown_totals,
)

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
TYPE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/"
MONTHS = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]


def rels(entries):
    body = "".join(f'<Relationship Id="{i}" Type="{TYPE}{t}" Target="{target}"/>'
                   for i, t, target in entries)
    return f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{PKG}">{body}</Relationships>'


def cache_definition(products, states):
    def shared(values):
        return f'<sharedItems count="{len(values)}">' + "".join(f'<s v="{v}"/>' for v in values) + "</sharedItems>"
    fields = [f'<cacheField name="COMBUSTÍVEL">{shared(products)}</cacheField>',
              '<cacheField name="ANO"><sharedItems/></cacheField>',
              f'<cacheField name="ESTADO">{shared(states)}</cacheField>',
              '<cacheField name="UNIDADE"><sharedItems count="1"><s v="m3"/></sharedItems></cacheField>']
    fields += [f'<cacheField name="{m}"><sharedItems/></cacheField>' for m in MONTHS]
    fields += ['<cacheField name="TOTAL"><sharedItems/></cacheField>',
               '<cacheField name="PREÇO MÉDIO" databaseField="0"><sharedItems/></cacheField>']
    return (f'<pivotCacheDefinition xmlns="{MAIN}" xmlns:r="{REL}" r:id="rId1">'
            f'<cacheFields count="{len(fields)}">{"".join(fields)}</cacheFields></pivotCacheDefinition>')


def cache_records(records):
    rows = []
    for product, year, state, months, total in records:
        cells = [f'<x v="{product}"/>', f'<n v="{year}"/>', f'<x v="{state}"/>', '<x v="0"/>']
        cells += ['<m/>' if v is None else f'<n v="{v}"/>' for v in months]
        cells.append('<m/>' if total is None else f'<n v="{total}"/>')
        rows.append("<r>" + "".join(cells) + "</r>")
    return f'<pivotCacheRecords xmlns="{MAIN}" count="{len(rows)}">{"".join(rows)}</pivotCacheRecords>'


def write_workbook(path, derivatives, diesel, cells=""):
    """A minimal workbook with two pivot tables on sheet Plan1, each with its own cache.

    The pivot tables end in the cells B7 and E5 of the sheet, whose rows are given as XML.

    The products, states and volumes are made up for the test.
    """
    parts = {
        "xl/workbook.xml": (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                            '<sheet name="Plan1" sheetId="1" r:id="rId1"/></sheets><pivotCaches>'
                            '<pivotCache cacheId="5" r:id="rId2"/><pivotCache cacheId="7" r:id="rId3"/>'
                            '</pivotCaches></workbook>'),
        "xl/_rels/workbook.xml.rels": rels([
            ("rId1", "worksheet", "worksheets/sheet1.xml"),
            ("rId2", "pivotCacheDefinition", "pivotCache/pivotCacheDefinition1.xml"),
            ("rId3", "pivotCacheDefinition", "/xl/pivotCache/pivotCacheDefinition2.xml")]),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{cells}</sheetData></worksheet>',
        "xl/worksheets/_rels/sheet1.xml.rels": rels([
            ("rId1", "pivotTable", "../pivotTables/pivotTable1.xml"),
            ("rId2", "pivotTable", "../pivotTables/pivotTable2.xml")]),
        "xl/pivotTables/pivotTable1.xml": f'<pivotTableDefinition xmlns="{MAIN}" name="Tabela dinâmica1" cacheId="5">'
                                           '<location ref="A3:B7"/></pivotTableDefinition>',
        "xl/pivotTables/pivotTable2.xml": f'<pivotTableDefinition xmlns="{MAIN}" name="Tabela dinâmica3" cacheId="7">'
                                           '<location ref="D3:E5"/></pivotTableDefinition>',
        "xl/pivotCache/pivotCacheDefinition1.xml": cache_definition(["GLP", "GASOLINA C"], ["ACRE", "SÃO PAULO"]),
        "xl/pivotCache/_rels/pivotCacheDefinition1.xml.rels": rels([
            ("rId1", "pivotCacheRecords", "pivotCacheRecords1.xml")]),
        "xl/pivotCache/pivotCacheRecords1.xml": cache_records(derivatives),
        "xl/pivotCache/pivotCacheDefinition2.xml": cache_definition(["ÓLEO DIESEL S-10"], ["BAHIA"]),
        "xl/pivotCache/_rels/pivotCacheDefinition2.xml.rels": rels([
            ("rId1", "pivotCacheRecords", "pivotCacheRecords2.xml")]),
        "xl/pivotCache/pivotCacheRecords2.xml": cache_records(diesel),
    }
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, text.encode("utf-8"))


def test_workbooks_extract_decode_and_load(spark):
    folder = tempfile.mkdtemp(prefix="drop-")
    months = [1.0] * 11 + [None]
    write_workbook(os.path.join(folder, "vendas.xlsx"),
                   derivatives=[(0, 2020, 1, months, 11.0), (1, 2021, 0, [2.0] * 12, 25.0)],
                   diesel=[(0, 2020, 0, [3.0] * 12, 36.0)])
    with open(os.path.join(folder, "truncated.xlsx"), "wb") as out:
        out.write(bytes.fromhex("504B0304") + b"not a whole zip")
    with open(os.path.join(folder, "legacy.xls"), "wb") as out:
        out.write(bytes.fromhex("D0CF11E0A1B11AE1") + b"\0" * 32)

    listing = list_drop_folder_files(spark, folder)
    assert listing.count() == 3

    staging = tempfile.mkdtemp(prefix="staging-")
    tables = extract_pivot_caches(spark, folder, staging)
    decoded = decode_caches(tables, drop_folder=folder)
    status = {os.path.basename(r.path): (r.status, r.reason) for r in decoded.status.collect()}
    assert status == {"vendas.xlsx": ("loaded", None),
                      "truncated.xlsx": ("failed", "unreadable"),
                      "legacy.xls": ("unsupported_format", None)}

    records = sorted(read_pivot_cache(decoded, "derivatives").collect(), key=lambda r: r.record_no)
    assert [(r.product, r.year, r.uf, r.unit) for r in records] == [
        ("GLP", 2020.0, "SÃO PAULO", "m3"), ("GASOLINA C", 2021.0, "ACRE", "m3")]
    assert records[0].Dez is None and records[0].total == 11.0
    diesel = read_pivot_cache(decoded, "diesel").collect()
    assert [(r.product, r.uf, r.total) for r in diesel] == [("ÓLEO DIESEL S-10", "BAHIA", 36.0)]
    errors = extraction_errors(spark, staging).collect()
    truncated = [r for r in listing.collect() if r.path.endswith("truncated.xlsx")]
    assert [r.file_id for r in errors] == [truncated[0].file_id]
    assert "BadZipFile" in errors[0].error
    fields = tables.cache_fields.where("field_name = 'PREÇO MÉDIO'").collect()
    assert {r.database_field for r in fields} == {False}


@pytest.mark.parametrize("cells, shown, matches", [
    ('<row r="5"><c r="E5"><v>36</v></c></row><row r="7"><c r="A7" t="s"><v>0</v></c><c r="B7"><v>36.0000001</v></c></row>',
     {"derivatives": 36.0000001, "diesel": 36.0}, {"derivatives": True, "diesel": True}),
    ('<row r="5"><c r="D5"><v>1</v></c><c><v>36.1</v></c></row><row/><row><c r="B7"><v>36</v></c></row>',
     {"derivatives": 36.0, "diesel": 36.1}, {"derivatives": True, "diesel": False}),
    ('<row r="5"><c r="E5"/></row><row r="7"><c r="B7" t="str"><v>36</v></c></row>',
     {"derivatives": None, "diesel": None}, {"derivatives": False, "diesel": False}),
    ("", {"derivatives": None, "diesel": None}, {"derivatives": False, "diesel": False}),
], ids=["right", "wrong", "text", "missing"])
def test_totals_shown_by_the_pivot_tables(spark, tmp_path, cells, shown, matches):
    folder = str(tmp_path / "drop")
    os.mkdir(folder)
    write_workbook(os.path.join(folder, "vendas.xlsx"), cells=cells,
                   derivatives=[(0, 2020, 1, [1.0] * 12, 11.0), (1, 2021, 0, [2.0] * 12, 25.0), (1, 2022, 0, [0.0] * 12, None)],
                   diesel=[(0, 2020, 0, [3.0] * 12, 36.0)])
    staging = str(tmp_path / "staging")
    decoded = decode_caches(extract_pivot_caches(spark, folder, staging), drop_folder=folder)
    found = {r.dataset: r for r in verify_pivot_totals(decoded, shown_totals(spark, staging)).collect()}
    assert {d: r.shown_total for d, r in found.items()} == shown
    assert {d: r.extracted_total for d, r in found.items()} == {"derivatives": 36.0, "diesel": 36.0}
    assert {d: r.matches for d, r in found.items()} == matches


def cells_in_chunks(content, chunk_bytes):
    """Cells of a workbook whose records are cut into chunks of about so many bytes, and the number of chunks."""
    extract = make_extractor(chunk_bytes=chunk_bytes)
    parts = pd.concat(extract([pd.DataFrame({"file_id": [1], "content": [content]})]))
    assert "error" not in set(parts["kind"]), parts["value"].tolist()
    chunks = parts[parts["kind"] == "records"]
    cells = pd.concat([pd.DataFrame(), *make_record_parser()([chunks])])
    return cells.astype(object).where(cells.notna(), None).values.tolist(), len(chunks)


def test_chunks_of_one_cache_hold_the_same_cells(tmp_path):
    path = str(tmp_path / "vendas.xlsx")
    records = [(n % 2, 2000 + n, 1, [float(n)] * 11 + [None], 11.0 * n) for n in range(200)]
    write_workbook(path, derivatives=records, diesel=[])
    content = open(path, "rb").read()
    whole, chunks = cells_in_chunks(content, 1 << 20)
    assert chunks == 1 and len(whole) == 200 * 17
    assert sorted({cell[2] for cell in whole}) == list(range(200))
    for size in (100, 1000, 5000):
        cells, chunks = cells_in_chunks(content, size)
        assert cells == whole and chunks > 5


def test_records_without_cells_with_prefixes_and_in_other_encodings(tmp_path):
    path = str(tmp_path / "vendas.xlsx")
    write_workbook(path, derivatives=[(0, 2020, 1, [1.0] * 12, 12.0)], diesel=[])
    body = (f'<p:pivotCacheRecords xmlns:p="{MAIN}" count="4"><p:r/><p:r><p:n v="1"/></p:r><p:r />'
            '<p:r><p:s v="São &gt; &lt;r&gt;"/></p:r><p:r/></p:pivotCacheRecords>')
    for text in (body.encode(), ('<?xml version="1.0" encoding="UTF-16"?>' + body).encode("utf-16")):
        changed = str(tmp_path / "changed.xlsx")
        with zipfile.ZipFile(path) as old, zipfile.ZipFile(changed, "w") as new:
            for name in old.namelist():
                new.writestr(name, text if name.endswith("Records1.xml") else old.read(name))
        for size in (7, 60, 5000):
            cells, _ = cells_in_chunks(open(changed, "rb").read(), size)
            assert [(c[2], c[3], c[4], c[5]) for c in cells] == [(1, 0, "n", "1"), (3, 0, "s", "São > <r>")]
