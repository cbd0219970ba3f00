"""Properties: decoding inverts encoding, and results do not depend on partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sheetfold.operators import wide
from sheetfold.operators.decode import assemble_records, decode_cache_cells
from sheetfold.sources.tables import SCHEMAS
from tests.frames import assert_same_rows, rows_of_spark

FIELDS = ["COMBUSTÍVEL", "ANO", "ESTADO", "UNIDADE", "Jan", "Fev", "Mar", "Abr", "Mai", "Jun",
          "Jul", "Ago", "Set", "Out", "Nov", "Dez", "TOTAL"]
TEXT = {"COMBUSTÍVEL", "ESTADO", "UNIDADE"}

# Product and state names are made up for the test.
text_value = st.sampled_from(["GLP", "GASOLINA C", "ÓLEO DIESEL", " ACRE ", "SÃO PAULO", "m3", "m³"])
number = st.integers(-100, 100_000).map(float)
record = st.fixed_dictionaries({name: (text_value if name in TEXT else number) for name in FIELDS})


def encode(records):
    """Write records as one cache: text fields as sorted dictionaries, numbers inline."""
    fields, items, cells = [], [], []
    dictionaries = {}
    for pos, name in enumerate(FIELDS):
        values = sorted({r[name] for r in records}) if name in TEXT else []
        dictionaries[name] = {v: i for i, v in enumerate(values)}
        fields.append((1, 1, pos, name, True, len(values)))
        items.extend((1, 1, pos, i, "s", v) for i, v in enumerate(values))
    for no, r in enumerate(records):
        for pos, name in enumerate(FIELDS):
            if name in TEXT:
                cells.append((1, 1, no, pos, "x", str(dictionaries[name][r[name]])))
            else:
                cells.append((1, 1, no, pos, "n", repr(r[name])))
    return fields, items, cells


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=8))
def test_decode_inverts_encode(spark, records):
    fields, items, cells = encode(records)
    decoded = decode_cache_cells(
        spark.createDataFrame(cells, SCHEMAS["cache_cells"]),
        spark.createDataFrame(fields, SCHEMAS["cache_fields"]),
        spark.createDataFrame(items, SCHEMAS["cache_items"]))
    got = {r.record_no: r for r in assemble_records(decoded).collect()}
    for no, r in enumerate(records):
        row = got[no]
        assert (row.product, row.uf, row.unit) == (r["COMBUSTÍVEL"], r["ESTADO"], r["UNIDADE"])
        assert row.year == r["ANO"] and row.total == r["TOTAL"]
        assert [row[m] for m in FIELDS[4:16]] == [r[m] for m in FIELDS[4:16]]
        assert row.bad_index_cells == 0 and row.cells == len(FIELDS)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from sheetfold.sources.tables import read_table

    wide_rows = wide.from_wide_reports(read_table(spark, data_dir, "wide_reports"))
    columns = ["year_month", "uf", "product", "unit", "volume"]
    one = wide.valid_facts(wide.check_records(wide_rows.coalesce(1))).select(*columns)
    many = wide.valid_facts(wide.check_records(wide_rows.repartition(7))).select(*columns)
    assert_same_rows(rows_of_spark(many), rows_of_spark(one), "partitioning")
    rejects_one = wide.monthly_rejects(wide_rows.coalesce(1))
    rejects_many = wide.monthly_rejects(wide_rows.repartition(5))
    assert_same_rows(rows_of_spark(rejects_many), rows_of_spark(rejects_one), "rejects")
