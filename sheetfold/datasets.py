"""The two datasets a fuel-sales workbook carries, and the field layout of their pivot caches.

Both datasets are pivot tables on sheet ``Plan1``: oil derivatives by state and product, and
diesel by state and type. Each is appended to its own fact table and its own reject table.
"""

from __future__ import annotations

from dataclasses import dataclass

from sheetfold.functions.months import MONTH_LABELS

REPORT_SHEET = "Plan1"


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    pivot_name: str
    fact_table: str

    @property
    def reject_table(self) -> str:
        return f"{self.fact_table}_errors"


# Dataset name, pivot table name on sheet Plan1, and fact table name of each dataset.
DERIVATIVES = DatasetSpec("derivatives", "Tabela dinâmica1", "report_combustiveis_derivados")
DIESEL = DatasetSpec("diesel", "Tabela dinâmica3", "report_oleo_diesel")
DATASETS = (DERIVATIVES, DIESEL)

# Cache field names of a report, in their usual order.
EXPECTED_FIELDS = ("COMBUSTÍVEL", "ANO", "ESTADO", "UNIDADE", *MONTH_LABELS, "TOTAL")

# Cache field -> column of the decoded wide record.
TEXT_FIELDS = {"COMBUSTÍVEL": "product", "ESTADO": "uf", "UNIDADE": "unit"}
NUMBER_FIELDS = {"ANO": "year", **{m: m for m in MONTH_LABELS}, "TOTAL": "total"}

# Cell tags that cannot stand in a number field: inline text, an error, a boolean.
NON_NUMBER_TAGS = ("s", "e", "b")


def dataset_by_pivot(pivot_name: str) -> DatasetSpec:
    for spec in DATASETS:
        if spec.pivot_name == pivot_name:
            return spec
    raise ValueError(f"no dataset is read from pivot {pivot_name!r}")
