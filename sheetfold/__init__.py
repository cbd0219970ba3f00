"""sheetfold: Spark jobs that turn fuel-sales pivot-table reports into validated monthly facts.

Workbooks land in a drop folder. Each holds pivot tables whose caches store one wide record per
product, year and state: twelve monthly volumes and a stated total. The jobs in this package list
and version the arriving files, decode the pivot caches, check every record's months against its
total, unpivot the good records into a monthly fact table, set the others aside in reject tables,
reconcile what was loaded, and report on data quality. Everything runs as Spark DataFrame plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
