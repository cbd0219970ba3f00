"""File-name columns of the drop-folder listing: name, folder, stem, extension, format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions a load may take, compared in lower case.
WORKBOOK_EXTENSIONS = (".xlsx", ".xls")

# Leading bytes that identify a file's format: a zip container (xlsx) or an OLE2 compound
# file (legacy xls), as hexadecimal text.
ZIP_MAGIC_HEX = "504B0304"
LEGACY_MAGIC_HEX = "D0CF11E0"


def file_name(path: Column) -> Column:
    """The text after the last '/'."""
    return F.regexp_extract(path, r"(?s)([^/]*)$", 1)


def parent_folder(path: Column) -> Column:
    """Everything up to and including the last '/'."""
    return F.regexp_extract(path, r"(?s)^(.*/)[^/]*$", 1)


def stem(name: Column) -> Column:
    """The name without its last extension: 'a.xlsx.b.xlsx' gives 'a.xlsx.b'."""
    return F.regexp_extract(name, r"(?s)^(.*)\.[^.]*$", 1)


def extension(name: Column) -> Column:
    """The last extension in lower case, without the dot."""
    return F.lower(F.regexp_extract(name, r"(?s)\.([^.]*)$", 1))


def is_hidden(name: Column) -> Column:
    """Names that file listings skip: those starting with '_' or '.'."""
    return name.startswith("_") | name.startswith(".")


def has_workbook_extension(name: Column) -> Column:
    lowered = F.lower(name)
    return lowered.endswith(WORKBOOK_EXTENSIONS[0]) | lowered.endswith(WORKBOOK_EXTENSIONS[1])


def detected_format(magic: Column) -> Column:
    """'xlsx' for a zip signature, 'legacy' for an OLE2 signature, else 'unknown'."""
    head = F.hex(F.substring(magic, 1, 4))
    return (F.when(head == ZIP_MAGIC_HEX, "xlsx")
            .when(head == LEGACY_MAGIC_HEX, "legacy")
            .otherwise("unknown"))


def in_folder(path: Column, folder: str) -> Column:
    """True when the file lies directly in ``folder`` (no further '/')."""
    if not folder.endswith("/"):
        folder += "/"
    return parent_folder(path) == F.lit(folder)


def file_path(folder: Column, stem_col: Column, extension_col: Column) -> Column:
    """Path of a file from its folder, stem and extension; no separator is added after the folder,
    so the folder is given with its trailing '/'."""
    return F.concat(folder, stem_col, F.lit("."), extension_col)
