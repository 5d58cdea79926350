"""Readers for the nine source tables and storage for job results."""

from forecourt.sources.exports import export, export_notes
from forecourt.sources.reader import Source, Sources
from forecourt.sources.schemas import (
    DATE_COLUMNS,
    FACT_TABLES,
    SCHEMAS,
    SchemaError,
    key_column,
)
from forecourt.sources.stored import StoredTable, VersionedFolder, pin_parameters

__all__ = [
    "DATE_COLUMNS",
    "FACT_TABLES",
    "SCHEMAS",
    "SchemaError",
    "Source",
    "Sources",
    "StoredTable",
    "VersionedFolder",
    "export",
    "export_notes",
    "key_column",
    "pin_parameters",
]
