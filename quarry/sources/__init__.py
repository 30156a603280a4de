"""Readers and writers."""

from quarry.sources.tables import (
    land_documents,
    scan_jdbc,
    scan_sql,
    sink_jdbc,
    read_table,
    scan_csv_typed,
    scan_json_typed,
    scan_keyed_files,
    schema_from_metadata,
)

__all__ = [
    "land_documents",
    "scan_jdbc",
    "scan_sql",
    "sink_jdbc",
    "read_table",
    "scan_csv_typed",
    "scan_json_typed",
    "scan_keyed_files",
    "schema_from_metadata",
]
