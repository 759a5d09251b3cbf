"""Readers and writers: declared-schema table scans, workbook ingest, CSV, JDBC and table stores."""

from batchlens.sources.tables import conform_schema, read_table, table_path

__all__ = ["conform_schema", "read_table", "table_path"]
