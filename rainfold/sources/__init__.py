"""Staging readers and loaded-table readers and writers."""

from rainfold.sources.staging import Staging, scan_documents, scan_staging, scan_tabular, stream_documents
from rainfold.sources.tables import insert_select, replace_table, scan_table, table_path

__all__ = ["Staging", "scan_documents", "scan_staging", "scan_tabular", "stream_documents",
           "insert_select", "replace_table", "scan_table", "table_path"]
