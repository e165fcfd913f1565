"""Readers and writers: declared table schemas, snapshots by year, delimited files."""

from landframe.sources.tables import KEYS, RECORD_TABLES, SCHEMAS, conform, load_tables, read_table, table_path

__all__ = ["KEYS", "RECORD_TABLES", "SCHEMAS", "conform", "load_tables", "read_table", "table_path"]
