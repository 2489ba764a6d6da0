"""Readers and writers for stored tables and raw telemetry formats."""

from gridlens.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
