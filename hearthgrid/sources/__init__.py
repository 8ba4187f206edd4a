"""Readers and writers for the raw tables, GeoJSON layer bodies and JDBC."""

from hearthgrid.sources.tables import read_table, table_path, write_table

__all__ = ["read_table", "table_path", "write_table"]
