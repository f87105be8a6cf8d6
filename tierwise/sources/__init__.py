"""Table and feed sources with declared schemas."""

from tierwise.sources.tables import read_table, table_path, write_table

__all__ = ["read_table", "table_path", "write_table"]
