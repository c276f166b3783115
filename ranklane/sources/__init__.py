"""Table sources and sinks."""

from ranklane.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
