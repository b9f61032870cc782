"""Table reads with fixed schemas, landed-feed readers, and writers for new table states."""

from tickerpulse.sources.tables import TableStore, read_table, table_path

__all__ = ["TableStore", "read_table", "table_path"]
