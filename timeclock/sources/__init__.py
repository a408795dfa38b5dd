"""Reading the attendance tables and writing report output."""

from timeclock.sources.tables import Tables, read_table, scan_tables, tables_from_frames

__all__ = ["Tables", "read_table", "scan_tables", "tables_from_frames"]
