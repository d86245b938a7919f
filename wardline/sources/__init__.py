"""Table sources: Parquet folders, JDBC databases and user SQL."""

from wardline.sources.tables import load_tables, read_table, table_path

__all__ = ["load_tables", "read_table", "table_path"]
