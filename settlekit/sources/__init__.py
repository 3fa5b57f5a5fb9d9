"""Reading tables and sources; landing increments; high-water marks."""

from settlekit.sources.tables import read_table, table_path, FEED_TABLES

__all__ = ["read_table", "table_path", "FEED_TABLES"]
