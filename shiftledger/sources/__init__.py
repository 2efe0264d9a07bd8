"""Readers: stored tables, received CSV lines and relational databases."""

from shiftledger.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
