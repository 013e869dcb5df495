"""Readers for the source tables and raw file formats."""

from shelfwise.sources.tables import read_table, read_csv, read_json, read_binary

__all__ = ["read_table", "read_csv", "read_json", "read_binary"]
